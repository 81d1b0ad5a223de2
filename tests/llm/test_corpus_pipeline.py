from pyspark.sql.functions import col

import corpus_pipeline
from reelmood.llm.piece_model import PieceModel
from reelmood.llm.pieces import decode
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    write_benchmark,
    write_documents,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_item = random_text(100, 30)
    clean_texts = [random_text(seed, 120) for seed in range(8)]
    # The email address is synthetic.
    pii_text = f"{random_text(50, 40)} ann@example.org"
    rows = [
        *enumerate([*clean_texts, pii_text, random_text(51, 100_000)]),
        (None, random_text(52, 3)),
        *enumerate([None, "", "12 + 34", "совсем другой язык"], 20),
        (0, clean_texts[0]),
        *enumerate([clean_texts[1], replace_random_words(clean_texts[2], 1, 1)], 30),
        (40, f"{random_text(53, 70)} {benchmark_item} {random_text(54, 70)}"),
    ]
    languages = ["aa" if doc_id in range(8) else None for doc_id, _ in rows]
    write_documents(
        tmp_path, [text for _, text in rows], [doc_id for doc_id, _ in rows], languages
    )
    data_dir = write_benchmark(tmp_path, [benchmark_item])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = outputs[name] = spark.read.parquet(f"{data_dir}/{name}")

    retained_ids = [-1, *range(10)]
    assert [
        sorted(row.doc_id for row in df.fillna({"doc_id": -1}).collect())
        for df in outputs.values()
    ] == [
        sorted([*retained_ids, 0, 30, 31, 40]),
        [*retained_ids, 40],
        retained_ids,
        retained_ids,
        retained_ids,
    ]
    texts = dict(outputs["pii"].select("doc_id", "text").collect())
    assert [doc_id for doc_id, text in rows[:11] if texts[doc_id] != text] == [8]
    assert "ann@example" not in texts[8] and len(texts[8]) == len(pii_text)
    assert (
        dict(
            docs_df.select(
                "doc_id", decode(col("ids"), PieceModel.load(spark))
            ).collect()
        )
        == texts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_documents(tmp_path, [])
    assert (
        corpus_pipeline.run(
            spark, write_benchmark(tmp_path, [random_text(1, 20)])
        ).collect()
        == []
    )
