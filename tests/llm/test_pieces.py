import pytest
from pyspark.sql.functions import col

from reelmood.llm.jobs import segment_documents
from reelmood.llm.piece_model import SCORE_UNIT, PieceModel
from reelmood.llm.pieces import decode, encode_documents, explode_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_text,
    read_column,
    write_documents,
)


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel.load(spark)


def best_scores(text, model, n_best):
    """Compute the n-best scores by dynamic programming over every prefix, without text splitting or path search."""
    byte_ids = set(model.byte_ids.tolist())
    scores = {
        piece: model.scores[piece_id]
        for piece_id, piece in enumerate(model.spellings)
        if piece_id not in byte_ids
    }
    text, prefix_scores = f" {text}", [[0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(end):
            if (piece := text[start:end].encode()) in scores:
                candidates += [total + scores[piece] for total in prefix_scores[start]]
            elif start == end - 1:
                candidates += [
                    total + model.scores[model.byte_ids[list(piece)]].sum()
                    for total in prefix_scores[start]
                ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n_best])
    return [total * SCORE_UNIT for total in prefix_scores[-1]]


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_match_brute_force(spark, model, n_best):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        "Hello,   world!\n",
        "aaaa aaaa aaaa",
        "Привет, мир",
        "🦩",
        random_text(1, 30),
        "=" * 40,
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    segmentations_df = explode_segmentations(
        encode_documents(docs_df, model, n_best)
    ).withColumn("decoded", decode(col("ids"), model))
    rows = segmentations_df.orderBy("doc_id", "rank").collect()
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.score for row in doc_rows] == pytest.approx(
            best_scores(text, model, n_best), abs=1e-9
        )
        assert [row.score for row in doc_rows] == pytest.approx(
            [model.scores[row.ids].sum() * SCORE_UNIT for row in doc_rows]
        )
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        assert {row.decoded for row in doc_rows} == {text}


def test_round_trip_of_edge_case_and_stored_texts(spark, model, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        " leading and trailing ",
        "a" * 20_000,
        random_text(2, 400_000),
        "same",
        "same",
    ]
    texts += read_column(data_dir, "documents", "text")
    result_df = segment_documents(spark, write_documents(tmp_path, texts))
    rows = collect_sorted_by_id(
        result_df.select(
            "doc_id", "n_tokens", "round_trip", decode(col("ids"), model).alias("text")
        )
    )
    assert [row.text for row in rows] == texts
    assert all(row.round_trip for row in rows)
    assert [row.n_tokens for row in rows[:2]] == [0, 0]


def test_tie_breaking_is_independent_of_partitioning(spark, model):
    docs_df = spark.createDataFrame(
        [(seed, f"aaaaaaaaaaa {random_text(seed, 9)}") for seed in range(12)],
        ["doc_id", "text"],
    )
    assert collect_sorted_by_id(
        encode_documents(docs_df.coalesce(1), model)
    ) == collect_sorted_by_id(encode_documents(docs_df.repartition(5), model))


def test_decode_handles_special_and_invalid_ids(spark, model):
    word_id = model.spellings.index(b" word")
    invalid_utf8_id = int(model.byte_ids[0xFF])
    rows = [
        (0, [1, word_id, None, 10**6, -1, 2]),
        (1, [invalid_utf8_id]),
        (2, []),
        (3, None),
    ]
    decoded_df = spark.createDataFrame(rows, "number int, ids array<int>").select(
        "number", decode(col("ids"), model)
    )
    assert [text for _, text in collect_sorted_by_id(decoded_df)] == [
        "word",
        "�",
        "",
        None,
    ]


@pytest.mark.parametrize(
    "texts", [[], [None], [""]], ids=["empty", "only null", "only empty text"]
)
def test_tables_without_text(spark, tmp_path, texts):
    rows = segment_documents(spark, write_documents(tmp_path, texts)).collect()
    assert [(row.ids, row.alternatives) for row in rows] == [
        (None if text is None else [], []) for text in texts
    ]
