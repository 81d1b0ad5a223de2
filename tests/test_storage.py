"""Tests for versioned writes, checkpoints, upserts and model persistence."""

import logging
import random
from pathlib import Path

import pytest

from reelmood.functions.labels import DEFAULT_MODEL
from reelmood.operators.preprocessing import preprocess
from reelmood.sources import model_store
from reelmood.sources.folders import new_version, publish_table, read_published
from reelmood.sources.model_store import load_models, save_features, save_models
from reelmood.sources.scratch import materialize, get_checkpoint_folder
from reelmood.sources.tables import read_table
from reelmood.sources.upserts import UpsertTable
from tests.odd_tables import write_edge_case_tables, write_table
from tests.support import collect_sorted_rows


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing or unfinished"):
        read_published(spark, tmp_path)
    publish_table(spark.range(1), tmp_path)
    with pytest.raises(InterruptedError), new_version(spark, tmp_path) as folder:
        spark.range(2).write.parquet(folder)
        raise InterruptedError
    assert read_published(spark, tmp_path).count() == 1
    publish_table(spark.range(3), tmp_path)
    assert read_published(spark, tmp_path).count() == 3


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    schema = spark.createDataFrame([], "value string, key int").schema
    table = UpsertTable(spark, str(tmp_path), schema, ("key",), max_changes=2)
    expected = {}
    assert table.read().collect() == []
    for changes in [
        {1: "a", 2: "b"},
        {2: "c"},
        {2: "c"},
        {},
        {1: None, 3: "d"},
        {3: "e"},
    ]:
        table.upsert(
            spark.createDataFrame(
                [(value, key) for key, value in changes.items()], schema
            )
        )
        expected |= changes
        assert {row.key: row.value for row in table.read().collect()} == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_reloaded_models_produce_identical_scores(spark, odd_dir, word_lists, tmp_path):
    original = load_models(spark, odd_dir)
    save_models(original, tmp_path)
    reviews_df = preprocess(read_table(spark, odd_dir, "reviews"), word_lists)
    reloaded = load_models(spark, tmp_path)
    assert collect_sorted_rows(
        reloaded.score(reviews_df, "review_id")
    ) == collect_sorted_rows(original.score(reviews_df, "review_id"))


def test_interrupted_save_keeps_previous_models_loadable(
    spark, odd_dir, tmp_path, monkeypatch
):
    all_models = load_models(spark, odd_dir)
    save_models(all_models.only(DEFAULT_MODEL), tmp_path / "published")

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(model_store, "_save_linear", raise_interrupted)
    for name in ("published", "new"):
        with pytest.raises(InterruptedError):
            save_models(all_models, tmp_path / name)
    assert [
        model.name for model in load_models(spark, tmp_path / "published").models
    ] == [DEFAULT_MODEL]
    with pytest.raises(FileNotFoundError, match="missing or unfinished"):
        load_models(spark, tmp_path / "new")


def test_load_models_reports_missing_artifacts(spark, odd_dir, tmp_path):
    save_features(
        read_table(spark, odd_dir, "saved_terms"), "tfidf", tmp_path / "vocabulary"
    )
    with pytest.raises(FileNotFoundError, match="no classifier named TF-IDF"):
        load_models(spark, tmp_path / "vocabulary", DEFAULT_MODEL)
    write_table(
        tmp_path,
        "saved_models",
        [(DEFAULT_MODEL, 0, 1, "tfidf", 0.0, [1.0], None, None)],
    )
    with pytest.raises(FileNotFoundError, match="lacks the table saved_terms"):
        load_models(spark, tmp_path)


def test_load_models_rejects_inconsistent_artifacts(spark, tmp_path):
    write_edge_case_tables(tmp_path, saved_terms=[("film", 0, 1.0)])
    with pytest.raises(ValueError, match="but 1 come with it"):
        load_models(spark, tmp_path)
    write_edge_case_tables(tmp_path, saved_terms=[("film", 0, 1.0), ("plot", 2, 1.0)])
    with pytest.raises(ValueError, match="without gaps"):
        load_models(spark, tmp_path)
