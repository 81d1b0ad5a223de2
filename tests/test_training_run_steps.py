"""Tests for dependencies between training pipeline steps. Model fitting is stubbed with saved models."""

from threading import Barrier

import pytest

from reelmood.plans import training
from reelmood.sources.folders import current_version
from reelmood.sources.model_store import load_models
from reelmood.sources.tables import read_table


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    read_table(spark, odd_dir, "reviews").write.partitionBy("source_split").parquet(
        str(tmp_path / "source")
    )
    monkeypatch.setattr(
        training, "fit_contenders", lambda *_: load_models(spark, odd_dir)
    )
    return lambda: training.train_and_compare_models(
        spark, odd_dir, tmp_path / "source", tmp_path
    )


def test_independent_steps_run_concurrently(spark, run, tmp_path, monkeypatch):
    def wrap_with_barrier(barrier: Barrier, step):
        def wrapper(*args):
            barrier.wait(timeout=120)
            return step(*args)

        return wrapper

    concurrent_groups = (
        ("store_sample", "with_folds"),
        ("fit_contenders", "corpus_profile"),
        ("save_models", "write_profile", "write_evaluation"),
    )
    for step_names in concurrent_groups:
        barrier = Barrier(len(step_names))
        for name in step_names:
            monkeypatch.setattr(
                training, name, wrap_with_barrier(barrier, getattr(training, name))
            )
    assert run().where("is_best").count() == 1
    assert all(
        current_version(spark, tmp_path / output)
        for output in ("corpus", "sample", "models", "reports")
    )


def test_reports_are_not_published_if_model_save_fails(
    spark, run, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("No space left")

    monkeypatch.setattr(training, "save_models", raise_disk_full)
    with pytest.raises(OSError, match="No space left"):
        run()
    assert current_version(spark, tmp_path / "reports") is None
