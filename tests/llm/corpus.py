"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "words",
    "size",
    "start",
    "rule",
    "rules",
    "row",
    "node",
    "file",
    "shard",
    "score",
    "path",
    "_metadata",
)
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "?!", "😀 naïve İstanbul 日本語\x00 ▁"]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def write_table(data_dir: Path, name: str, **columns: pa.Array) -> str:
    """Write a Parquet table with extra columns to test name collisions, and return the data directory."""
    num_rows = len(next(iter(columns.values())))
    extra_columns = {
        column: pa.array(["extra"] * num_rows, pa.string())
        for column in CONFLICTING_COLUMN_NAMES
    }
    pq.write_table(pa.table(columns | extra_columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_documents(
    data_dir: Path,
    texts: Sequence[str | None],
    ids: Sequence[int | None] = (),
    languages: Sequence[str | None] = (),
) -> str:
    return write_table(
        data_dir,
        "documents",
        doc_id=pa.array(ids or range(len(texts)), pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array(languages or [None] * len(texts), pa.string()),
        source=pa.nulls(len(texts), pa.string()),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )


def write_benchmark(data_dir: Path, texts: Sequence[str | None]) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    return write_table(
        data_dir, "benchmark", item_id=ids, text=pa.array(texts, pa.string())
    )


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas", "ExistingRDD"))
