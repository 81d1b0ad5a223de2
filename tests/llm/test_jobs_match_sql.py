import duckdb
import pytest

from reelmood.llm import jobs, jobs_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS_SQL),
        (jobs.near_duplicate_report, jobs_sql.NEAR_DUPLICATE_REPORT_SQL),
    ],
    ids=["nearest embeddings", "near duplicates"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert_same_rows(
            job(spark, data_dir).toArrow(), connection.sql(sql).to_arrow_table()
        )
