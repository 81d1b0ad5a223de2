"""SparkSession setup for the CLI. All jobs can also run in a caller-provided session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.app.name": "reelmood",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column operation adds up to one second of planning time per job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``overrides`` applied to ``SETTINGS``. Master and sizing are left to the cluster."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
