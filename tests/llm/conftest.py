import pytest

from reelmood.llm import joins


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins for the duration of the test."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
