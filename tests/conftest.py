import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmood.operators.explanation import SentimentAnalyzer
from reelmood.operators.preprocessing import WordLists
from reelmood.plans.inputs import load_analyzer
from reelmood.session import create_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a non-UTC time zone to catch results that depend on the session time zone."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the sample dataset of about 2,000 reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small synthetic tables covering edge cases and return their folder."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def word_lists(spark, odd_dir) -> WordLists:
    return WordLists.read(spark, odd_dir)


@pytest.fixture(scope="session")
def analyzer(spark, odd_dir) -> SentimentAnalyzer:
    return load_analyzer(spark, odd_dir)
