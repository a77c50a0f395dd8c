import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from minutebook.session import SETTINGS
from minutebook.sinks.store import Store
from minutebook.sources.tables import Tables
from tests.support.awkward import generate_edge_case_tables
from tests.support.files import write_tables

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset, so every test also checks time zone independence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.executorEnv.PYTHONPATH", str(REPO_ROOT))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    """Provide a full set of input tables: realistic data or edge cases (ties, nulls, unusual text)."""
    if request.param == "sample":
        return str(sample_dir / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows. Omitted tables are empty."""

    def build_tables(**rows_by_table):
        return Tables(
            spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
        )

    return build_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
