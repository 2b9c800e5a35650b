import os
from pathlib import Path

import pytest

from eventatlas.operators.lookup import BROADCAST_LIMIT_KEY
from eventatlas.session import build_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def marred_dir():
    """Directory of sample tables with injected nulls, duplicate rows and duplicate keys."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables in which most rows are edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty standard tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["as_small", "as_large"])
def any_size(request, configure):
    """Run a test twice: with default settings, and forcing the shuffle joins used for large inputs."""
    if request.param == "as_large":
        configure({BROADCAST_LIMIT_KEY: "0"})
