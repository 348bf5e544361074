import os
from contextlib import ExitStack

import pytest

from drawhouse.model.warehouse import Warehouse
from drawhouse.session import changed_settings, local_session
from drawhouse.sources.feeds import read_feeds
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use a time zone with DST and a half-hour offset, since results must not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Some tests lose shuffle output more often than the default stage retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Compilation dominates the runtime of thousands of tiny queries, so limit JIT overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feeds(spark, tmp_path_factory):
    """Return a factory that builds raw feeds from rows keyed by table name."""
    return lambda **rows: read_feeds(
        spark, write_tables(tmp_path_factory.mktemp("feeds"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-table code paths on small inputs: salting, prefiltering, multiple partitions."""
    configure(
        {
            "spark.drawhouse.broadcastBytes": "-1",
            "spark.drawhouse.largeTableBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
