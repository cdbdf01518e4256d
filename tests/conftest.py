"""Shared fixtures for the Spark session, review store and input table directories."""

import os

import pytest

from starledger.session import build_session
from starledger.sources.store import ReviewStore
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a half-hour UTC offset and DST to expose time zone dependence."""
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """Create an empty review store."""
    return ReviewStore(spark, str(tmp_path / "store")).create()


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to 10,000 realistic reviews with their images, dumps and feed."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write small input tables with ties, boundary values, edge-case IDs and duplicates."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
