from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfloom.jobs.load import load_catalog
from shelfloom.schema import Catalog
from shelfloom.session import local_session
from shelfloom.sources.tables import open_catalog
from tests import samples
from tests.support import NO_BROADCAST_CONF, settings


def pytest_addoption(parser):
    parser.addoption(
        "--no-broadcasts", action="store_true", help="shuffle every lookup"
    )


@pytest.fixture(scope="session")
def spark(pytestconfig):
    session = local_session(
        settings=NO_BROADCAST_CONF if pytestconfig.option.no_broadcasts else None
    )
    yield session
    session.stop()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark: SparkSession):
    """Run a test with broadcast joins, then with the shuffle joins used for large lookup tables."""
    with settings(spark, NO_BROADCAST_CONF if request.param == "shuffled" else {}):
        yield


@pytest.fixture(scope="session")
def small_dump(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("dump") / "small.txt"
    path.write_text(samples.SMALL_DUMP, encoding="utf-8")
    return path


@pytest.fixture(scope="session")
def small_store(spark: SparkSession, small_dump: Path, tmp_path_factory) -> str:
    """Return the path of a store loaded from the small dump. Tests must treat it as read-only."""
    store_path = str(tmp_path_factory.mktemp("store"))
    load_catalog(spark, str(small_dump), store_path)
    return store_path


@pytest.fixture(scope="session")
def small_catalog(spark: SparkSession, small_store: str) -> Catalog:
    return open_catalog(spark, small_store)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
