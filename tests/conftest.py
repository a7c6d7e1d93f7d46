import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starforge.catalog import get_all_queries
from starforge.session import build_session
from starforge.sources.store import TableStore
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST transitions, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                f"-Dderby.stream.error.file={scratch_dir / 'derby.log'} "
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(data_root, tmp_path_factory):
    """Return directories of all twelve tables for the smallest provided, edge-case and empty sets."""
    tables = awkward.tables()
    return {
        "given": str(data_root / "sf0.001"),
        "awkward": awkward.write(tables, tmp_path_factory.mktemp("awkward")),
        "empty": awkward.write(
            dict.fromkeys(tables, []), tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request, spark, data_sets):
    """Provide a future for each selected test parametrized by query ``name`` and ``data_set``.

    On small data, single-threaded planning dominates query time. These hundreds of cases therefore
    run in the background from the start, in a session whose config other tests cannot change.
    """
    session = spark.newSession()
    queries = get_all_queries()

    def run_query(name, data_set):
        return queries[name](session, data_sets[data_set]).toArrow()

    selected_tests = [
        item for item in request.session.items if "data_set" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, data_sets):
    return data_sets[request.param]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
