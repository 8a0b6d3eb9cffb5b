import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from laplake.session import build_session
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import assert_as_stated, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once, to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On small test data, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=500m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def cluster_spark(spark):
    """Return a session with auto-broadcast disabled, as for large tables, and a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    return session


@pytest.fixture(scope="session")
def sample_source():
    """Return the path to realistic sample feeds."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """Write small edge-case feeds with ties, nulls, duplicates and boundary values."""
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=1)
    )


def _get_session_and_source(request, setting_name):
    session_fixture = {"sample": "spark", "odd": "cluster_spark"}[setting_name]
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{setting_name}_source"
    )


@pytest.fixture(params=["sample", "odd"])
def setting(request):
    """Return a session and source: ``spark`` with samples, or ``cluster_spark`` with edge cases."""
    return _get_session_and_source(request, request.param)


@pytest.fixture(scope="module")
def assert_matches_statement(request):
    """Precompute the module's ``assert_as_stated`` checks and return a lookup by query and setting.

    Small queries spend most of their time in single-threaded planning, so they run concurrently.
    """
    cases = [
        (
            item.callspec.params["query"],
            _get_session_and_source(request, item.callspec.params["setting"]),
        )
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            case: pool.submit(assert_as_stated, case[0], *case[1]) for case in cases
        }
    return lambda query, setting: futures[query, setting].result()
