"""Fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from crossgrain.queries import QUERIES
from crossgrain.session import session_builder
from tests.helpers import NO_BROADCAST

# Tests run many short queries on small data, so favour fast JIT compilation over optimised code.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    " -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Map each requested ``(data, name)`` case to a future of the query's dtypes and rows.

    Small queries spend most of their time in single-threaded planning, so several run concurrently.
    """

    def run_query(dataset, query_name):
        session = spark.newSession()
        for key, value in folders[dataset].settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[query_name](session, folders[dataset].path)
        return result_df.dtypes, result_df.collect()

    # The first stream would start the callback server, but concurrent streams would race to do so.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        (test.callspec.params["data"], test.callspec.params["name"])
        for test in request.session.items
        if test.module is request.module and "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override session configs for the duration of one test."""
    original_values = {}

    def set_config(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins to exercise the code paths for large tables."""
    for key, value in NO_BROADCAST.items():
        configure(key, value)


@pytest.fixture
def paths(tmp_path):
    """Return a factory that builds output paths under ``tmp_path`` as job keyword arguments."""
    return lambda *names: {name: str(tmp_path / "written" / name) for name in names}
