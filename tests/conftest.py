import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from factloom.session import start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[8]",
            "spark.sql.shuffle.partitions": "3",
            # Use a time zone with DST to catch unintended conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            # Reduce codegen overhead, which is significant across thousands of tiny jobs.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def for_all_cases(request):
    """Return a runner that calls ``case_fn`` concurrently with the parameters of each selected case of a test.

    Small Spark jobs spend most of their time waiting, so this is much faster than running cases sequentially.
    The runner returns one completed future per case, keyed by the case's parameter value.
    """

    def run_cases(test_fn, case_fn):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_fn
        ]
        with ThreadPoolExecutor(4) as pool:
            return {
                value: pool.submit(case_fn, value)
                for case in cases
                for value in case.values()
            }

    return run_cases


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def several_partitions(set_conf):
    """Stop AQE from coalescing small tables into one partition, which would hide partition boundary bugs."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
