"""Shared fixtures for Spark sessions and input directories.

Small jobs leave most cores idle, so tests that depend only on these fixtures run concurrently.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from clickloom.dimensions.stored import store_dimensions
from clickloom.operators.skew import MIN_SLICE_ROWS_SETTING
from clickloom.runtime import SESSION_SETTINGS
from clickloom.sources.tables import Inputs
from clickloom.storage.tables import TableWrite
from tests.awkward import generate_edge_case_tables
from tests.support import get_executed_plan, session_with, write_inputs

SHARED_FIXTURES = (
    "spark",
    "cramped",
    "many_tasks",
    "small_dir",
    "large_dir",
    "awkward",
    "awkward_dir",
    "dimensions",
)

CONSTRAINED_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a DST time zone, which must not affect any result. Codegen fallback is disabled."""
    derby_home = f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}"
    settings = {
        **SESSION_SETTINGS,
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {derby_home}",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session that forces large-scale code paths on small data: auto-broadcast is off and hot keys are split."""
    return session_with(spark, CONSTRAINED_SETTINGS)


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Like ``cramped``, but with 32 shuffle partitions and AQE disabled so they are not coalesced."""
    return session_with(
        spark,
        {
            **CONSTRAINED_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        },
    )


@pytest.fixture(params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def dimensions(spark, awkward_dir, tmp_path_factory):
    """Stored dimension tables built from the edge-case inputs."""
    return store_dimensions(
        Inputs(spark, awkward_dir), str(tmp_path_factory.mktemp("dimensions"))
    )


@pytest.fixture(scope="session")
def checked_plans():
    """Fail any table write or checkpoint that uses a Cartesian product, nested loop join or row-wise Python UDF."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args):
            plan = get_executed_plan(get_df(self))
            assert not [
                node
                for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
                if node in plan
            ]
            return method(self, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            TableWrite,
            "stage",
            with_plan_check(TableWrite.stage, lambda write: write.rows),
        )
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_check(DataFrame.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="session", autouse=True)
def started_tests(request, tmp_path_factory, checked_plans):
    """Submit selected tests to a thread pool if they use only parametrized values, shared fixtures and ``tmp_path``."""

    def resolve_argument(argument):
        if argument == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return (
            request.getfixturevalue(argument)
            if argument in SHARED_FIXTURES
            else argument
        )

    kwargs_by_test = {}
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        arg_names = inspect.signature(item.function).parameters
        if all(
            name in (*parameters, *SHARED_FIXTURES, "tmp_path") for name in arg_names
        ):
            kwargs_by_test[item] = {
                name: resolve_argument(parameters.get(name, name)) for name in arg_names
            }
    pool = ThreadPoolExecutor(8)
    yield {
        item: pool.submit(item.function, **kwargs)
        for item, kwargs in kwargs_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted test instead of running it again."""
    future = pyfuncitem.funcargs["started_tests"].get(pyfuncitem)
    if future is None:
        return None
    future.result()
    return True
