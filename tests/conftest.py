"""Shared fixtures. TEST_DATA_DIR names the folder that holds the sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from seismark.plans.geocoding import ingest_index
from seismark.session import build_session
from seismark.sources.warehouse import Warehouse
from tests import awkward_tables, builders


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("seismark-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session", autouse=True)
def no_waiting() -> Iterator[None]:
    """Disable retry delays so that a broken step fails its test quickly."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("seismark.session.sleep", lambda seconds: None)
        yield


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_executed_plan(df: DataFrame) -> str:
        df.toArrow()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def index(spark):
    """Build a spatial index of the test zones in :mod:`tests.builders`, with the ingest distance limit."""
    return ingest_index(builders.make_boundaries_df(spark))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
