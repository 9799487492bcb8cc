"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path
from threading import Event, Thread

import pytest

from hemicycle.session import build_session
from hemicycle.sources.warehouse import Warehouse
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny plans once each, so the optimising JIT compiler isn't worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force operators to use their large-data code paths on small inputs."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    """Run a test twice: with default settings, then with broadcasts disabled and a low hot-key threshold."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield request.param


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle outputs."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs_periodically() -> None:
        for _ in range(15):
            if stop_event.wait(0.7):
                return
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    fault_injector = Thread(target=drop_shuffle_outputs_periodically)
    fault_injector.start()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
    stop_event.set()
    fault_injector.join()
