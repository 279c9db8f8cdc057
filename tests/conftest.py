"""Shared pytest fixtures for the Spark session and temporary storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tapeline.scaling import slices
from tapeline.session import create_session
from tapeline.storage import Location
from tapeline.streaming.medallion import Lake
from tapeline.streaming.runner import Runner

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks once to mimic cluster behavior.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = create_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_slices() -> Iterator[None]:
    """Lower the slice threshold so small test datasets are sliced like production tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "SMALL_SLICE", 5)
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(folder) -> Lake:
    return Lake.under(folder)


@pytest.fixture
def run_once(folder) -> Callable[..., None]:
    """Run a streaming job on the available data. Each call resumes from the same checkpoints."""

    def run(start_job: Callable[..., None], *args, **kwargs) -> None:
        with Runner(folder / "checkpoints", once=True) as runner:
            start_job(runner, *args, **kwargs)

    return run
