"""Fixtures for running the built-in queries.

A test selects its ``query`` with ``parametrize_queries`` and gets the ``result`` for each
``capture``. Spark query planning dominates runtime on small tables, so queries run concurrently
in a thread pool, ahead of their tests.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support.comparing import Row, collect_rows
from tests.support.odd_capture import write_empty_capture, write_edge_case_capture

PARALLELISM = 4


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    root = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "odd": write_edge_case_capture(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_capture(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def results(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    def run_query(query, capture: str) -> list[Row]:
        return collect_rows(query(spark.newSession(), data_dirs[capture]))

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    runs = dict.fromkeys(
        (t.callspec.params["query"], t.callspec.params["capture"]) for t in tests
    )
    pool = ThreadPoolExecutor(PARALLELISM)
    yield {args: pool.submit(run_query, *args) for args in runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, query, capture) -> list[Row]:
    return results[query, capture].result()


@pytest.fixture
def table(data_dirs, capture) -> Callable[[str], list[Row]]:
    """Return a function that reads one of the capture's input tables without Spark."""
    return lambda name: collect_rows(
        pq.read_table(f"{data_dirs[capture]}/{name}.parquet")
    )
