"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans import (
    cleaning,
    ingestion,
    load_data,
    models,
    monitoring,
    publishing,
    traders,
    upkeep,
    windows,
)
from tapeline.sources.capture import DataDir

Query = Callable[[SparkSession, DataDir], DataFrame]

_PIPELINE_MODULES = (publishing, ingestion, cleaning, windows)
_AUXILIARY_MODULES = (upkeep, traders, monitoring, load_data, models)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_PIPELINE_MODULES, *_AUXILIARY_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return query.__doc__.splitlines()[0]
