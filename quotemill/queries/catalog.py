"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries import (
    ingestion,
    investing,
    loads,
    metrics,
    models,
    performance,
    quality,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    quality,
    metrics,
    performance,
    investing,
    loads,
    ticks,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
