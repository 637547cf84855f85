"""Quotemill: Spark jobs that turn landed price feeds into a warehouse, metrics and reports."""

import sys

from pyspark import cloudpickle

from quotemill.config import DateRange, JobConfig, MetricSpec, Storage, load_config
from quotemill.session import build_session

__all__ = [
    "DateRange",
    "JobConfig",
    "MetricSpec",
    "Storage",
    "build_session",
    "load_config",
]

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
