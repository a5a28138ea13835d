"""Registry of all queries, used to list them and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termtrail.queries import (
    checkpoints,
    cohorts,
    dashboard,
    evaluation,
    models,
    records,
    samples,
    serving,
    streams,
    trajectories,
    transitions,
    uploads,
)

_QUERY_MODULES = (
    records,
    trajectories,
    transitions,
    cohorts,
    uploads,
    checkpoints,
    samples,
    models,
    evaluation,
    dashboard,
    serving,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.signature(function).return_annotation is DataFrame
}
