"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import (
    audits,
    boards,
    lake,
    market,
    models,
    refinement,
    salaries,
    serving,
    skills,
    streams,
)

QUERY_MODULES = (
    boards,
    refinement,
    lake,
    serving,
    market,
    salaries,
    skills,
    audits,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
