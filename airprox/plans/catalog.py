"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airprox.plans import (
    borders,
    dashboard,
    exposure,
    feed,
    incidents,
    models,
    proximity,
    retention,
    risk,
    streams,
    traffic,
    zones,
)

_QUERY_MODULES = (
    feed,
    borders,
    zones,
    proximity,
    risk,
    dashboard,
    retention,
    incidents,
    exposure,
    traffic,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
