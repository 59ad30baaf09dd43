"""Registry of built-in queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbcast.queries import (
    accuracy,
    baselines,
    dashboard,
    features,
    forecasts,
    patterns,
    streams,
    trips,
)

TOPICS = (trips, features, patterns, baselines, forecasts, accuracy, dashboard, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every query module, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }
