"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hexgrowth.queries import (
    builds,
    grid,
    maps,
    models,
    patterns,
    quality,
    reports,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (builds, grid, maps, reports, patterns, quality, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
