"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmine.queries import (
    clustering,
    factors,
    graphs,
    itemsets,
    loading,
    predictions,
    similarity,
    streams,
    summaries,
)

_MODULES = (
    loading,
    summaries,
    itemsets,
    similarity,
    predictions,
    factors,
    clustering,
    graphs,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public ``(spark, sf_dir)`` function defined in a query module, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
