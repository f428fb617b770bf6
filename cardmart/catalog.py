"""Registry of built-in queries by name. Each query takes `(spark, data_dir)` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

import cardmart.analytics.queries
import cardmart.models.queries
import cardmart.plans.queries
import cardmart.quality.mappings
import cardmart.quality.queries
import cardmart.sources.queries
import cardmart.streaming.queries

MODULES = (
    cardmart.plans.queries,
    cardmart.sources.queries,
    cardmart.quality.queries,
    cardmart.quality.mappings,
    cardmart.analytics.queries,
    cardmart.streaming.queries,
    cardmart.models.queries,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
