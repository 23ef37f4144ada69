"""Find the ready-made queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from growthcast.queries import (
    analysis,
    cleaning,
    custom,
    evaluation,
    features,
    files,
    jobs,
    models,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions of a session and a data folder that a module defines."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and len(inspect.signature(function).parameters) == 2
    }


def get_all_queries() -> dict[str, Query]:
    """Every ready-made query by its name."""
    modules = [files, series, features, cleaning, analysis, models, evaluation]
    modules += [jobs, custom, streams]
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
