"""Query lookup by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closecall.queries import (
    dashboard,
    evaluation,
    loading,
    market,
    marts,
    modelling,
    quality,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            marts,
            quality,
            modelling,
            dashboard,
            evaluation,
            market,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
