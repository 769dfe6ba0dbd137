"""Discovery of the predefined runs, for lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tokentrail.plans import (
    activity,
    exports,
    forecasts,
    loading,
    people,
    quality,
    streams,
    summaries,
    usage,
)

_MODULES = (
    loading,
    exports,
    usage,
    people,
    activity,
    quality,
    summaries,
    forecasts,
    streams,
)


@dataclass(frozen=True)
class RunDefinition:
    """A run's function and, if it has a fixed expected result, its reference SQL."""

    function: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the run's docstring."""
        return inspect.getdoc(self.function).splitlines()[0]


def runs() -> dict[str, RunDefinition]:
    """Return all public ``(spark, data_dir)`` functions in the run modules, keyed by name."""
    return {
        name: RunDefinition(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
