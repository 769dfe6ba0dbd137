"""Dashboard datasets: the fixed panels, and the reports a user can select by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tokentrail.functions.times import day_of
from tokentrail.operators import timeline, usage, workforce

REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "tokens_per_day": lambda events, _: timeline.tokens_per_day(events),
    "tokens_by_level": workforce.tokens_by_level,
    "peak_hours": lambda events, _: timeline.peak_hours(events),
    "model_usage": lambda events, _: usage.model_usage(events),
}

# Maps dashboard display titles to report names.
REPORT_TITLES = {
    "Token consumption trends": "tokens_per_day",
    "Usage by seniority": "tokens_by_level",
    "Peak usage hours": "peak_hours",
    "Most used models": "model_usage",
}


def run_report(name: str, events: DataFrame, employees: DataFrame) -> DataFrame:
    """Run a report by name or title, raising ``ValueError`` if it is unknown."""
    report = REPORTS.get(REPORT_TITLES.get(name, name))
    if report is None:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return report(events, employees)


def dashboard_panels(
    events: DataFrame, employees: DataFrame, daily_usage: DataFrame
) -> DataFrame:
    """Return the main dashboard panels in long format: ``panel``, ``label`` and ``value``.

    ``daily_usage`` is the daily rollup of ``events`` and supplies the daily time series.
    """
    metrics = usage.overview(events, employees)
    dated_usage = daily_usage.dropna(subset="period_start")
    panels = {
        "overview": metrics.unpivot([], metrics.columns, "label", "value"),
        "events_per_day": dated_usage.groupBy(day_of("period_start")).sum("events"),
        "tokens_by_role": workforce.tokens_by_role(events, employees),
        "top_users": usage.top_users_by_events(events).drop("place"),
    }
    labelled_panels = [
        panel.toDF("label", "value").select(
            lit(name).alias("panel"), col("label").cast("string"), "value"
        )
        for name, panel in panels.items()
    ]
    return reduce(DataFrame.union, labelled_panels)
