"""Usage over time. All periods are UTC and derived from ``ts``; events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    weekday,
)

from tokentrail.functions.text import canonical_name
from tokentrail.functions.times import (
    day_of,
    start_of_day,
    time_diff,
    hour_of,
    hour_start,
    format_duration,
)
from tokentrail.operators.selections import filter_not_null
from tokentrail.operators.usage import order_result, rank_top_n

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def time_span(events: DataFrame) -> DataFrame:
    """Return one row: first and last event times, elapsed seconds and a formatted duration."""
    bounds = events.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    return bounds.withColumns(
        {
            "elapsed_seconds": time_diff("SECOND", "start_ts", "end_ts"),
            "duration": format_duration("start_ts", "end_ts"),
        }
    )


def events_per_day(events: DataFrame) -> DataFrame:
    """Count events per day, sorted by day. Null timestamps and days without events are omitted."""
    return (
        filter_not_null(events, "ts")
        .groupBy(start_of_day("ts").alias("ts_day"))
        .count()
        .orderBy("ts_day")
    )


def events_per_hour(events: DataFrame) -> DataFrame:
    """Count events per calendar hour. Null timestamps and hours without events are omitted."""
    by_hour = filter_not_null(events, "ts").groupBy(
        hour_start("ts").alias("hour_start")
    )
    return by_hour.agg(count("*").alias("events"))


def tokens_per_day(events: DataFrame) -> DataFrame:
    """Aggregate tokens and events per day, sorted by day, with null timestamps in a final row."""
    daily = events.groupBy(day_of("ts").alias("day")).agg(
        F.sum("total_tokens").alias("tokens"), count("*").alias("events")
    )
    return order_result(daily, "day")


def hourly_profile(events: DataFrame) -> DataFrame:
    """Count events per hour of the day, sorted by hour, with null timestamps in a final row."""
    return peak_hours(events, busiest_first=False).drop("place")


def peak_hours(events: DataFrame, busiest_first: bool = True) -> DataFrame:
    """Rank hours of the day, including the null hour, by event count; ``place`` 1 is busiest."""
    hourly = events.groupBy(hour_of("ts").alias("hour")).agg(count("*").alias("events"))
    ranked = rank_top_n(hourly, "-events", "hour", limit=HOURS_PER_DAY + 1)
    ordered = order_result(ranked, "place" if busiest_first else "hour")
    return ordered.select("hour", "events", "place")


def token_spikes(events: DataFrame, by: str = "model", hours: int = 3) -> DataFrame:
    """Return the top calendar hours by tokens per dimension value; ties go to the earlier hour.

    Values are trimmed and compared case-insensitively, and blank values are excluded.
    """
    if hours < 1:
        raise ValueError(f"hours must be at least 1, not {hours}")
    normalized = filter_not_null(
        filter_not_null(events, "ts").withColumn(by, canonical_name(by)), by
    )
    hourly = normalized.groupBy(by, hour_start("ts").alias("hour_start")).agg(
        F.sum("total_tokens").alias("tokens"), count("*").alias("events")
    )
    rank = row_number().over(
        Window.partitionBy(by).orderBy(desc("tokens"), "hour_start")
    )
    ranked = hourly.select(by, rank.alias("place"), "hour_start", "tokens", "events")
    return ranked.where(col("place") <= hours)


def quiet_hours(events: DataFrame, slot_hours: int = 3) -> DataFrame:
    """Rank the week's sliding time slots, one starting each hour, by ascending event count.

    Slots wrap past midnight and from Sunday (weekday 7) into Monday. Events are pre-aggregated
    to one row per user and hour of the week, so only those rows are exploded into slots.
    """
    if not 1 <= slot_hours <= HOURS_PER_WEEK:
        raise ValueError(
            f"slot_hours must be from 1 to {HOURS_PER_WEEK}, not {slot_hours}"
        )
    hour_of_week = weekday("ts") * HOURS_PER_DAY + hour_of("ts")
    hourly = (
        filter_not_null(events, "ts")
        .groupBy(hour_of_week.alias("hour"), "user_email")
        .count()
    )
    exploded = hourly.withColumn(
        "into_slot", explode(lit(list(range(slot_hours))))
    ).select(
        pmod(col("hour") - col("into_slot"), lit(HOURS_PER_WEEK)).alias("slot"),
        "user_email",
        "count",
    )
    all_slots = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        col("id").cast("int").alias("slot"), lit(0).alias("count")
    )
    slot_counts = (
        exploded.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.sum("count").alias("events"), count_distinct("user_email").alias("users")
        )
    )
    return rank_top_n(slot_counts, "events", "slot", limit=HOURS_PER_WEEK).select(
        (col("slot") / HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (col("slot") % HOURS_PER_DAY).alias("start_hour"),
        "events",
        "users",
        "place",
    )
