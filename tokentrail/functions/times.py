"""Event timestamp helpers.

Timestamps are UTC values of type ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values through the session time zone, which shifts those that fall
in a daylight-saving gap. These helpers avoid that conversion and are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_sub,
    day,
    expr,
    floor,
    hour,
    lit,
    months_between,
    pmod,
    replace,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    trunc,
    when,
)

from tokentrail.functions.columns import ColumnOrName, to_column

# The largest epoch time that fits in 64 bits as nanoseconds. Larger values are in the wrong unit.
MAX_EPOCH_MS = 9_223_372_036_854

_ISO_MS = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def valid_epoch_ms(milliseconds: ColumnOrName) -> Column:
    """Return epoch milliseconds unchanged, or null if out of range."""
    milliseconds = to_column(milliseconds)
    return when(milliseconds.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), milliseconds)


def from_epoch_ms(milliseconds: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if missing or out of range."""
    return timestamp_add("MILLISECOND", valid_epoch_ms(milliseconds), _epoch())


def from_epoch_us(microseconds: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", to_column(microseconds), _epoch())


def time_diff(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole units (``"SECOND"``, ``"MILLISECOND"``...) from start to end."""
    return call_function(
        "div", to_column(end) - to_column(start), expr(f"INTERVAL 1 {unit}")
    )


def to_epoch_us(time: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return time_diff("MICROSECOND", _epoch(), time)


def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    microseconds = to_epoch_us(time)
    return from_epoch_us(microseconds - pmod(microseconds, lit(seconds * 1_000_000)))


def hour_of(time: ColumnOrName) -> Column:
    """Extract the hour of the day, 0 to 23."""
    return hour(to_column(time))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return floor_time(time, 3600)


def day_of(time: ColumnOrName) -> Column:
    """Extract the date from a timestamp."""
    return to_column(time).cast("date")


def start_of_day(time: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return day_of(time).cast("timestamp_ntz")


def start_of_week(time: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(time), "week")


def start_of_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def _seconds_and_fraction(time: ColumnOrName) -> tuple[Column, Column]:
    text = replace(to_column(time).cast("string"), lit(" "), lit("T"))
    return substring_index(text, ".", 1), split_part(text, lit("."), lit(2))


def to_iso(time: ColumnOrName) -> Column:
    """Format as ``2024-03-05T07:08:09.010000``, omitting fractional seconds if they are zero."""
    seconds, fraction = _seconds_and_fraction(time)
    with_fraction = concat(seconds, lit("."), rpad(fraction, 6, "0"))
    return when(fraction == "", seconds).otherwise(with_fraction)


def to_iso_ms(time: ColumnOrName) -> Column:
    """Text like ``2024-03-05T07:08:09.010Z``, the form clients put in ``event.timestamp``."""
    seconds, fraction = _seconds_and_fraction(time)
    return concat(seconds, lit("."), rpad(fraction, 3, "0"), lit("Z"))


def from_iso_ms(text: ColumnOrName) -> Column:
    """Parse the :func:`to_iso_ms` format; return null for other formats or invalid timestamps."""
    text = to_column(text)
    return when(text.rlike(_ISO_MS), text.try_cast("timestamp_ntz"))


def iso_to_epoch_ms(text: ColumnOrName) -> Column:
    """Parse a string with :func:`from_iso_ms` and return epoch milliseconds."""
    return time_diff("MILLISECOND", _epoch(), from_iso_ms(text))


def format_duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """A compact duration such as ``1y 1mo 16d 3h 5m 6s``, or ``N/A`` without both bounds.

    Years, months and days compare the two dates, while hours, minutes and seconds are what
    is left of the elapsed time after whole days. So 23:00 to 01:00 next day is ``1d 2h``.
    """
    start_date, end_date = day_of(start), day_of(end)
    month_borrow = (day(end_date) < day(start_date)).cast("int")
    months = (
        months_between(start_of_month(end_date), start_of_month(start_date)).cast("int")
        - month_borrow
    )
    previous_month_days = day(date_sub(start_of_month(end_date), 1))
    seconds = time_diff("SECOND", start, end)
    components = {
        "y": floor(months / 12),
        "mo": months % 12,
        "d": day(end_date) - day(start_date) + month_borrow * previous_month_days,
        "h": floor(seconds % 86_400 / 3600),
        "m": floor(seconds % 3600 / 60),
        "s": seconds % 60,
    }
    parts = [
        when(amount > 0, concat(amount, lit(unit)))
        for unit, amount in components.items()
    ]
    formatted = concat_ws(" ", *parts)
    return (
        when(seconds.isNull(), "N/A").when(formatted == "", "0s").otherwise(formatted)
    )
