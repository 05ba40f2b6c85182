"""Timestamp arithmetic that is independent of the session time zone.

Source timestamps have no time zone (``timestamp_ntz``). Spark's ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone, which shifts those that fall
in a daylight-saving gap, so these helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {timestamp}")
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def get_load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return the timestamp for all rows of a load: ``loaded_at``, or else the query start time."""
    if loaded_at is None:
        return current_timestamp()
    if loaded_at.tzinfo is None:
        raise ValueError(f"a load instant needs a time zone, got {loaded_at}")
    return lit(loaded_at)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def to_nearest_millisecond(time: Column) -> Column:
    """Round a ``timestamp_ntz`` to the nearest millisecond, with ties rounding up."""
    # Interval division rounds ties away from zero, so use an origin that keeps intervals positive.
    origin = timestamp_ntz_literal(datetime.min)
    return origin + (time - origin) / 1000 * 1000


def start_of_hour(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(time))


def local_start_of_day(day: Column, tz: str) -> Column:
    """Return the instant ``day`` starts in time zone ``tz``, using the offset in effect then."""
    start_utc = convert_timezone(lit(tz), lit("UTC"), day.cast("timestamp_ntz"))
    return timestamp_seconds((start_utc - timestamp_ntz_literal(EPOCH)).cast("long"))


def to_local_timestamp(instant: Column, tz: str) -> Column:
    """Convert ``instant`` to a local ``timestamp_ntz`` in time zone ``tz``."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
    return convert_timezone(
        lit("UTC"), lit(tz), timestamp_ntz_literal(EPOCH) + since_epoch
    )
