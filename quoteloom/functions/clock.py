"""Wall-clock arithmetic that is independent of the Spark session time zone.

`date_trunc`, `window` and `to_timestamp` all convert through that zone and shift times that fall into one
of its daylight-saving gaps, so this module uses interval arithmetic on `timestamp_ntz` values instead.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    minute,
    second,
    unix_micros,
)

from quoteloom.rules import MINUTES_PER_DAY, MarketClock

BAR_MINUTES = 5
MICROS_PER_SECOND = 1_000_000


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def minutes(count: int | Column) -> Column:
    """Return an interval of `count` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def _microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def to_market_time(instant: Column, clock: MarketClock) -> Column:
    """Convert `instant` to the market's local time, preserving fractional seconds."""
    offset_micros = clock.utc_offset_minutes * 60 * MICROS_PER_SECOND
    return midnight(date(1970, 1, 1)) + _microsecond() * (
        unix_micros(instant) + offset_micros
    )


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return timestamp.cast("date")


def within_days(timestamp: Column, first_day: date, last_day: date) -> Column:
    """Check whether `timestamp` is in an inclusive date range. Supports Parquet predicate pushdown."""
    return (timestamp >= midnight(first_day)) & (
        timestamp < midnight(last_day) + minutes(MINUTES_PER_DAY)
    )


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(timestamp) * 60 + minute(timestamp)


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a wall-clock timestamp to whole seconds."""
    return timestamp - _microsecond() * (
        micros_between(midnight(date.min), timestamp) % MICROS_PER_SECOND
    )


def in_session(timestamp: Column, clock: MarketClock) -> Column:
    """Check whether `timestamp` is in the polling session, including all of its last minute."""
    return minute_of_day(timestamp).between(clock.session_start, clock.session_end)


def at_minute_edge(timestamp: Column, clock: MarketClock) -> Column:
    """Check whether `timestamp` falls in one of the scheduled polling seconds."""
    return second(timestamp).isin(*clock.edge_seconds)


def validate_bucket_width(width: int) -> int:
    """Return `width`, or raise `ValueError` unless it is a positive integer that divides 60 minutes."""
    if not isinstance(width, int) or width <= 0 or 60 % width:
        raise ValueError(f"a bucket width must divide 60 minutes, got {width!r}")
    return width


def bucket_number(timestamp: Column, width: int = BAR_MINUTES) -> Column:
    """Return the sequential bucket number, counted from year 1 so that integer division always rounds down."""
    return call_function(
        "div", timestamp - midnight(date.min), minutes(validate_bucket_width(width))
    )


def bucket_time(number: Column, width: int | Column = BAR_MINUTES) -> Column:
    """Convert a bucket number to its start time. This costs more than the reverse, so prefer grouping by number."""
    return midnight(date.min) + minutes(width) * number


def bucket_start(timestamp: Column, width: int = BAR_MINUTES) -> Column:
    """Return the start of the hour-aligned bucket containing `timestamp`, or null for null input."""
    return bucket_time(bucket_number(timestamp, width), width)


def micros_between(start: Column, end: Column) -> Column:
    """Return `end - start` in microseconds."""
    return call_function("div", end - start, _microsecond())


def time_id_sort_key(timestamp: Column, row_id: Column) -> Column:
    """Build a numeric sort key that orders rows within a day by time, then by id.

    A struct key would force Spark to use sort aggregation instead of hash aggregation.
    """
    micros_of_day = micros_between(midnight(date.min), timestamp) % (
        MINUTES_PER_DAY * 60 * MICROS_PER_SECOND
    )
    return micros_of_day.cast("decimal(11)") * Decimal(2**64) + row_id


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
