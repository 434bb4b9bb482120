"""UTC time arithmetic on epoch microseconds.

Spark's calendar functions and day intervals depend on the session time zone. These helpers do not,
so a job gives the same result in any session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LAST_MILLISECOND_OF_9999 = 253_402_300_799_999


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / micros(SECOND)


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``period`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(period)))
    )


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the exclusive end of the period containing ``timestamp``."""
    return shift(floor_time(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return F.when(
        millis.between(0, LAST_MILLISECOND_OF_9999), F.timestamp_millis(millis)
    )


def format_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC as ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    micros_of_day = F.pmod(F.unix_micros(timestamp), F.lit(micros(DAY)))
    return F.when(
        micros_of_day.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d",
            utc_date(timestamp).cast("string"),
            F.floor(micros_of_day / micros(HOUR)),
            F.floor(micros_of_day / micros(MINUTE)) % 60,
            F.floor(micros_of_day / micros(SECOND)) % 60,
            micros_of_day % micros(SECOND),
        ),
    )


def parse_iso(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds as UTC; null if malformed."""
    is_well_formed = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def time_literal(value: datetime | None) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal, or ``None`` to null."""
    return F.lit(value).cast("timestamp")


def latest_time(df: DataFrame, column: str) -> datetime | None:
    """Eagerly compute the maximum of a timestamp column, or ``None`` if it has no values."""
    return _collect_timestamp(df, F.max(column))


def earliest_time(df: DataFrame, column: str) -> datetime | None:
    """Eagerly compute the minimum of a timestamp column, or ``None`` if it has no values."""
    return _collect_timestamp(df, F.min(column))


def max_timestamp(first: datetime | None, second: datetime | None) -> datetime | None:
    """Return the later of two timestamps, ignoring ``None``."""
    return max(filter(None, (first, second)), default=None)


def _collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    epoch_micros = df.agg(F.unix_micros(agg_expr)).first()[0]
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND
