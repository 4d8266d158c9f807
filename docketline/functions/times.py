"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# YYYY-MM-DDThh:mm:ss with optional fractional seconds and an optional Z or UTC offset.
_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
_OFFSET_LENGTH = len("+hh:mm")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def at(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. ``lit`` would interpret a naive datetime in the system time zone."""
    return F.to_timestamp_ntz(F.lit(as_utc(dt).isoformat()))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware Spark timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), at(datetime(1970, 1, 1))
    )


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def full_periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count the full periods elapsed. Avoids ``timestamp_diff``, which shifts timestamps that fall in a DST gap."""
    return integer_divide(as_column(end) - as_column(start), period)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the fractional duration between two timestamps in the given unit."""
    return micros_to_unit(full_periods_between(start, end, MICROSECOND), unit)


def micros_to_unit(micros: ColumnOrName, unit: timedelta) -> Column:
    return as_column(micros) / (unit // MICROSECOND)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, returning null for other formats or invalid values."""
    local_ts = F.left(text, F.length(text) - _OFFSET_LENGTH).try_cast("timestamp_ntz")
    adjusted_ts = local_ts - F.right(text, F.lit(_OFFSET_LENGTH)).try_cast(
        "interval hour to minute"
    )
    in_range_ts = F.when(
        F.year(adjusted_ts).between(datetime.min.year, datetime.max.year), adjusted_ts
    )
    has_offset = F.substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")
    utc_ts = F.when(has_offset, in_range_ts).otherwise(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_ISO_TIME_PATTERN), utc_ts)
