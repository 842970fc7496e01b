"""UTC date and time helpers that are independent of the session and system time zones."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TIME_ZONE_PATTERN = r":[0-9.]+ *[A-Za-z+-]"


def instant(value: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware UTC datetime. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def now() -> datetime:
    return datetime.now(timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def iso_text(value: datetime | str) -> str:
    """Format a value as a UTC ISO-8601 string, e.g. ``2025-03-09T07:05:00.250000+00:00``."""
    return instant(value).isoformat(timespec="microseconds")


def literal(value: datetime | str) -> Column:
    """Create a timestamp literal."""
    return expr(f"timestamp_ltz'{iso_text(value)}'")


def try_parse(text: Column) -> Column:
    """Parse a timestamp string, defaulting to UTC if it has no time zone. Return null for invalid input."""
    naive_text = text.try_cast("timestamp_ntz").cast("string")
    zoned_text = when(text.rlike(_TIME_ZONE_PATTERN), text).otherwise(
        concat(naive_text, lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def to_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC date and time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )


def from_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. This is the inverse of :func:`to_timestamp_ntz`."""
    return timestamp_seconds(
        (timestamp_ntz - expr("timestamp_ntz'1970-01-01'")).cast("decimal(20,6)")
    )


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. Midnight is the start of the day."""
    return to_timestamp_ntz(timestamp).cast("date")


def iso_format(timestamp: Column | str) -> Column:
    """Format a timestamp column the same way as :func:`iso_text`.

    ``date_format`` would convert through the session time zone and shift times that fall in its DST gap.
    """
    seconds = replace(
        to_timestamp_ntz(timestamp).cast("string").substr(1, 19), lit(" "), lit("T")
    )
    fraction = lpad(pmod(unix_micros(timestamp), 1_000_000).cast("string"), 6, "0")
    return concat(seconds, lit("."), fraction, lit("+00:00"))
