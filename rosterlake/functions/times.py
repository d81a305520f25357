"""Date and time expressions. A `clock` argument is a `timestamp_ntz` interpreted as UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def get_run_timestamp(run_at: datetime | None) -> Column:
    """Return `run_at` as a timestamp column, defaulting to the start of the current query."""
    return F.current_timestamp() if run_at is None else F.lit(to_utc(run_at))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return F.expr(_EPOCH_NTZ) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        timestamp
    )


def ntz_to_timestamp(clock: Column) -> Column:
    """Convert a `timestamp_ntz` in UTC to a `timestamp`."""
    return F.timestamp_seconds((clock - F.expr(_EPOCH_NTZ)).cast("decimal(20,6)"))


def start_of_hour(clock: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would depend on the session time zone."""
    return clock.cast("date").cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 HOUR"
    ) * F.hour(clock)


def format_ntz(clock: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, adding six fractional digits unless the fraction is zero."""
    text = clock.cast("string")
    padded = F.rpad(text, F.instr(text, ".") + 6, "0")
    return F.when(text.contains("."), padded).otherwise(text)


def format_timestamp(timestamp: Column) -> Column:
    """Format a `timestamp` in UTC using `format_ntz`."""
    return format_ntz(timestamp_to_ntz(timestamp))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date in years 1 to 9999; return null if invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def find_date(text: Column) -> Column:
    """Extract the first `y-M-d` or `d/M/y` date from the text; return null if it is missing or invalid."""
    normalized = F.regexp_replace(
        text, r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1"
    )
    return F.regexp_extract(normalized, r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", 0).try_cast(
        "date"
    )
