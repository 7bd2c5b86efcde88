"""UTC date and time helpers. All use epoch values, so they are independent of the session and system time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.numeric import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
# Epoch seconds at the start of the years 1 and 10000.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800
_ISO_MINUTE_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"
DATE_FORMATS = {
    "iso": "yyyy-MM-dd",
    "weekday": "EEEE",
    "long": "MMMM d, yyyy",
    "short": "MMM dd",
}


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(dt))


def is_between(timestamp: Column | str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between `start` and `end`, inclusive."""
    return as_column(timestamp).between(
        timestamp_literal(start), timestamp_literal(end)
    )


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, floored to the second; null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return F.when(
        (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND),
        F.timestamp_seconds(F.floor(seconds)),
    )


def from_calendar(hour: str | int = "hour") -> Column:
    """Build a UTC timestamp from the year, month, day and hour columns; null if they are invalid."""
    month_start = "make_date(year, month, 1)"
    in_range = f"year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND {hour} BETWEEN 0 AND 23 AND day >= 1"
    in_month = f"day <= 28 OR day <= dayofmonth(last_day({month_start}))"
    seconds = f"(unix_date({month_start}) + day - 1) * {SECONDS_PER_DAY}L + {hour} * {SECONDS_PER_HOUR}L"
    return F.expr(
        f"if({in_range}, if({in_month}, timestamp_seconds({seconds}), NULL), NULL)"
    )


def parse_iso_minute(text: Column) -> Column:
    """The time written strictly like `2025-04-25T13:00`; null if malformed or impossible."""
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN),
        F.concat(text, F.lit(":00Z")).try_cast("timestamp"),
    )


def timestamp_from_date_hour(date_col: Column | str, hours: Column | int = 0) -> Column:
    """Return the timestamp `hours` hours after midnight UTC on a date."""
    return F.timestamp_seconds(
        (F.unix_date(date_col).cast("bigint") * 24 + hours) * SECONDS_PER_HOUR
    )


def add_hours(timestamp: Column | str, hours: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours.cast("bigint") * (SECONDS_PER_HOUR * 1_000_000)
    )


def floor_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _extract_time_part(
    timestamp: Column | str, unit_seconds: int, period_seconds: int
) -> Column:
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(period_seconds)) / unit_seconds
    ).cast("int")


def utc_hour(timestamp: Column | str) -> Column:
    """Extract the UTC hour of the day from a timestamp."""
    return _extract_time_part(timestamp, SECONDS_PER_HOUR, SECONDS_PER_DAY)


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the year, month, day and hour columns from a timestamp."""
    date_col = utc_date(timestamp)
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "hour": utc_hour(timestamp),
    }


def format_iso_timestamp(timestamp: Column | str, seconds: bool = True) -> Column:
    """Format a timestamp like `2025-04-25T13:05:00`, optionally omitting the seconds."""
    parts = [(SECONDS_PER_HOUR, SECONDS_PER_DAY), (60, SECONDS_PER_HOUR), (1, 60)][
        : 3 if seconds else 2
    ]
    padded_parts = [
        F.lpad(_extract_time_part(timestamp, *part).cast("string"), 2, "0")
        for part in parts
    ]
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit("T"), F.concat_ws(":", *padded_parts)
    )


def format_date(date_col: Column | str, format_name: str) -> Column:
    """Format a date using one of the `DATE_FORMATS`, always in English."""
    return F.date_format(date_col, DATE_FORMATS[format_name])


def hourly_grid(start: datetime, end: datetime) -> Column:
    """Build an array of epoch seconds at hourly intervals from `start` to `end`."""
    start_epoch, end_epoch = (
        F.lit(int(as_utc(dt).timestamp())).cast("bigint") for dt in (start, end)
    )
    return F.sequence(start_epoch, end_epoch, F.lit(SECONDS_PER_HOUR))


def hourly_lookback_range(end: datetime, days: int) -> tuple[datetime, datetime]:
    """Return the hour-aligned start and end of a lookback window of `days` days up to `end`."""
    end_hour = as_utc(end).replace(minute=0, second=0, microsecond=0)
    return end_hour - timedelta(days=days), end_hour


def to_utc_date(value: date) -> date:
    """Return the UTC date of a datetime. A plain date is returned unchanged."""
    return as_utc(value).date() if isinstance(value, datetime) else value
