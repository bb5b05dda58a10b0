"""Date and timestamp helpers, independent of the session time zone and the system clock."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME_AND_OFFSET = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"


def to_time_zone(as_of: datetime, time_zone: str) -> datetime:
    """Convert a datetime to ``time_zone``. Naive datetimes are rejected, as they would use the system time zone."""
    if as_of.tzinfo is None:
        raise ValueError(f"the run time {as_of} needs a time zone")
    return as_of.astimezone(ZoneInfo(time_zone))


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (
        to_time_zone(timestamp, "UTC") - datetime(1970, 1, 1, tzinfo=UTC)
    ) // timedelta(microseconds=1)


def get_feed_date(as_of: datetime, time_zone: str, days_back: int = 0) -> date:
    """Return the local date ``days_back`` calendar days before ``as_of``."""
    return to_time_zone(as_of, time_zone).date() - timedelta(days=days_back)


def get_day_cutoff(as_of: datetime, time_zone: str, days_back: int = 0) -> datetime:
    """Return local midnight at the start of ``get_feed_date``, as a constant that allows predicate pushdown."""
    return datetime.combine(
        get_feed_date(as_of, time_zone, days_back), time.min, ZoneInfo(time_zone)
    )


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    return F.date_from_unix_date(F.floor(local_seconds / (DAY // SECOND)).cast("int"))


def day_start(day: Column | str, time_zone: str) -> Column:
    """Return the timestamp at which a date begins in ``time_zone``."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day) * DAY), time_zone)


def is_current(created_at: str, as_of: Column | str, time_zone: str) -> Column:
    """Check whether a product was created after the start of the local day containing ``as_of``."""
    return F.col(created_at) > day_start(local_date(as_of, time_zone), time_zone)


def floor_time(timestamp: Column | str, step: int = HOUR) -> Column:
    """Round a timestamp down to a multiple of ``step`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ceil_time(timestamp: Column | str, step: int = HOUR) -> Column:
    """Round a timestamp up to a multiple of ``step`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(step)))


def elapsed_time(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units of ``unit`` microseconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / unit


def parse_iso_date(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null for any other text."""
    return F.regexp_substr(text, F.lit(rf"\A{_ISO_DATE}\z")).try_cast("date")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp with a UTC offset. Text without an offset is ambiguous and returns null."""
    iso_text = F.regexp_substr(text, F.lit(rf"\A{_ISO_DATE}{_ISO_TIME_AND_OFFSET}\z"))
    with_seconds = F.regexp_replace(iso_text, r"([T ]\d{2}:\d{2})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")
