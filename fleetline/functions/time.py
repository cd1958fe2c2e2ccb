"""Time helpers for trip timestamps (wall-clock ``timestamp_ntz``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the hour, kept as ``timestamp_ntz``."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Drop-off minus pickup in whole seconds, over 3600; negative when the
    drop-off comes first."""
    seconds = F.unix_timestamp(_col(end).cast("timestamp")) - F.unix_timestamp(_col(start).cast("timestamp"))
    return seconds / F.lit(3600.0)


def to_event_time(text: Column | str, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Parse wire text to a zoned ``timestamp`` (UTC session), the type
    event-time watermarks require."""
    return F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp")


def format_timestamp(ts: Column | str, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Timestamp to wire text."""
    return F.date_format(_col(ts), fmt)


def file_month(filename: Column | str) -> Column:
    """First day of the month named in a monthly file name such as
    ``yellow_tripdata_2024-03.csv``."""
    ym = F.regexp_extract(_col(filename), r"(\d{4})-(\d{2})", 0)
    return F.to_date(F.concat(ym, F.lit("-01")))
