"""Time-range filters.

On a table partitioned by a day column, a timestamp predicate alone does not
prune partitions; passing ``day_column`` adds the matching day predicate so
the scan lists only the days the range touches.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def as_datetime(value: date | datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def half_open(ts: str, start, end) -> Column:
    """``start <= ts < end``."""
    return (F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end))


def closed(ts: str, start, end) -> Column:
    """``start <= ts <= end``; a date bound means midnight."""
    return F.col(ts).between(_ts(start), _ts(end))


def _day_range(day_column: str, first: date, last: date) -> Column:
    return F.col(day_column).between(F.lit(first), F.lit(last))


def filter_half_open(df: DataFrame, ts: str, start, end, day_column: str | None = None) -> DataFrame:
    out = df.where(half_open(ts, start, end))
    if day_column:
        last = as_datetime(end) - timedelta(microseconds=1)
        out = out.where(_day_range(day_column, as_datetime(start).date(), last.date()))
    return out


def filter_closed(df: DataFrame, ts: str, start, end, day_column: str | None = None) -> DataFrame:
    out = df.where(closed(ts, start, end))
    if day_column:
        out = out.where(_day_range(day_column, as_datetime(start).date(), as_datetime(end).date()))
    return out


def filter_day(df: DataFrame, ts: str, day: date | str) -> DataFrame:
    """Rows whose timestamp falls on one calendar day, as a range predicate
    that reaches the Parquet scan."""
    d = day if isinstance(day, date) else date.fromisoformat(day)
    return df.where(half_open(ts, d, d + timedelta(days=1)))


def dev_sample(df: DataFrame, target: str, ts: str, start, end) -> DataFrame:
    """In the ``dev`` target keep only the development window; otherwise
    everything."""
    return df.where(half_open(ts, start, end)) if target == "dev" else df


def touched_days(start, end) -> list[date]:
    """Calendar days that the half-open interval [start, end) touches."""
    first = as_datetime(start).date()
    last = (as_datetime(end) - timedelta(microseconds=1)).date()
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]
