"""Windowed trip jobs.  Each takes decoded messages (a streaming or a batch
DataFrame) and returns the aggregated rows; event time is the pickup time.

* ``pass_through``: the eight fields, unchanged, one row per delivery.
* ``five_minute_counts``: trips per 5-minute window and pickup location;
  without ``delay`` every message counts however late (update mode), with a
  delay rows for closed windows are dropped and state is bounded.
* ``hourly_tips``: tips per hour window with both bounds, behind a
  watermark; emitted once per window when it closes (append mode).
* ``location_sessions``: trips per session of activity at a pickup location
  (gap 5 minutes); as a stream it runs behind a watermark and emits closed
  sessions.  ``streaming.sessions`` counts every message however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_TIME = "lpep_pickup_datetime"
PASS_THROUGH_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                       "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def with_event_time(decoded: DataFrame, delay: str | None) -> DataFrame:
    """Drop messages without an event time and declare the watermark."""
    rows = decoded.where(F.col(EVENT_TIME).isNotNull())
    return rows.withWatermark(EVENT_TIME, delay) if delay else rows


def pass_through(decoded: DataFrame) -> DataFrame:
    return decoded.select(*PASS_THROUGH_FIELDS)


def five_minute_counts(decoded: DataFrame, size: str = "5 minutes", delay: str | None = None) -> DataFrame:
    rows = with_event_time(decoded, delay)
    return (rows.groupBy(F.window(EVENT_TIME, size).alias("w"), F.col("PULocationID"))
                .agg(F.count(F.lit(1)).alias("num_trips"))
                .select(F.col("w.start").alias("window_start"), "PULocationID", "num_trips"))


def hourly_tips(decoded: DataFrame, size: str = "1 hour", delay: str | None = "5 seconds") -> DataFrame:
    rows = with_event_time(decoded, delay)
    return (rows.groupBy(F.window(EVENT_TIME, size).alias("w"))
                .agg(F.sum("tip_amount").cast("double").alias("total_tips"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_tips"))


def location_sessions(decoded: DataFrame, gap: str = "5 minutes", delay: str | None = None) -> DataFrame:
    rows = with_event_time(decoded, delay)
    return (rows.groupBy(F.session_window(EVENT_TIME, gap).alias("s"), F.col("PULocationID"))
                .agg(F.count(F.lit(1)).alias("num_trips"))
                .select(F.col("s.start").alias("window_start"), "PULocationID", "num_trips"))
