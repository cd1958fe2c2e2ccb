"""A table of sessions that a stream keeps up to date in place.

A session is a maximal run of events at one pickup location in which each next
event is at most ``gap`` after the one before.  The table itself is the job's
memory: a micro-batch reads the stored sessions near its own events, merges
both, and rewrites only the days whose sessions changed.  A late message can
therefore extend, move or join sessions written long ago, however late it
comes, and no stream state is kept.

The table is partitioned by the day on which a session starts.

A batch may be delivered again after a crash.  Counting its messages twice
would spoil the table, so a batch's result is first written aside, complete,
and only then copied into the table.  If the batch comes again, that copy is
repeated and nothing is counted anew.  Two such places are used in turn.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.schemas import schema, with_field
from fleetline.sinks.incremental import overwrite_partitions
from fleetline.sinks.tables import ensure_table
from fleetline.sources.files import path_exists
from fleetline.streaming.jobs import EVENT_TIME, with_event_time

DAY = "start_day"
STORED = with_field(schema([("window_start", "timestamp"), ("last_event", "timestamp"), ("PULocationID", "int"),
                            ("num_trips", "bigint")]), DAY, "date")


@dataclass(frozen=True)
class SessionTable:
    table: str
    #: Folder in which batches are written before they enter the table.
    aside: str
    gap: timedelta = timedelta(minutes=5)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_table(spark, self.table, STORED, [DAY])
        place = f"{self.aside}/{batch_id % 2}"
        # The mark of a finished write comes last, so half a result is never taken for a whole one.
        if not (path_exists(spark, f"{place}/_SUCCESS") and path_exists(spark, f"{place}/batch_id={batch_id}")):
            new = self._sessions(batch).persist()
            try:
                if new.isEmpty():
                    return
                changed = self._changed_days(new).withColumn("batch_id", F.lit(batch_id))
                changed.write.mode("overwrite").partitionBy("batch_id").parquet(place)
            finally:
                new.unpersist()
        rows = spark.read.schema(STORED).parquet(f"{place}/batch_id={batch_id}")
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        overwrite_partitions(spark, self.table, rows.where("num_trips IS NOT NULL"), DAY, days)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every session: when it started, where, and its trips."""
        ensure_table(spark, self.table, STORED, [DAY])
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table).select("window_start", "PULocationID", "num_trips")

    def _sessions(self, messages: DataFrame) -> DataFrame:
        """The sessions of one batch's messages, with no day as yet."""
        # One row for each instant with events at a location, so a busy location is counted before it is sorted.
        events = (with_event_time(messages, None).groupBy("PULocationID", F.col(EVENT_TIME).alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("num_trips")))
        none = F.lit(None).cast("date")
        return (self._merged(events.withColumns({"last_event": F.col("window_start"), DAY: none}))
                .withColumn(DAY, none).select(*STORED.names))

    def _changed_days(self, new: DataFrame) -> DataFrame:
        """All sessions of the days that ``new`` sessions change, after the change.

        A day left without sessions has one row without ``num_trips``.
        """
        spark = new.sparkSession
        stored = spark.table(self.table)
        # Calendar days: their number doesn't grow with the messages.
        spans = [tuple(r) for r in new.select(F.to_date("window_start"), F.to_date("last_event")).distinct().collect()]
        touched = self._merged(stored.where(self._near(spans)).unionByName(new)).where("changed")
        days = [r[0] for r in touched.select(F.explode("days")).distinct().collect()]
        sessions = self._merged(stored.where(F.col(DAY).isin(days)).unionByName(new)).withColumn(DAY, F.to_date("window_start"))
        marks = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
        return sessions.select(*STORED.names).unionByName(marks, allowMissingColumns=True)

    def _merged(self, sessions: DataFrame) -> DataFrame:
        """Join sessions that overlap or lie within the gap.

        ``changed`` tells whether one without a stored day took part, and
        ``days`` on which days the parts and the result start.
        """
        length = F.unix_micros("last_event") - F.unix_micros("window_start") + int(self.gap / timedelta(microseconds=1))
        grouped = sessions.groupBy(
            F.session_window("window_start", F.concat(length.cast("string"), F.lit(" microseconds"))).alias("s"), "PULocationID")
        return grouped.agg(
            F.max("last_event").alias("last_event"), F.sum("num_trips").alias("num_trips"),
            F.max(F.col(DAY).isNull()).alias("changed"), F.collect_set(DAY).alias("parts"),
        ).select(F.col("s.start").alias("window_start"), "last_event", "PULocationID", "num_trips", "changed",
                 F.array_union("parts", F.array(F.to_date("s.start"))).alias("days"))

    def _near(self, spans: list[tuple[date, date]]) -> Column:
        """Whether a stored session comes near one of the spans of days; file statistics answer most of it."""
        margin = self.gap + timedelta(days=1)
        joined: list[list[date]] = []
        for first, last in sorted(spans):
            if joined and first <= joined[-1][1] + 2 * margin:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        near = F.lit(False)
        for first, last in joined:
            near |= ((F.col(DAY) <= last + margin) & (F.col("last_event") >= F.lit(first - margin).cast("timestamp")))
        return near
