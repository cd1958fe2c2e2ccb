"""Stream runs over the topic table.

The topic table is landed as Parquet segment files, ordered by arrival, so
that the file-topic reader can replay it as a sequence of micro-batches;
each function then runs the library's streaming job into a replay-safe sink
and returns the sink as read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.ranking import top_k
from fleetline.plans.messages import DECODED_SQL
from fleetline.plans.workspace import Workspace
from fleetline.schemas import schema
from fleetline.sources.tables import TripSources
from fleetline.streaming import jobs
from fleetline.streaming.decode import decode_messages
from fleetline.streaming.late import LateSink
from fleetline.streaming.runner import RunReport, Sink, run_until_done, start
from fleetline.streaming.sessions import SessionTable
from fleetline.streaming.sinks import BatchSink
from fleetline.streaming.topic import read_topic_files

SEGMENTS = 8

log = logging.getLogger(__name__)

PASS_THROUGH_SCHEMA = schema([
    ("lpep_pickup_datetime", "timestamp"), ("lpep_dropoff_datetime", "timestamp"), ("PULocationID", "int"),
    ("DOLocationID", "int"), ("passenger_count", "double"), ("trip_distance", "double"),
    ("tip_amount", "double"), ("total_amount", "double"),
])
COUNTS_SCHEMA = schema([("window_start", "timestamp"), ("PULocationID", "int"), ("num_trips", "bigint")])
TIPS_SCHEMA = schema([("window_start", "timestamp"), ("window_end", "timestamp"), ("total_tips", "double")])


# Messages per state partition and per landed file.
MESSAGES_PER_STATE_PARTITION = 250_000
MESSAGES_PER_FILE = 500_000


@dataclass(frozen=True)
class Landed:
    messages: int
    files_per_segment: int


def land_segments(records: DataFrame, folder: str, segments: int = SEGMENTS) -> Landed:
    """Write ``records`` in arrival order, one write per segment so that file
    times follow arrival.  A segment is a range of arrival times, which the
    scan can filter on, and is written as several files by as many tasks."""
    bounds = records.agg(F.min("broker_time").alias("lo"), F.max("broker_time").alias("hi"),
                         F.count(F.lit(1)).alias("n")).first()
    files = max(2, -(-bounds["n"] // (segments * MESSAGES_PER_FILE)))
    if bounds["lo"] is None:
        return Landed(0, files)
    step = (bounds["hi"] - bounds["lo"]) / segments
    for i in range(segments):
        part = records.where(F.col("broker_time") >= F.lit(bounds["lo"] + i * step).cast("timestamp_ntz")) if i else records
        if i < segments - 1:
            part = part.where(F.col("broker_time") < F.lit(bounds["lo"] + (i + 1) * step).cast("timestamp_ntz"))
        part.repartition(files).write.mode("overwrite").parquet(f"{folder}/{i:05d}")
    return Landed(bounds["n"], files)


def state_partitions(messages: int) -> int:
    return max(4, messages // MESSAGES_PER_STATE_PARTITION)


def _topic(spark: SparkSession, root: str, label: str) -> tuple[Workspace, str, Landed]:
    ws = Workspace.create(spark, label)
    folder = ws.path("topic")
    landed = land_segments(TripSources.at(spark, root).ride_messages(), folder)
    return ws, folder, landed


def _run(spark: SparkSession, ws: Workspace, folder: str, build, sink: Sink, mode: str,
         name: str, landed: Landed) -> RunReport:
    decoded = decode_messages(read_topic_files(spark, folder, max_files_per_trigger=landed.files_per_segment))
    report = run_until_done(build(decoded), sink, ws.path("checkpoints", name), mode,
                            state_partitions=state_partitions(landed.messages))
    log.info("%s: %d batches, %d input rows, %d rows dropped by the watermark", name, report.batches,
             report.input_rows, report.dropped_by_watermark)
    return report


def stream_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded delivery, eight fields, appended to a keyless table."""
    ws, folder, landed = _topic(spark, root, "stream_pass_through")
    sink = BatchSink(ws.path("sinks", "pass_through"), "append")
    _run(spark, ws, folder, jobs.pass_through, sink, "append", "pass_through", landed)
    return sink.read(spark, PASS_THROUGH_SCHEMA)


def stream_five_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per 5-minute window and pickup location, every late message
    counted, upserted by window and location."""
    ws, folder, landed = _topic(spark, root, "stream_five_minute")
    sink = BatchSink(ws.path("sinks", "five_minute"), "upsert", ("window_start", "PULocationID"))
    _run(spark, ws, folder, jobs.five_minute_counts, sink, "update", "five_minute", landed)
    return sink.read(spark, COUNTS_SCHEMA)


def stream_five_minute_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """The same counts behind a 5-second watermark: rows for closed windows
    are dropped and state is bounded."""
    ws, folder, landed = _topic(spark, root, "stream_five_minute_wm")
    sink = BatchSink(ws.path("sinks", "five_minute_wm"), "upsert", ("window_start", "PULocationID"))
    _run(spark, ws, folder, lambda d: jobs.five_minute_counts(d, delay="5 seconds"), sink, "update", "five_wm",
         landed)
    return sink.read(spark, COUNTS_SCHEMA)


def stream_hourly_tips(spark: SparkSession, root: str) -> DataFrame:
    """Tips per hour window, emitted when the window closes under a 5-second
    watermark, upserted by both window bounds."""
    ws, folder, landed = _topic(spark, root, "stream_hourly_tips")
    sink = BatchSink(ws.path("sinks", "hourly_tips"), "upsert", ("window_start", "window_end"))
    _run(spark, ws, folder, jobs.hourly_tips, sink, "append", "hourly_tips", landed)
    return sink.read(spark, TIPS_SCHEMA)


def _sessions(ws: Workspace) -> SessionTable:
    return SessionTable(ws.table("location_sessions"), ws.path("aside", "sessions"))


def stream_location_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trips per session of activity (5-minute gap) at each pickup location.
    Every message counts: late ones extend, move or join stored sessions."""
    ws, folder, landed = _topic(spark, root, "stream_sessions")
    sink = _sessions(ws)
    _run(spark, ws, folder, jobs.pass_through, sink, "append", "sessions", landed)
    return sink.read(spark)


def set_aside_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that come too late for the hourly tips, written to a table
    of their own by the running stream, which is stopped and resumed midway."""
    ws, folder, landed = _topic(spark, root, "stream_late")
    sink = LateSink(ws.path("sinks", "late"))
    _break_midway({"late": (lambda decoded: decoded, sink, "append")}, spark, ws, folder, landed)
    _run(spark, ws, folder, lambda decoded: decoded, sink, "append", "late", landed)
    return sink.read(spark)


def stream_session_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Trips per closed session behind a 5-second watermark, which bounds the
    state; sessions still open give no row and late messages are dropped."""
    ws, folder, landed = _topic(spark, root, "stream_sessions_wm")
    sink = BatchSink(ws.path("sinks", "sessions_wm"), "upsert", ("window_start", "PULocationID"))
    _run(spark, ws, folder, lambda d: jobs.location_sessions(d, delay="5 seconds"), sink, "append", "sessions_wm",
         landed)
    return sink.read(spark, COUNTS_SCHEMA)


def stream_counts_after_restart(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute counts run over the first half of every partition, stopped,
    then restarted from the checkpoint over the rest."""
    ws = Workspace.create(spark, "stream_restart")
    folder = ws.path("topic")
    records = TripSources.at(spark, root).ride_messages()
    sizes = records.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("n"))
    halves = records.join(sizes, "topic_partition").withColumn("first_half", F.col("msg_offset") < F.col("n") / 2)
    sink = BatchSink(ws.path("sinks", "five_minute"), "upsert", ("window_start", "PULocationID"))
    first = land_segments(halves.where("first_half").select(*records.columns), folder + "/a")
    _run(spark, ws, folder, jobs.five_minute_counts, sink, "update", "five_minute", first)
    land_segments(halves.where("NOT first_half").select(*records.columns), folder + "/b")
    _run(spark, ws, folder, jobs.five_minute_counts, sink, "update", "five_minute", first)
    return sink.read(spark, COUNTS_SCHEMA)


class BrokenOff(RuntimeError):
    """Ends a job on purpose."""


@dataclass
class BreakAfter:
    """A sink that fails once a batch is written but not yet recorded as done."""

    sink: Sink
    batch_id: int
    reached: bool = False

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.sink.write(batch, batch_id)
        if batch_id == self.batch_id:
            self.reached = True
            raise BrokenOff(f"stopped after the write of batch {batch_id}")


def _break_midway(work: dict, spark: SparkSession, ws: Workspace, folder: str, landed: Landed, batch_id: int = 1) -> None:
    """Start jobs side by side under the 10-second trigger and end each between
    the write of ``batch_id`` and its commit."""
    running = []
    for name, (build, sink, mode) in work.items():
        decoded = decode_messages(read_topic_files(spark, folder, max_files_per_trigger=landed.files_per_segment))
        breaking = BreakAfter(sink, batch_id)
        running.append((breaking, start(build(decoded), breaking, ws.path("checkpoints", name), mode, available_now=False,
                                        state_partitions=state_partitions(landed.messages))))
    for breaking, query in running:
        try:
            query.processAllAvailable()
            query.stop()
        except StreamingQueryException:
            if not breaking.reached:
                raise


def stream_jobs_after_crash(spark: SparkSession, root: str) -> DataFrame:
    """A recovery drill: the pass-through, five-minute and session jobs are
    each broken off between a batch's write and its commit, then resumed.

    One row per pickup location with what each job's table holds; all three
    must have counted the same trips.
    """
    ws, folder, landed = _topic(spark, root, "stream_crash")
    passed = BatchSink(ws.path("sinks", "pass_through"), "append")
    counts = BatchSink(ws.path("sinks", "five_minute"), "upsert", ("window_start", "PULocationID"))
    sessions = _sessions(ws)
    work = {"pass_through": (jobs.pass_through, passed, "append"),
            "five_minute": (jobs.five_minute_counts, counts, "update"),
            "sessions": (jobs.pass_through, sessions, "append")}
    _break_midway(work, spark, ws, folder, landed)
    for name, (build, sink, mode) in work.items():
        _run(spark, ws, folder, build, sink, mode, name, landed)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    columns = ["passed_trips", "windows", "window_trips", "sessions", "session_trips"]

    def tagged(table: DataFrame, *values) -> DataFrame:
        return table.select("PULocationID", *[value.alias(name) for name, value in zip(columns, values)])

    trips = F.col("num_trips")
    tables = (tagged(passed.read(spark, PASS_THROUGH_SCHEMA).where("lpep_pickup_datetime IS NOT NULL"), one, *[none] * 4)
              .unionByName(tagged(counts.read(spark, COUNTS_SCHEMA), none, one, trips, none, none))
              .unionByName(tagged(sessions.read(spark), none, none, none, one, trips)))
    return tables.groupBy("PULocationID").agg(*[F.sum(name).alias(name) for name in columns])


def streamed_long_trips(spark: SparkSession, root: str) -> DataFrame:
    """Streamed trips over five miles (NaN distances count, NULL does not)."""
    return stream_pass_through(spark, root).where(F.col("trip_distance") > 5) \
        .agg(F.count(F.lit(1)).alias("trips"))


def busiest_windows(spark: SparkSession, root: str) -> DataFrame:
    """The three location-window pairs with the most streamed trips."""
    counts = stream_five_minute_counts(spark, root)
    return top_k(counts, "num_trips", 3, [F.asc("window_start"), F.asc_nulls_last("PULocationID")])


def largest_session(spark: SparkSession, root: str) -> DataFrame:
    """The most trips in one pickup-location session."""
    return stream_location_sessions(spark, root).agg(F.max("num_trips").alias("max_trips"))


def top_tip_hours(spark: SparkSession, root: str) -> DataFrame:
    """The five hours with the most tips."""
    tips = stream_hourly_tips(spark, root)
    return top_k(tips, "total_tips", 5, [F.asc("window_start")])


# Expected-result SQL (DuckDB) for the runs whose result does not depend on
# micro-batch boundaries, over the decoded messages.
STREAM_PASS_THROUGH_SQL = f"""
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance,
       tip_amount, total_amount FROM ({DECODED_SQL})
"""

STREAM_FIVE_MINUTE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, lpep_pickup_datetime, TIMESTAMP '1970-01-01') AS window_start, PULocationID,
       count(*) AS num_trips
FROM ({DECODED_SQL}) WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

STREAM_LOCATION_SESSIONS_SQL = f"""
WITH e AS (SELECT PULocationID, lpep_pickup_datetime AS t FROM ({DECODED_SQL}) WHERE lpep_pickup_datetime IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY PULocationID ORDER BY t) <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END
             AS starts FROM e),
s AS (SELECT *, sum(starts) OVER (PARTITION BY PULocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT min(t) AS window_start, PULocationID, count(*) AS num_trips FROM s GROUP BY PULocationID, session
"""

STREAM_JOBS_AFTER_CRASH_SQL = f"""
SELECT PULocationID, CAST(sum(num_trips) AS BIGINT) AS passed_trips, count(*) AS windows,
       CAST(sum(num_trips) AS BIGINT) AS window_trips, any_value(s.sessions) AS sessions,
       CAST(any_value(s.trips) AS BIGINT) AS session_trips
FROM ({STREAM_FIVE_MINUTE_COUNTS_SQL}) w
JOIN (SELECT PULocationID AS place, count(*) AS sessions, sum(num_trips) AS trips
      FROM ({STREAM_LOCATION_SESSIONS_SQL}) GROUP BY 1) s ON w.PULocationID IS NOT DISTINCT FROM s.place
GROUP BY PULocationID
"""

STREAMED_LONG_TRIPS_SQL = f"""
SELECT count(*) AS trips FROM ({DECODED_SQL}) WHERE trip_distance > 5
"""

BUSIEST_WINDOWS_SQL = f"""
SELECT * FROM ({STREAM_FIVE_MINUTE_COUNTS_SQL})
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 3
"""

LARGEST_SESSION_SQL = f"SELECT max(num_trips) AS max_trips FROM ({STREAM_LOCATION_SESSIONS_SQL})"
