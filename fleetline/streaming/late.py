"""Which messages a watermarked window job treats as late.

The rule, in arrival order (broker time, then partition and offset): a
message is late when its window ends at or before the greatest event time
of all earlier messages minus the delay.

That is a running maximum over a total order, computed here as a
distributed prefix scan: rows are range-partitioned by arrival (the bounds
come from a sample, so even a burst of arrivals in one instant is spread
over several tasks) and sorted; each range gets its own running maximum,
the ranges' maxima (one row per range) are carried forward in range order,
and each row combines the carry of the ranges before it with the running
maximum inside its own range.  The range-tagged rows are checkpointed, so
the scan and the carry agree on the ranges.

``LateSink`` applies the rule while a stream runs: it carries the greatest
event time on from batch to batch and writes each batch's late messages to a
table of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.schemas import schema
from fleetline.session import shared_dir
from fleetline.streaming.sinks import BatchSink

ORDER = ["broker_time", "topic_partition", "msg_offset"]
LATE = schema([("topic_partition", "int"), ("msg_offset", "bigint"), ("broker_time", "timestamp_ntz"),
               ("event_time", "timestamp"), ("window_start", "timestamp"), ("window_end", "timestamp"),
               ("watermark", "timestamp")])


def late_messages(decoded: DataFrame, window_size: str = "1 hour", delay_seconds: int = 5,
                  ranges: int | None = None, after: int | None = None) -> DataFrame:
    """Decoded messages with event times that the rule marks late, with the
    window they fall in and the watermark they arrived under.  ``after`` is
    the greatest event time of the messages that came before these, in
    microseconds since 1970."""
    n = ranges or int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = decoded.where(F.col("lpep_pickup_datetime").isNotNull()).select(
        *ORDER, F.col("lpep_pickup_datetime").alias("event_time"),
        F.window("lpep_pickup_datetime", window_size).alias("w"))
    # The range tags are written once to the shared checkpoint folder: both
    # uses below then see the same ranges, and a lost executor cannot make a
    # recomputation sample different range bounds.
    shared_dir(decoded.sparkSession)
    ordered = (rows.repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER)
                   .withColumn("__range", F.spark_partition_id())
                   .withColumn("__seq", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    inside = Window.partitionBy("__range").orderBy("__seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("__before", F.max("event_time").over(inside))
    per_range = ordered.groupBy("__range").agg(F.max("event_time").alias("__range_max"))
    # One row per range: the carry is a small table whatever the data size.
    carried = per_range.select("__range", F.max("__range_max").over(
        Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    marked = local.join(carried, "__range").withColumn("greatest_earlier", F.greatest("__carry", "__before", F.timestamp_micros(F.lit(after).cast("bigint"))))
    watermark = F.col("greatest_earlier") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return marked.where(F.col("w.end") <= watermark).select(
        "topic_partition", "msg_offset", "broker_time", "event_time",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        watermark.alias("watermark"))


@dataclass(frozen=True)
class LateSink:
    """Sets the late messages of a stream aside.  Batches must come in arrival
    order.  A batch delivered again finds the same carried value and writes
    the same rows."""

    path: str
    window_size: str = "1 hour"
    delay_seconds: int = 5

    @property
    def late(self) -> BatchSink:
        return BatchSink(f"{self.path}/late", "append")

    @property
    def greatest(self) -> BatchSink:
        """For each batch, the greatest event time up to its end."""
        return BatchSink(f"{self.path}/greatest", "append")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        after = None
        if batch_id:
            after = batch.sparkSession.read.parquet(self.greatest.batch_path(batch_id - 1)).first()[0]
        self.late.write(late_messages(batch, self.window_size, self.delay_seconds, after=after), batch_id)
        greatest = F.greatest(F.unix_micros(F.max("lpep_pickup_datetime")), F.lit(after).cast("bigint"))
        self.greatest.write(batch.agg(greatest.alias("event_time")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.late.read(spark, LATE)
