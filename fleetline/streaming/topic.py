"""Reading and writing the trip topic.

A topic is either a Kafka topic (when the Kafka connector is on the
classpath) or a folder of landed Parquet segments with one row per delivered
message: ``topic_partition``, ``msg_offset``, ``broker_time``, ``payload``.
Both readers give the same columns, so the jobs do not care which one feeds
them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.json import encode_json
from fleetline.functions.time import format_timestamp
from fleetline.schemas import TOPIC_RECORD
from fleetline.sinks.tables import observed

# Fields of an exported trip message, in order.
MESSAGE_FIELDS = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                  "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed topic segments from the earliest one; each trigger takes
    at most ``max_files_per_trigger`` new segment files."""
    reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic_kafka(spark: SparkSession, servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest offset, as topic records.
    Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                   .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"), F.col("value").cast("string").alias("payload"))


def trip_messages(trips: DataFrame) -> DataFrame:
    """One JSON message per green trip: both times as text, locations as
    integers, and missing passenger counts and tips set to 0."""
    rows = trips.select(
        format_timestamp("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_timestamp("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.coalesce(F.col("passenger_count").cast("double"), F.lit(0.0)).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.coalesce(F.col("tip_amount").cast("double"), F.lit(0.0)).alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )
    return rows.select(encode_json(rows, MESSAGE_FIELDS).alias("value"))


def publish(messages: DataFrame, folder: str | None = None, servers: str | None = None,
            topic: str | None = None) -> dict[str, float]:
    """Write unkeyed messages (a ``value`` column) to Kafka or as text files
    in ``folder``; the write returns only once every message is written.
    Returns the messages sent and the elapsed seconds."""
    obs = Observation()
    counted = messages.observe(obs, F.count(F.lit(1)).alias("sent"))
    start = time.monotonic()
    if servers and topic:
        counted.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif folder:
        counted.write.mode("append").text(folder)
    else:
        raise ValueError("publish needs a folder or a Kafka topic")
    return {"sent": observed(obs, "sent"), "seconds": time.monotonic() - start}
