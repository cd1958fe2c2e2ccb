"""Jobs over the trip topic that run as batch jobs.

* ``publish_trip_messages`` exports a month of green trips as unkeyed JSON
  messages to a topic folder (or Kafka) and returns what was written.
* ``quarantine_bad_messages`` sets aside messages that are not JSON objects,
  in their own table.
* ``stream_late_rows`` lists the messages the hourly tips job's 5-second
  watermark treats as late.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.plans.workspace import Workspace
from fleetline.sinks.tables import observed, replace_table
from fleetline.sources.tables import TripSources, monthly_file
from fleetline.streaming.decode import decode_messages, quarantine
from fleetline.streaming.late import late_messages
from fleetline.streaming.topic import publish, trip_messages

PUBLISH_FILE = "green_tripdata_2024-10.csv"

log = logging.getLogger(__name__)


def publish_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Export the green October file as messages and read the topic back."""
    ws = Workspace.create(spark, "publish")
    folder = ws.path("topic", "green-trips")
    report = publish(trip_messages(monthly_file(TripSources.at(spark, root).green(), PUBLISH_FILE)), folder)
    log.info("published %d messages in %.1f s", report["sent"], report["seconds"])
    return spark.read.text(folder)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write undecodable messages to a quarantine table and read it back."""
    ws = Workspace.create(spark, "quarantine")
    obs = replace_table(quarantine(TripSources.at(spark, root).ride_messages()), ws.table("bad_messages"))
    log.info("quarantined %d messages", observed(obs))
    return spark.table(ws.table("bad_messages"))


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Messages the hourly tips job drops as late under its 5-second
    watermark, by the arrival-order rule."""
    return late_messages(decode_messages(TripSources.at(spark, root).ride_messages()), "1 hour", 5)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once, with the number of deliveries and
    the first and last positions they were delivered at."""
    topic = TripSources.at(spark, root).ride_messages()
    position = F.struct("topic_partition", "msg_offset")
    return (topic.groupBy("payload")
                 .agg(F.count(F.lit(1)).alias("deliveries"), F.min(position).alias("first"),
                      F.max(position).alias("last"))
                 .where(F.col("deliveries") > 1)
                 .select("payload", "deliveries",
                         F.col("first.topic_partition").alias("first_partition"),
                         F.col("first.msg_offset").alias("first_offset"),
                         F.col("last.topic_partition").alias("last_partition"),
                         F.col("last.msg_offset").alias("last_offset")))


def decoded_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable delivery of the topic table, as a batch."""
    return decode_messages(TripSources.at(spark, root).ride_messages())


# Expected-result SQL (DuckDB).
PUBLISH_TRIP_MESSAGES_SQL = """
SELECT to_json({'lpep_pickup_datetime': strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                'lpep_dropoff_datetime': strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                'PULocationID': CAST(PULocationID AS INTEGER), 'DOLocationID': CAST(DOLocationID AS INTEGER),
                'passenger_count': coalesce(CAST(passenger_count AS DOUBLE), 0.0),
                'trip_distance': CAST(trip_distance AS DOUBLE),
                'tip_amount': coalesce(CAST(tip_amount AS DOUBLE), 0.0),
                'total_amount': CAST(total_amount AS DOUBLE)})::VARCHAR AS value
FROM green_trips WHERE filename = 'green_tripdata_2024-10.csv'
"""

REDELIVERED_MESSAGES_SQL = """
SELECT payload, count(*) AS deliveries,
       min((topic_partition, msg_offset))[1] AS first_partition, min((topic_partition, msg_offset))[2] AS first_offset,
       max((topic_partition, msg_offset))[1] AS last_partition, max((topic_partition, msg_offset))[2] AS last_offset
FROM ride_messages GROUP BY payload HAVING count(*) > 1
"""

QUARANTINE_BAD_MESSAGES_SQL = """
SELECT topic_partition, msg_offset, payload FROM ride_messages
WHERE coalesce(try(json_type(payload)), 'INVALID') <> 'OBJECT'
"""


# Decoded messages in DuckDB, by the same rules as ``decode_messages``: only
# JSON objects are kept, a field of the wrong JSON type is NULL, times parse
# yyyy-MM-dd HH:mm:ss text.
def _number(field: str, sql_type: str, kinds: str) -> str:
    return (f"CASE WHEN try(json_type(payload, '$.{field}')) IN ({kinds}) "
            f"THEN TRY_CAST(try(json_extract_string(payload, '$.{field}')) AS {sql_type}) END AS {field}")


def _time(field: str) -> str:
    return (f"CASE WHEN try(json_type(payload, '$.{field}')) = 'VARCHAR' "
            f"THEN try_strptime(try(json_extract_string(payload, '$.{field}')), '%Y-%m-%d %H:%M:%S') END AS {field}")


_INTEGERS = "'BIGINT', 'UBIGINT'"
_NUMBERS = "'BIGINT', 'UBIGINT', 'DOUBLE'"

DECODED_SQL = f"""
SELECT topic_partition, msg_offset, broker_time, {_time("lpep_pickup_datetime")}, {_time("lpep_dropoff_datetime")},
       {_number("PULocationID", "INTEGER", _INTEGERS)}, {_number("DOLocationID", "INTEGER", _INTEGERS)},
       {_number("passenger_count", "DOUBLE", _NUMBERS)}, {_number("trip_distance", "DOUBLE", _NUMBERS)},
       {_number("tip_amount", "DOUBLE", _NUMBERS)}, {_number("total_amount", "DOUBLE", _NUMBERS)}
FROM ride_messages WHERE coalesce(try(json_type(payload)), 'INVALID') = 'OBJECT'
"""

STREAM_LATE_ROWS_SQL = f"""
WITH d AS (SELECT topic_partition, msg_offset, broker_time, lpep_pickup_datetime AS event_time
           FROM ({DECODED_SQL}) WHERE lpep_pickup_datetime IS NOT NULL),
m AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMP '1970-01-01') AS window_start,
             max(event_time) OVER (ORDER BY broker_time, topic_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS greatest_earlier
      FROM d)
SELECT topic_partition, msg_offset, broker_time, event_time, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       greatest_earlier - INTERVAL 5 SECOND AS watermark
FROM m WHERE window_start + INTERVAL 1 HOUR <= greatest_earlier - INTERVAL 5 SECOND
"""
