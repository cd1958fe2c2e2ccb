"""Jobs and questions over one monthly file.

The database load replaces a trip table with one month's file and loads the
zone lookup only when its table is absent; the questions ask about that
month (short trips, the longest trip's day, the busiest pickup zone on a
day, the best tip from one zone, trips on a day, the longest duration, the
rarest pickup zone).  The rewrite job stores a month as a fixed number of
evenly sized Parquet files.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.time import day_of, duration_hours
from fleetline.operators.filters import filter_day, filter_half_open
from fleetline.operators.lookups import join_pickup_dropoff, join_zone
from fleetline.operators.ranking import bottom_k, top_k
from fleetline.plans.workspace import Workspace
from fleetline.sinks.tables import observed, replace_table, write_if_absent, write_jdbc_replace, write_repartitioned
from fleetline.sources.tables import TripSources, monthly_file

GREEN_MONTH_FILE = "green_tripdata_2024-11.csv"
YELLOW_MONTH_FILE = "yellow_tripdata_2024-11.csv"
MONTH_START = datetime(2024, 11, 1)
MONTH_END = datetime(2024, 12, 1)
log = logging.getLogger(__name__)

# Rows per insert batch of the database load.
DB_BATCH_ROWS = 10_000


def load_month(ws: Workspace, trips: DataFrame, zones: DataFrame, trip_table: str = "green_taxi_trips",
               zone_table: str = "zones", jdbc_url: str | None = None,
               jdbc_properties: dict[str, str] | None = None) -> dict[str, object]:
    """Replace the trip table with one month's rows and write the zone
    lookup only when its table is absent.

    With ``jdbc_url`` the tables live in that database (inserts batched by
    ``DB_BATCH_ROWS``); otherwise they are Parquet tables of the workspace.  Returns the rows
    loaded and whether the zones were written.
    """
    if jdbc_url:
        obs = Observation()
        write_jdbc_replace(trips.observe(obs, F.count(F.lit(1)).alias("rows")), jdbc_url, trip_table,
                           DB_BATCH_ROWS, jdbc_properties)
        props = dict(jdbc_properties or {})
        try:
            ws.spark.read.jdbc(jdbc_url, zone_table, properties=props).limit(0).collect()
            zones_written = False
        except Exception:
            zones.write.jdbc(jdbc_url, zone_table, mode="ignore", properties=props)
            zones_written = True
        return {"rows": observed(obs), "zones_written": zones_written}
    obs = replace_table(trips, ws.table(trip_table))
    zones_written = write_if_absent(zones, ws.table(zone_table))
    return {"rows": observed(obs), "zones_written": zones_written}


def _green_month(spark: SparkSession, root: str) -> DataFrame:
    return monthly_file(TripSources.at(spark, root).green(), GREEN_MONTH_FILE)


def _yellow_month(spark: SparkSession, root: str) -> DataFrame:
    return monthly_file(TripSources.at(spark, root).yellow(), YELLOW_MONTH_FILE)


def load_month_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Load the green November file into a fresh trip table (and the zones,
    absent so far) and return the trip table as read back."""
    ws = Workspace.create(spark, "month_load")
    src = TripSources.at(spark, root)
    result = load_month(ws, _green_month(spark, root), src.zones())
    log.info("loaded %d trips; zones written: %s", result["rows"], result["zones_written"])
    return spark.table(ws.table("green_taxi_trips"))


def short_trips_in_month(spark: SparkSession, root: str, miles: int = 1) -> DataFrame:
    """Trips of the month of at most ``miles`` miles."""
    month = filter_half_open(_green_month(spark, root), "lpep_pickup_datetime", MONTH_START, MONTH_END)
    return month.where(F.col("trip_distance") <= miles).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(spark: SparkSession, root: str, cap: int = 100) -> DataFrame:
    """Pickup day of the longest trip under ``cap`` miles (earliest day on ties)."""
    rows = _green_month(spark, root).where(F.col("trip_distance") < cap)
    per_day = rows.groupBy(day_of("lpep_pickup_datetime").alias("pickup_day")) \
                  .agg(F.max("trip_distance").alias("max_distance"))
    return top_k(per_day, "max_distance", 1, [F.asc("pickup_day")])


def top_pickup_zone_on_day(spark: SparkSession, root: str, day: str = "2024-11-18") -> DataFrame:
    """Pickup zone name with the largest summed total amount on one day."""
    src = TripSources.at(spark, root)
    rows = filter_day(_green_month(spark, root), "lpep_pickup_datetime", date.fromisoformat(day))
    named = join_zone(rows.select("PULocationID", "total_amount"), src.zones(),
                      F.col("PULocationID").cast("int"), "pickup_zone")
    per_zone = named.groupBy("pickup_zone").agg(F.sum("total_amount").cast("decimal(38,9)").alias("total_amount_sum"))
    return top_k(per_zone, "total_amount_sum", 1, [F.asc_nulls_last("pickup_zone")])


def top_tip_dropoff_zone(spark: SparkSession, root: str, origin: str = "Quarry Terrace North") -> DataFrame:
    """Drop-off zone with the largest single tip on trips from ``origin``."""
    src = TripSources.at(spark, root)
    month = filter_half_open(_green_month(spark, root), "lpep_pickup_datetime", MONTH_START, MONTH_END)
    named = join_pickup_dropoff(month.select("PULocationID", "DOLocationID", "tip_amount"), src.zones(),
                                F.col("PULocationID").cast("int"), F.col("DOLocationID").cast("int"))
    from_origin = named.where(F.col("pickup_zone") == F.lit(origin))
    per_zone = from_origin.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, "max_tip", 1, [F.asc_nulls_last("dropoff_zone")])


def trips_on_day(spark: SparkSession, root: str, day: str = "2024-11-15") -> DataFrame:
    """Yellow November trips that start on ``day``."""
    rows = filter_day(_yellow_month(spark, root), "tpep_pickup_datetime", date.fromisoformat(day))
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest trip duration of the yellow November file, in hours."""
    month = _yellow_month(spark, root)
    return month.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("longest_hours"))


def rarest_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Least frequent pickup zone name among zones with trips."""
    src = TripSources.at(spark, root)
    named = join_zone(_yellow_month(spark, root).select("PULocationID"), src.zones(),
                      F.col("PULocationID").cast("int"), "pickup_zone")
    per_zone = named.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    return bottom_k(per_zone, "trips", 1, [F.asc_nulls_last("pickup_zone")])


def repartition_month_files(spark: SparkSession, root: str, files: int = 4) -> DataFrame:
    """Rewrite the yellow November file as ``files`` Parquet files of about
    equal rows and read the folder back."""
    ws = Workspace.create(spark, "month_files")
    target = ws.path("yellow", "2024", "11")
    write_repartitioned(_yellow_month(spark, root), target, files)
    return spark.read.parquet(target)


# Expected-result SQL (DuckDB).
_GREEN_NOV = "SELECT * FROM green_trips WHERE filename = 'green_tripdata_2024-11.csv'"
_YELLOW_NOV = "SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2024-11.csv'"

LOAD_MONTH_TO_DATABASE_SQL = _GREEN_NOV
REPARTITION_MONTH_FILES_SQL = _YELLOW_NOV

SHORT_TRIPS_IN_MONTH_SQL = f"""
SELECT count(*) AS trips FROM ({_GREEN_NOV})
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = f"""
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, max(trip_distance) AS max_distance
FROM ({_GREEN_NOV}) WHERE trip_distance < 100
GROUP BY 1 ORDER BY max_distance DESC NULLS LAST, pickup_day LIMIT 1
"""

TOP_PICKUP_ZONE_ON_DAY_SQL = f"""
SELECT z.Zone AS pickup_zone, CAST(sum(g.total_amount) AS DECIMAL(38,9)) AS total_amount_sum
FROM ({_GREEN_NOV}) g JOIN taxi_zones z ON CAST(g.PULocationID AS INTEGER) = z.LocationID
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
GROUP BY 1 ORDER BY total_amount_sum DESC NULLS LAST, pickup_zone NULLS LAST LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = f"""
SELECT dz.Zone AS dropoff_zone, max(g.tip_amount) AS max_tip
FROM ({_GREEN_NOV}) g
JOIN taxi_zones pz ON CAST(g.PULocationID AS INTEGER) = pz.LocationID
JOIN taxi_zones dz ON CAST(g.DOLocationID AS INTEGER) = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND pz.Zone = 'Quarry Terrace North'
GROUP BY 1 ORDER BY max_tip DESC NULLS LAST, dropoff_zone NULLS LAST LIMIT 1
"""

TRIPS_ON_DAY_SQL = f"""
SELECT count(*) AS trips FROM ({_YELLOW_NOV}) WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""

LONGEST_TRIP_HOURS_SQL = f"""
SELECT max((epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 3600.0) AS longest_hours
FROM ({_YELLOW_NOV})
"""

RAREST_PICKUP_ZONE_SQL = f"""
SELECT z.Zone AS pickup_zone, count(*) AS trips
FROM ({_YELLOW_NOV}) y JOIN taxi_zones z ON CAST(y.PULocationID AS INTEGER) = z.LocationID
GROUP BY 1 ORDER BY trips, pickup_zone NULLS LAST LIMIT 1
"""
