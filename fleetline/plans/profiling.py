"""Load profiling: what the monthly files contain before any merge.

* rows per service and file month (the load summary),
* hashed row keys shared by different trips (the key has no separator),
* repeated trips under the staging de-duplication key,
* lines whose pickup lies outside the month their file names.

All are aggregations with map-side combining, so a hot zone, a busy file or
a trip repeated many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions.keys import row_key_hex
from fleetline.functions.time import file_month
from fleetline.sources.tables import TripSources

_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
_DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def _taxi_files(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """filename and pickup time of every yellow and green line, tagged by service."""
    src = TripSources.at(spark, root)
    parts = []
    for service in ("yellow", "green"):
        parts.append(src.trips(service).select(
            F.lit(service).alias("service"), "filename", F.col(_PICKUP[service]).alias("pickup_datetime")))
    return parts[0].unionByName(parts[1])


def load_counts_by_service_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per service and monthly file."""
    per_file = _taxi_files(spark, root).groupBy("service", "filename").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("service", file_month("filename").alias("file_month")) \
                   .agg(F.sum("rows").cast("bigint").alias("rows"))


def out_of_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per file, lines whose pickup year and month differ from the file's."""
    lines = _taxi_files(spark, root)
    outside = F.coalesce(F.trunc(F.to_date("pickup_datetime"), "month") != file_month("filename"), F.lit(False))
    return lines.groupBy("service", "filename").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(outside).cast("bigint").alias("out_of_month"))


def row_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Hashed row keys that different (vendor, times, locations) tuples share."""
    yellow = TripSources.at(spark, root).yellow()
    fields = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    keyed = yellow.select(row_key_hex(*fields).alias("row_key"), *fields)
    # Exact repeats collapse map-side first; the second step sees one row per
    # distinct tuple.
    tuples = keyed.groupBy("row_key", *fields).agg(F.count(F.lit(1)).alias("n"))
    per_key = tuples.groupBy("row_key").agg(F.count(F.lit(1)).alias("tuples"),
                                            F.sum("n").cast("bigint").alias("rows"))
    return per_key.where(F.col("tuples") > 1)


def duplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips repeated under the staging de-duplication key."""
    yellow = TripSources.at(spark, root).yellow()
    keys = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"]
    per_file = yellow.groupBy(*keys, "filename").agg(F.count(F.lit(1)).alias("n"))
    groups = per_file.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("copies"),
                                         F.count(F.lit(1)).alias("files"))
    return groups.where(F.col("copies") > 1)


def trip_anomalies_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per service and monthly file, lines with odd times, distances or
    amounts: drop-off before pickup, trips over a day, zero distance,
    distance over 100 miles, refunds (negative total) and zero fares."""
    src = TripSources.at(spark, root)
    parts = []
    for service in ("yellow", "green"):
        t = src.trips(service)
        pickup, dropoff = F.col(_PICKUP[service]), F.col(_DROPOFF[service])
        parts.append(t.select(
            F.lit(service).alias("service"), "filename",
            (dropoff < pickup).alias("dropoff_before_pickup"),
            (F.unix_timestamp(dropoff.cast("timestamp")) - F.unix_timestamp(pickup.cast("timestamp"))
             > 86400).alias("over_one_day"),
            (F.col("trip_distance") == 0).alias("zero_distance"),
            (F.col("trip_distance") > 100).alias("over_100_miles"),
            (F.col("total_amount") < 0).alias("refund"),
            (F.col("fare_amount") == 0).alias("zero_fare")))
    lines = parts[0].unionByName(parts[1])
    flags = ["dropoff_before_pickup", "over_one_day", "zero_distance", "over_100_miles", "refund", "zero_fare"]
    return lines.groupBy("service", "filename").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("bigint").alias(c) for c in flags])


def fhv_base_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Dispatching base codes written in more than one way (case or
    surrounding spaces), with the rows under each normalized code."""
    fhv = TripSources.at(spark, root).fhv().where(F.col("dispatching_base_num").isNotNull())
    per_spelling = fhv.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("n"))
    normalized = F.upper(F.trim(F.col("dispatching_base_num")))
    return (per_spelling.groupBy(normalized.alias("base_code"))
                        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
                        .where(F.col("spellings") > 1))


# Expected-result SQL (DuckDB).
LOAD_COUNTS_BY_SERVICE_MONTH_SQL = """
SELECT service, CAST(strptime(regexp_extract(filename, '(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d') AS DATE)
       AS file_month, count(*) AS rows
FROM (SELECT 'yellow' AS service, filename FROM yellow_trips UNION ALL SELECT 'green', filename FROM green_trips)
GROUP BY 1, 2
"""

OUT_OF_MONTH_ROWS_SQL = """
SELECT service, filename, count(*) AS rows,
       count(*) FILTER (WHERE strftime(pickup, '%Y-%m') <> regexp_extract(filename, '(\\d{4}-\\d{2})', 1))
       AS out_of_month
FROM (SELECT 'yellow' AS service, filename, tpep_pickup_datetime AS pickup FROM yellow_trips
      UNION ALL SELECT 'green', filename, lpep_pickup_datetime FROM green_trips)
GROUP BY 1, 2
"""

ROW_KEY_COLLISIONS_SQL = """
WITH k AS (
  SELECT md5(coalesce(VendorID, '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
             || coalesce(PULocationID, '') || coalesce(DOLocationID, '')) AS row_key,
         VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
  FROM yellow_trips)
SELECT row_key, count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID))
       AS tuples, count(*) AS rows
FROM k GROUP BY row_key
HAVING count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID)) > 1
"""

DUPLICATE_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
       count(*) AS copies, count(DISTINCT filename) AS files
FROM yellow_trips GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

TRIP_ANOMALIES_BY_FILE_SQL = """
SELECT service, filename, count(*) AS rows,
       count(*) FILTER (WHERE dropoff < pickup) AS dropoff_before_pickup,
       count(*) FILTER (WHERE epoch(dropoff)::BIGINT - epoch(pickup)::BIGINT > 86400) AS over_one_day,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE trip_distance > 100) AS over_100_miles,
       count(*) FILTER (WHERE total_amount < 0) AS refund,
       count(*) FILTER (WHERE fare_amount = 0) AS zero_fare
FROM (SELECT 'yellow' AS service, filename, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
             trip_distance, total_amount, fare_amount FROM yellow_trips
      UNION ALL
      SELECT 'green', filename, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, total_amount,
             fare_amount FROM green_trips)
GROUP BY 1, 2
"""

FHV_BASE_CODE_VARIANTS_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base_code, count(DISTINCT dispatching_base_num) AS spellings,
       count(*) AS rows
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT dispatching_base_num) > 1
"""
