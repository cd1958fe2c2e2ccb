"""Layered trip models and the queries that read them.

Staging views type and rename each service's raw rows; the union stacks
green and yellow trips; the monthly mart sums revenue and trips per pickup
zone, month and service.  ``build_models`` stores the staging models as
permanent views and the union and mart as tables; the other functions evaluate
the same models lazily for one query.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetline.functions.time import day_of, hour_start
from fleetline.operators.dedupe import number_rows
from fleetline.operators.filters import dev_sample
from fleetline.operators.lookups import join_payment, join_pickup_dropoff
from fleetline.operators.ranking import top_k
from fleetline.operators.reports import monthly_zone_revenue as mart_model
from fleetline.operators.staging import (
    GREEN_COLUMNS,
    YELLOW_COLUMNS,
    stage_fhv,
    stage_green,
    stage_yellow,
    staging_view_sql,
    union_services,
)
from fleetline.plans.workspace import Workspace
from fleetline.quality import checks as qc
from fleetline.sinks.tables import materialize, permanent_view
from fleetline.sources.files import external_parquet
from fleetline.sources.tables import TripSources

# Development sample window of the green staging model.
DEV_START = datetime(2024, 1, 1)
DEV_END = datetime(2024, 2, 1)
# Accepted payment codes of the staged trips.
ACCEPTED_PAYMENT_CODES = [1, 2, 3, 4, 5]


def _src(spark: SparkSession, root: str) -> TripSources:
    return TripSources.at(spark, root)


def unioned_frame(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return union_services(stage_green(src.green()), stage_yellow(src.yellow()))


def mart_frame(spark: SparkSession, root: str) -> DataFrame:
    return mart_model(unioned_frame(spark, root), _src(spark, root).zones())


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed green trips; rate code, trip type and payment code cast leniently."""
    return stage_green(_src(spark, root).green())


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed yellow trips; every code cast strictly."""
    return stage_yellow(_src(spark, root).yellow())


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed for-hire trips; rows without a base dropped, repeats kept."""
    return stage_fhv(_src(spark, root).fhv())


def fhv_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """For-hire rows that survive staging."""
    return stage_fhv_trips(spark, root).agg(F.count(F.lit(1)).alias("rows"))


def union_green_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips in one 20-column table."""
    return unioned_frame(spark, root)


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and trips per pickup zone, month and service."""
    return mart_frame(spark, root)


def revenue_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the monthly zone revenue mart."""
    return mart_frame(spark, root).agg(F.count(F.lit(1)).alias("mart_rows"))


def best_revenue_zone(spark: SparkSession, root: str, service: str = "Green", year: int = 2024) -> DataFrame:
    """The pickup zone with the highest revenue for one service and year."""
    mart = mart_frame(spark, root)
    per_zone = (mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
                    .groupBy("pickup_zone")
                    .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,9)").alias("revenue")))
    return top_k(per_zone, "revenue", 1, [F.asc_nulls_last("pickup_zone")])


def service_month_trips(spark: SparkSession, root: str, service: str = "Green",
                        month: str = "2024-10-01") -> DataFrame:
    """Trips of one service in one month, from the mart."""
    mart = mart_frame(spark, root)
    return (mart.where((F.col("service_type") == service) & (F.col("revenue_month") == F.lit(month).cast("date")))
                .agg(F.sum("total_monthly_trips").cast("bigint").alias("trips")))


def build_models(ws: Workspace, src: TripSources, target: str = "prod") -> DataFrame:
    """Build the layered models in the catalog database of ``ws``; returns the
    stored mart.  Building again replaces views and tables.

    Staging models are permanent views over the raw files, which stay in
    place; the union and the mart are tables.  The target ``dev`` stages only
    the development sample, any other target every row.
    """
    spark = ws.spark
    pickups = (str(DEV_START), str(DEV_END)) if target == "dev" else None
    staged = {}
    for service, columns in (("green", GREEN_COLUMNS), ("yellow", YELLOW_COLUMNS)):
        raw = ws.table(f"raw_{service}_trips")
        external_parquet(spark, raw, src.path(f"{service}_trips"))
        staged[service] = permanent_view(spark, ws.table(f"stg_{service}_tripdata"), staging_view_sql(columns, raw, pickups))
    unioned = materialize(union_services(staged["green"], staged["yellow"]), ws.table("int_trips_unioned"), "table")
    return materialize(mart_model(unioned, src.zones()), ws.table("fct_monthly_zone_revenue"), "table")


def build_revenue_models(spark: SparkSession, root: str) -> DataFrame:
    """Staging views, the union table and the monthly revenue mart, all in a
    fresh catalog database; returns the stored mart."""
    return build_models(Workspace.create(spark, "revenue_models"), _src(spark, root))


def build_models_for_targets(spark: SparkSession, root: str) -> DataFrame:
    """The same models for a development and a production target, each in a
    catalog database of its own; returns both marts, tagged by target."""
    marts = [build_models(Workspace.create(spark, f"models_{target}"), _src(spark, root), target)
             .select(F.lit(target).alias("target"), "*") for target in ("dev", "prod")]
    return marts[0].unionByName(marts[1])


def dev_sample_staging(spark: SparkSession, root: str, target: str = "dev") -> DataFrame:
    """Green staging for a target: for development, January 2024 pickups only."""
    return dev_sample(stage_green_trips(spark, root), target, "pickup_datetime", DEV_START, DEV_END)


def payment_code_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Per service, staged payment codes outside 1 to 5 (NULL allowed)."""
    unioned = unioned_frame(spark, root)
    check = qc.accepted_values("payment_type", ACCEPTED_PAYMENT_CODES)
    counts = unioned.groupBy("service_type").agg(F.count_if(check.violation()).cast("bigint").alias("violations"))
    services = spark.createDataFrame([("Green",), ("Yellow",)], "service_type string")
    return (services.join(counts, "service_type", "left")
                    .select("service_type", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
                    .withColumn("passed", F.col("violations") == 0))


def hourly_pickups_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup hour and pickup location over the unioned trips."""
    unioned = unioned_frame(spark, root)
    return (unioned.groupBy(hour_start("pickup_datetime").alias("hour_start"), "pickup_location_id")
                   .agg(F.count(F.lit(1)).alias("trips")))


def service_day_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per service across yellow, green and for-hire staging."""
    src = _src(spark, root)
    parts = [
        stage_yellow(src.yellow()).select(F.lit("Yellow").alias("service_type"), "pickup_datetime"),
        stage_green(src.green()).select(F.lit("Green").alias("service_type"), "pickup_datetime"),
        stage_fhv(src.fhv()).select(F.lit("FHV").alias("service_type"), "pickup_datetime"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("service_type", day_of("pickup_datetime").alias("trip_date")) \
               .agg(F.count(F.lit(1)).alias("trips"))


def fhv_base_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """Daily for-hire trips per dispatching base, codes as stored."""
    return (stage_fhv_trips(spark, root)
            .groupBy("dispatching_base_num", day_of("pickup_datetime").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips")))


def zone_pair_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips and revenue per pickup and drop-off zone pair."""
    src = _src(spark, root)
    staged = stage_yellow(src.yellow()).select("pickup_location_id", "dropoff_location_id", "total_amount")
    named = join_pickup_dropoff(staged, src.zones(), F.col("pickup_location_id"), F.col("dropoff_location_id"))
    return (named.groupBy("pickup_zone", "dropoff_zone")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.sum("total_amount").cast("decimal(38,9)").alias("total_amount")))


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and trips per pickup borough, pickup month and service over
    the unioned trips; trips whose location matches no zone form a NULL
    borough."""
    src = _src(spark, root)
    unioned = unioned_frame(spark, root).select("pickup_location_id", "pickup_datetime", "service_type",
                                                "total_amount")
    boroughs = src.zones().select(F.col("LocationID").alias("__zone_id"), "Borough")
    named = unioned.join(boroughs, F.col("pickup_location_id") == F.col("__zone_id"), "left")
    return (named.groupBy(F.col("Borough").alias("pickup_borough"),
                          F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"), "service_type")
                 .agg(F.sum("total_amount").cast("decimal(38,9)").alias("revenue"),
                      F.count(F.lit(1)).alias("trips")))


def monthly_zone_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's monthly revenue beside that of the calendar month before, per service."""
    by = Window.partitionBy("pickup_zone", "service_type").orderBy("revenue_month")
    revenue, month = F.col("revenue_monthly_total_amount"), F.col("revenue_month")
    previous = F.when(F.lag(month).over(by) == F.add_months(month, -1), F.lag(revenue).over(by))
    rows = mart_frame(spark, root).select("pickup_zone", "service_type", "revenue_month", revenue.alias("revenue"),
                                          previous.alias("previous_revenue"))
    before = F.col("previous_revenue").cast("double")
    growth = F.when(before != 0, (F.col("revenue").cast("double") - before) * 100 / before)
    return rows.withColumn("growth_pct", growth)


def number_fhv_repeats(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips with repeats of a base and pickup time numbered, so that number 1 holds each once."""
    trips = stage_fhv_trips(spark, root)
    keys = ["dispatching_base_num", "pickup_datetime"]
    numbered = number_rows(trips, keys, [F.col(c) for c in trips.columns if c not in keys], "row_no")
    return numbered.withColumn("row_no", F.col("row_no").cast("int"))


def fhv_zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """The travel time that nine of ten for-hire trips stay within, per month and zone pair."""
    trips = stage_fhv_trips(spark, root).where("dropoff_datetime IS NOT NULL")
    zones = _src(spark, root).zones()
    named = join_pickup_dropoff(trips, zones, F.col("pickup_location_id"), F.col("dropoff_location_id"))
    seconds = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime) / 1e6D")
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    return (named.groupBy(month, "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"), F.percentile(seconds, F.lit(0.9)).alias("p90_seconds")))


def build_trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """The core fact table: every green and yellow trip with the boroughs and
    zones where it began and ended and its payment name.  Unknown codes give
    NULL and lose no trip; building again replaces the table."""
    src = _src(spark, root)
    trips = unioned_frame(spark, root)
    for end in ("pickup", "dropoff"):
        places = src.zones().select(F.col("LocationID").cast("bigint").alias(f"{end}_location_id"),
                                    F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        trips = trips.join(places, f"{end}_location_id", "left")
    facts = join_payment(trips, src.payment_types())
    columns = unioned_frame(spark, root).columns + ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
                                                    "payment_type_name"]
    return materialize(facts.select(*columns), Workspace.create(spark, "trip_facts").table("fct_trips"), "table")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """The most trips under way at once, per service and day.

    A trip counts from its pickup up to its drop-off.  The number at an instant
    is a running total of pickups less drop-offs.  It is taken day by day: a
    day starts with what the days before have left under way, which needs only
    one row a day, and then follows its own instants.
    """
    ends = trips.where("dropoff_datetime > pickup_datetime").select("service_type", F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
        # The number at the start of a day, also where nothing happens at that instant.
        F.struct(F.date_trunc("day", "pickup_datetime").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")),
        F.struct(F.date_trunc("day", "dropoff_datetime").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")))))
    changes = (ends.groupBy("service_type", "at").agg(F.sum("change").alias("change"))
               .withColumn("trip_day", F.to_date("at")))
    days = Window.partitionBy("service_type").orderBy("trip_day")
    left = (changes.groupBy("service_type", "trip_day").agg(F.sum("change").alias("change"))
            .select("service_type", "trip_day", F.sum("change").over(days).alias("left"),
                    (F.sum("change").over(days) - F.col("change")).alias("before"), F.lead("trip_day").over(days).alias("next")))
    instants = Window.partitionBy("service_type", "trip_day").orderBy("at")
    running = changes.withColumn("running", F.sum("change").over(instants)).join(left, ["service_type", "trip_day"])
    busiest = running.groupBy("service_type", "trip_day").agg(
        F.min(F.struct((-(F.col("before") + F.col("running"))).alias("trips"), "at")).alias("peak"))
    # Days on which trips were under way but none began or ended.
    quiet = left.where("left > 0 AND next > trip_day + 1").select(
        "service_type", F.explode(F.sequence(F.date_add("trip_day", 1), F.date_sub("next", 1))).alias("trip_day"), "left")
    return (busiest.select("service_type", "trip_day", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_start"))
            .unionByName(quiet.select("service_type", "trip_day", F.col("left").alias("peak_trips"),
                                      F.col("trip_day").cast("timestamp_ntz").alias("peak_start")))
            .where("peak_trips > 0"))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Each day's busiest moment per service over the unioned taxi trips."""
    return trips_under_way(unioned_frame(spark, root).select("service_type", "pickup_datetime", "dropoff_datetime"))


# Expected-result SQL (DuckDB) for the model queries.
STAGE_GREEN_SQL = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, TRY_CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, TRY_CAST(trip_type AS BIGINT) AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       TRY_CAST(payment_type AS BIGINT) AS payment_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_SQL = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_FHV_SQL = """
SELECT dispatching_base_num, CAST(pulocationid AS BIGINT) AS pickup_location_id,
       CAST(dolocationid AS BIGINT) AS dropoff_location_id, pickup_datetime, dropoff_datetime,
       CAST(sr_flag AS VARCHAR) AS sr_flag, affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_STAGED_ROWS_SQL = f"SELECT count(*) AS rows FROM ({STAGE_FHV_SQL})"

UNION_GREEN_YELLOW_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, CAST(1 AS BIGINT) AS trip_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, CAST(0 AS DECIMAL(38,9)) AS ehail_fee, improvement_surcharge,
       total_amount, payment_type, 'Yellow' AS service_type
FROM ({STAGE_YELLOW_SQL})
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT z.Zone AS pickup_zone, CAST(date_trunc('month', u.pickup_datetime) AS DATE) AS revenue_month,
       u.service_type, CAST(sum(u.total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips
FROM ({UNION_GREEN_YELLOW_SQL}) u LEFT JOIN taxi_zones z ON u.pickup_location_id = z.LocationID
GROUP BY 1, 2, 3
"""

BUILD_MODELS_FOR_TARGETS_SQL = f"""
SELECT 'dev' AS target, * FROM ({MONTHLY_ZONE_REVENUE_SQL}) WHERE revenue_month = DATE '2024-01-01'
UNION ALL SELECT 'prod', * FROM ({MONTHLY_ZONE_REVENUE_SQL})
"""

REVENUE_MART_ROWS_SQL = f"SELECT count(*) AS mart_rows FROM ({MONTHLY_ZONE_REVENUE_SQL})"

BEST_REVENUE_ZONE_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,9)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND year(revenue_month) = 2024
GROUP BY pickup_zone ORDER BY revenue DESC NULLS LAST, pickup_zone NULLS LAST LIMIT 1
"""

SERVICE_MONTH_TRIPS_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS trips FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

DEV_SAMPLE_STAGING_SQL = f"""
SELECT * FROM ({STAGE_GREEN_SQL})
WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
"""

PAYMENT_CODE_ACCEPTED_VALUES_SQL = f"""
SELECT s.service_type, CAST(coalesce(v.violations, 0) AS BIGINT) AS violations, coalesce(v.violations, 0) = 0 AS passed
FROM (VALUES ('Green'), ('Yellow')) s(service_type)
LEFT JOIN (SELECT service_type, count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5))
                  AS violations
           FROM ({UNION_GREEN_YELLOW_SQL}) GROUP BY service_type) v ON s.service_type = v.service_type
"""

HOURLY_PICKUPS_BY_ZONE_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_location_id, count(*) AS trips
FROM ({UNION_GREEN_YELLOW_SQL}) GROUP BY 1, 2
"""

SERVICE_DAY_TRIPS_SQL = f"""
SELECT service_type, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips FROM (
  SELECT 'Yellow' AS service_type, pickup_datetime FROM ({STAGE_YELLOW_SQL})
  UNION ALL SELECT 'Green', pickup_datetime FROM ({STAGE_GREEN_SQL})
  UNION ALL SELECT 'FHV', pickup_datetime FROM ({STAGE_FHV_SQL})
) GROUP BY 1, 2
"""

FHV_BASE_DAILY_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS trip_date, count(*) AS trips
FROM ({STAGE_FHV_SQL}) GROUP BY 1, 2
"""

ZONE_PAIR_TRIPS_SQL = f"""
SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS trips,
       CAST(sum(y.total_amount) AS DECIMAL(38,9)) AS total_amount
FROM ({STAGE_YELLOW_SQL}) y
JOIN taxi_zones pz ON y.pickup_location_id = pz.LocationID
JOIN taxi_zones dz ON y.dropoff_location_id = dz.LocationID
GROUP BY 1, 2
"""

BOROUGH_MONTHLY_REVENUE_SQL = f"""
SELECT z.Borough AS pickup_borough, CAST(date_trunc('month', u.pickup_datetime) AS DATE) AS revenue_month,
       u.service_type, CAST(sum(u.total_amount) AS DECIMAL(38,9)) AS revenue, count(*) AS trips
FROM ({UNION_GREEN_YELLOW_SQL}) u LEFT JOIN taxi_zones z ON u.pickup_location_id = z.LocationID
GROUP BY 1, 2, 3
"""

MONTHLY_ZONE_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL}), p AS (
    SELECT m.pickup_zone, m.service_type, m.revenue_month, m.revenue_monthly_total_amount AS revenue,
           b.revenue_monthly_total_amount AS previous_revenue
    FROM m LEFT JOIN m AS b ON b.pickup_zone IS NOT DISTINCT FROM m.pickup_zone AND b.service_type = m.service_type
                           AND b.revenue_month + INTERVAL 1 MONTH = m.revenue_month)
SELECT *, (CAST(revenue AS DOUBLE) - CAST(previous_revenue AS DOUBLE)) * 100 / nullif(CAST(previous_revenue AS DOUBLE), 0)
          AS growth_pct FROM p
"""

NUMBER_FHV_REPEATS_SQL = f"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY dispatching_base_num, pickup_datetime
    ORDER BY pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST, dropoff_datetime NULLS FIRST,
             sr_flag NULLS FIRST, affiliated_base_number NULLS FIRST) AS INTEGER) AS row_no
FROM ({STAGE_FHV_SQL})
"""

FHV_ZONE_TRAVEL_TIMES_SQL = f"""
SELECT CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS pickup_month, t.pickup_location_id, t.dropoff_location_id,
       p.Zone AS pickup_zone, d.Zone AS dropoff_zone, count(*) AS trips,
       quantile_cont(epoch_us(t.dropoff_datetime - t.pickup_datetime) / 1e6, 0.9) AS p90_seconds
FROM ({STAGE_FHV_SQL}) t JOIN taxi_zones p ON p.LocationID = t.pickup_location_id
JOIN taxi_zones d ON d.LocationID = t.dropoff_location_id
WHERE t.dropoff_datetime IS NOT NULL GROUP BY ALL
"""

BUILD_TRIP_FACTS_SQL = f"""
SELECT t.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone,
       payment_type_name
FROM ({UNION_GREEN_YELLOW_SQL}) t LEFT JOIN taxi_zones p ON t.pickup_location_id = p.LocationID
LEFT JOIN taxi_zones d ON t.dropoff_location_id = d.LocationID LEFT JOIN payment_types y ON t.payment_type = y.payment_type_id
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH c AS (SELECT service_type, t, sum(d) AS d FROM (
             SELECT service_type, unnest([pickup_datetime, dropoff_datetime]) AS t, unnest([1, -1]) AS d
             FROM ({UNION_GREEN_YELLOW_SQL}) WHERE dropoff_datetime > pickup_datetime) GROUP BY ALL),
n AS (SELECT service_type, t, sum(d) OVER w AS trips, lead(t) OVER w AS until FROM c
      WINDOW w AS (PARTITION BY service_type ORDER BY t)),
s AS (SELECT service_type, trips, t, unnest(generate_series(date_trunc('day', t), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM n WHERE trips > 0)
SELECT service_type, CAST(day AS DATE) AS trip_day, CAST(max(trips) AS BIGINT) AS peak_trips,
       min((-trips, greatest(t, day)))[2] AS peak_start
FROM s GROUP BY service_type, day
"""
