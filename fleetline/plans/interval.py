"""The interval run: ingest monthly files, stage, report and check.

One run covers a time interval:

1. **Ingest** reads every service's monthly files for the months the
   interval touches, repairs column-name drift, keeps pickups inside the
   closed interval and appends the seven-column rows to the raw table
   (a rerun appends them again).
2. **Stage** keeps the half-open interval of the raw table, attaches payment
   names from the seed table and keeps one row per duplicate trip.
3. **Report** aggregates trips per date, service and payment name.
4. **Publish** replaces the interval's rows in the staged table and its whole
   dates in the report table.

Staged and report rows are written aside and checked there.  A violation fails
the run before it publishes anything, so both tables stay as they were.
Publishing is idempotent: rerunning an interval leaves them unchanged even
though the raw table then holds every row twice.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetline.operators.dedupe import Order, first_per_key
from fleetline.operators.filters import closed, filter_half_open, half_open, touched_days
from fleetline.operators.lookups import join_payment
from fleetline.operators.reports import daily_report
from fleetline.operators.staging import conform, normalize_columns
from fleetline.plans.workspace import Workspace
from fleetline.quality import checks as qc
from fleetline.schemas import DAILY_REPORT, INGESTED_TRIPS, STAGED_TRIPS, with_field
from fleetline.sinks.incremental import interval_days, overwrite_partitions, written_aside
from fleetline.sinks.tables import append_table, ensure_table, observed, replace_table
from fleetline.sources.files import month_file_names
from fleetline.sources.tables import TripSources

log = logging.getLogger(__name__)

# The interval the named interval queries run over.
INTERVAL_START = datetime(2024, 3, 1)
INTERVAL_END = datetime(2024, 4, 1)
SERVICES = ("yellow", "green")
# The raw tables name each line's monthly file with a .csv extension.
FILE_EXTENSION = "csv"

DEDUPE_KEYS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def ingest_trips(raw_by_service: dict[str, DataFrame], start, end, extension: str = FILE_EXTENSION) -> DataFrame:
    """The raw seven-column trip layer for ``start <= pickup <= end``.

    Each service contributes the lines of its monthly files from ``start``'s
    month to ``end``'s month inclusive.  The end bound is inclusive, as the
    source pipeline defines it; repeats and trips listed in two files are
    all kept.
    """
    frames = []
    first = start.date() if isinstance(start, datetime) else start
    last = end.date() if isinstance(end, datetime) else end
    for service, raw in raw_by_service.items():
        names = month_file_names(service, first, last, extension)
        rows = normalize_columns(raw.where(F.col("filename").isin(names)))
        rows = rows.where(closed("pickup_datetime", start, end)).withColumn("taxi_type", F.lit(service))
        frames.append(conform(rows, INGESTED_TRIPS))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def stage_trips(raw: DataFrame, payment_lookup: DataFrame, start, end) -> DataFrame:
    """Half-open interval, payment names, one row per duplicate trip.

    Duplicates are rows equal in pickup and drop-off time, both locations
    and fare (NULLs equal).  The survivor has the smallest service name, then
    the smallest payment name with NULL last, so a trip present in both
    services keeps its green row.
    """
    rows = filter_half_open(raw, "pickup_datetime", start, end)
    named = join_payment(rows, payment_lookup).select(*[f.name for f in STAGED_TRIPS.fields])
    return first_per_key(named, DEDUPE_KEYS, [Order("taxi_type"), Order("payment_type_name")])


STAGED_CHECKS = [qc.not_null("pickup_datetime"), qc.not_empty()]
# Scalar statements over the checked rows, with the value each must give.
STAGED_SQL_CHECKS = {"has_rows": ("SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM {table}", 1)}
REPORT_CHECKS = [qc.unique("trip_date", "taxi_type", "payment_type"), qc.non_negative("trip_count")]


@dataclass
class IntervalRun:
    """Tables of an interval run inside one workspace."""

    ws: Workspace
    sources: TripSources
    services: tuple[str, ...] = SERVICES
    loaded: dict[str, int] = field(default_factory=dict)
    check_rows: list[tuple] = field(default_factory=list)

    @property
    def raw_table(self) -> str:
        return self.ws.table("raw_trips")

    @property
    def seed_table(self) -> str:
        return self.ws.table("payment_lookup")

    @property
    def staged_table(self) -> str:
        return self.ws.table("staged_trips")

    @property
    def report_table(self) -> str:
        return self.ws.table("trips_report")

    def create_tables(self) -> None:
        spark = self.ws.spark
        ensure_table(spark, self.raw_table, with_field(INGESTED_TRIPS, "pickup_day", "date"), ["pickup_day"])
        ensure_table(spark, self.staged_table, with_field(STAGED_TRIPS, "pickup_day", "date"), ["pickup_day"])
        report_fields = [f for f in DAILY_REPORT.fields if f.name != "trip_date"]
        ensure_table(spark, self.report_table, with_field(StructType(report_fields), "trip_date", "date"), ["trip_date"])

    def ingest(self, start, end) -> dict[str, int]:
        """Append the interval's raw rows; returns rows loaded per service,
        counted while the rows are written."""
        raw = ingest_trips({s: self.sources.trips(s) for s in self.services}, start, end)
        obs = Observation()
        raw = raw.withColumn("pickup_day", F.to_date("pickup_datetime")).observe(
            obs, *[F.count_if(F.col("taxi_type") == s).alias(s) for s in self.services])
        append_table(raw, self.raw_table, rebalance_by="pickup_day")
        self.loaded = {s: observed(obs, s) for s in self.services}
        log.info("rows loaded per service from %s to %s: %s", start, end, self.loaded)
        return self.loaded

    def load_seed(self) -> None:
        replace_table(self.sources.payment_types(), self.seed_table)

    def stage(self, start, end) -> DataFrame:
        """What the interval's days will hold in the staged table: written aside, and checked."""
        spark = self.ws.spark
        raw = spark.table(self.raw_table).where(F.col("pickup_day").isin(touched_days(start, end)))
        staged = stage_trips(raw, spark.table(self.seed_table), start, end)
        days = interval_days(spark, staged, self.staged_table, "pickup_datetime", start, end, "pickup_day")
        days = written_aside(self.ws, days, "staged")
        new = days.where(half_open("pickup_datetime", start, end))
        self.check_rows += qc.run_checks(spark, "staged", new, STAGED_CHECKS)
        self.check_rows += qc.run_sql_checks(new, "staged", STAGED_SQL_CHECKS)
        return days

    def report(self, staged: DataFrame) -> DataFrame:
        """The report of whole staged days: written aside, and checked."""
        columns = self.ws.spark.table(self.report_table).columns
        report = written_aside(self.ws, daily_report(staged).select(*columns), "report")
        self.check_rows += qc.run_checks(self.ws.spark, "report", report, REPORT_CHECKS)
        return report

    def publish(self, staged: DataFrame, report: DataFrame | None, start, end) -> None:
        """Let checked rows replace those of the interval's days."""
        days = touched_days(start, end)
        overwrite_partitions(self.ws.spark, self.staged_table, staged, "pickup_day", days)
        if report is not None:
            overwrite_partitions(self.ws.spark, self.report_table, report, "trip_date", days)

    def run(self, start, end) -> "IntervalRun":
        self.create_tables()
        self.ingest(start, end)
        self.load_seed()
        staged = self.stage(start, end)
        self.publish(staged, self.report(staged), start, end)
        return self

    def staged(self) -> DataFrame:
        return self.ws.spark.table(self.staged_table).drop("pickup_day")

    def report_rows(self) -> DataFrame:
        t = self.ws.spark.table(self.report_table)
        return t.select("trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")


# ---------------------------------------------------------------------------
# Named queries over the interval 2024-03-01 .. 2024-04-01, yellow and green.


def _sources(spark: SparkSession, root: str) -> TripSources:
    return TripSources.at(spark, root)


def ingested_frame(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return ingest_trips({s: src.trips(s) for s in SERVICES}, INTERVAL_START, INTERVAL_END)


def staged_frame(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return stage_trips(ingested_frame(spark, root), src.payment_types(), INTERVAL_START, INTERVAL_END)


def report_frame(spark: SparkSession, root: str) -> DataFrame:
    return daily_report(staged_frame(spark, root))


def ingest_trips_interval(spark: SparkSession, root: str) -> DataFrame:
    """Raw seven-column trip rows of the interval, yellow and green."""
    return ingested_frame(spark, root)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the raw layer after one interval run."""
    return ingested_frame(spark, root).agg(F.count(F.lit(1)).alias("rows"))


def stage_trips_interval(spark: SparkSession, root: str) -> DataFrame:
    """Stage the interval into a fresh staged table (replacing the
    interval's rows), check it and read it back."""
    run = IntervalRun(Workspace.create(spark, "stage_trips"), _sources(spark, root))
    run.create_tables()
    run.ingest(INTERVAL_START, INTERVAL_END)
    run.load_seed()
    run.publish(run.stage(INTERVAL_START, INTERVAL_END), None, INTERVAL_START, INTERVAL_END)
    return run.staged()


def daily_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the report of the interval's dates into a fresh report table and
    read it back."""
    return interval_ingest_stage_report(spark, root)


def interval_ingest_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole interval run; returns the report table."""
    run = IntervalRun(Workspace.create(spark, "interval_run"), _sources(spark, root))
    run.run(INTERVAL_START, INTERVAL_END)
    return run.report_rows()


def run_year_in_intervals(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """The interval run for each month of a year in turn, then for March once
    more, which changes nothing; returns the report table."""
    run = IntervalRun(Workspace.create(spark, "interval_year"), _sources(spark, root))
    starts = [datetime(year + month // 12, month % 12 + 1, 1) for month in range(13)]
    for month in [*range(12), 2]:
        run.run(starts[month], starts[month + 1])
    return run.report_rows()


def trip_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks of the staged and report layers, one row each.
    Raises ``CheckFailed`` when any check fails."""
    staged = staged_frame(spark, root)
    report = daily_report(staged)
    rows = qc.evaluate(spark, "staged", staged, STAGED_CHECKS).unionByName(
        qc.evaluate(spark, "report", report, REPORT_CHECKS))
    failed = rows.where(~F.col("passed")).limit(1).collect()
    if failed:
        raise qc.CheckFailed(f"interval checks failed: {failed}")
    return rows


def staged_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten staged rows."""
    return staged_frame(spark, root).limit(10)


def payment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Payment names by summed trip count in the daily report, largest first."""
    report = report_frame(spark, root)
    return (report.groupBy("payment_type").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
                  .orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_type")))


def positive_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged fares must be above zero (NULL is not a violation)."""
    rows = qc.evaluate(spark, "staged", staged_frame(spark, root), [qc.positive("fare_amount")])
    return rows.select("check", "column", "violations", "passed")


# Expected-result SQL (DuckDB) for the interval queries, over the raw tables.
INGESTED_TRIPS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(payment_type AS INTEGER) AS payment_type,
       'yellow' AS taxi_type
FROM yellow_trips
WHERE filename IN ('yellow_tripdata_2024-03.csv', 'yellow_tripdata_2024-04.csv')
  AND tpep_pickup_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
UNION ALL
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
       CAST(fare_amount AS DOUBLE), CAST(payment_type AS INTEGER), 'green'
FROM green_trips
WHERE filename IN ('green_tripdata_2024-03.csv', 'green_tripdata_2024-04.csv')
  AND lpep_pickup_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
"""


def _staged_sql(ingested: str, start: str, end: str) -> str:
    return f"""
WITH raw AS ({ingested}),
named AS (
  SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id, r.fare_amount,
         r.taxi_type, p.payment_type_name
  FROM raw r LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id
  WHERE r.pickup_datetime >= TIMESTAMP '{start} 00:00:00' AND r.pickup_datetime < TIMESTAMP '{end} 00:00:00'
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    ORDER BY taxi_type, payment_type_name NULLS LAST) AS rn
  FROM named
)
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, taxi_type,
       payment_type_name
FROM ranked WHERE rn = 1
"""


def _report_sql(staged: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       count(*) AS trip_count, CAST(sum(CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE) / CAST(nullif(count(fare_amount), 0) AS DOUBLE)
       AS avg_fare
FROM ({staged})
GROUP BY 1, 2, 3
"""


STAGED_TRIPS_SQL = _staged_sql(INGESTED_TRIPS_SQL, "2024-03-01", "2024-04-01")
DAILY_REPORT_SQL = _report_sql(STAGED_TRIPS_SQL)

# A month's run takes the files of that month and the next one, and of a pickup
# at the very start of a month the run before has read the previous month's file.
_YEAR_TRIPS = """
SELECT {p}_pickup_datetime AS pickup_datetime, {p}_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(payment_type AS INTEGER) AS payment_type, '{service}' AS taxi_type
FROM (SELECT *, CAST(substr(filename, {at}, 7) || '-01' AS DATE) AS file_month,
             CAST(date_trunc('month', {p}_pickup_datetime) AS DATE) AS trip_month FROM {service}_trips)
WHERE file_month IN (trip_month, trip_month + INTERVAL 1 MONTH)
   OR file_month = trip_month - INTERVAL 1 MONTH AND {p}_pickup_datetime = trip_month AND month(trip_month) > 1
"""
RUN_YEAR_IN_INTERVALS_SQL = _report_sql(_staged_sql(
    _YEAR_TRIPS.format(p="tpep", service="yellow", at=17) + "UNION ALL" + _YEAR_TRIPS.format(p="lpep", service="green", at=16),
    "2024-01-01", "2025-01-01"))

INGESTED_ROWS_SQL = f"SELECT count(*) AS rows FROM ({INGESTED_TRIPS_SQL})"

PAYMENT_RANKING_SQL = f"""
SELECT payment_type, CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM ({DAILY_REPORT_SQL})
GROUP BY payment_type
ORDER BY trip_count DESC, payment_type NULLS LAST
"""

TRIP_QUALITY_CHECKS_SQL = f"""
WITH staged AS ({STAGED_TRIPS_SQL}), report AS ({DAILY_REPORT_SQL})
SELECT 'staged' AS table_name, 'not_null' AS "check", 'pickup_datetime' AS "column",
       CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE pickup_datetime IS NULL) = 0 AS passed FROM staged
UNION ALL
SELECT 'staged', 'row_count_greater_than_zero', '*', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END,
       count(*) > 0 FROM staged
UNION ALL
SELECT 'report', 'unique', 'trip_date,taxi_type,payment_type', count(*), count(*) = 0
FROM (SELECT trip_date, taxi_type, payment_type FROM report GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'report', 'non_negative', 'trip_count', count(*) FILTER (WHERE trip_count < 0),
       count(*) FILTER (WHERE trip_count < 0) = 0 FROM report
"""

POSITIVE_AMOUNT_CHECK_SQL = f"""
SELECT 'positive' AS "check", 'fare_amount' AS "column",
       CAST(count(*) FILTER (WHERE fare_amount <= 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE fare_amount <= 0) = 0 AS passed
FROM ({STAGED_TRIPS_SQL})
"""
