"""Master tables keyed by a hashed row key, loaded by insert-only merges.

Each monthly file is keyed (MD5 of vendor, both times and both locations),
tagged with its file name and merged into the service's master table: rows
whose key the table already holds are skipped, nothing is ever updated.
A backfill over many files gives the same table as merging the files one at
a time, oldest first: a key lands only from the earliest file carrying it,
with all of that file's rows for the key.  The master is partitioned by
pickup day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetline.functions.keys import row_key
from fleetline.operators.staging import conform
from fleetline.plans.workspace import Workspace
from fleetline.schemas import GREEN_RAW, MASTER_COMMENTS, YELLOW_RAW, schema, with_field
from fleetline.sinks.incremental import merge_insert_only
from fleetline.sinks.tables import ensure_table
from fleetline.sources.files import month_file_names
from fleetline.sources.tables import TripSources, monthly_file

RAW_SCHEMA = {"yellow": YELLOW_RAW, "green": GREEN_RAW}
PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}
MASTER_TABLE = {"yellow": "yellow_tripdata", "green": "green_tripdata"}


def keyed_rows(raw: DataFrame, service: str) -> DataFrame:
    """Raw monthly rows in the service's declared schema (missing columns
    NULL, extra ones dropped, types cast), with ``unique_row_id`` first."""
    declared = conform(raw, RAW_SCHEMA[service])
    key = row_key("VendorID", PICKUP[service], DROPOFF[service], "PULocationID", "DOLocationID")
    return declared.select(key.alias("unique_row_id"), *declared.columns)


def master_schema(service: str) -> StructType:
    keyed = StructType([*schema([("unique_row_id", "binary")]).fields, *RAW_SCHEMA[service].fields])
    return with_field(keyed, "pickup_day", "date")


def ensure_master(ws: Workspace, service: str) -> str:
    """Create the documented, day-partitioned master table if absent."""
    table = ws.table(MASTER_TABLE[service])
    comments = dict(MASTER_COMMENTS, pickup_day="Calendar day of the pickup, the partition")
    ensure_table(ws.spark, table, master_schema(service), ["pickup_day"], comments)
    return table


def merge_files(ws: Workspace, raw: DataFrame, service: str, prune_target: bool = False) -> Observation:
    """Merge the monthly files in ``raw`` (any number) into the master, as
    one-file-at-a-time insert-only merges in file-name order would."""
    table = ensure_master(ws, service)
    return merge_insert_only(keyed_rows(raw, service), table, "unique_row_id", first_by="filename",
                             day_column="pickup_day", day_of_batch=PICKUP[service], prune_target=prune_target)


def merge_month(ws: Workspace, month: DataFrame, service: str) -> Observation:
    """Merge one new monthly file: its rows with a key absent from the
    master are appended, repeats within the file included.  The target scan
    is limited to the file's pickup days."""
    table = ensure_master(ws, service)
    return merge_insert_only(keyed_rows(month, service), table, "unique_row_id",
                             day_column="pickup_day", day_of_batch=PICKUP[service], prune_target=True)


def master_rows(ws: Workspace, service: str) -> DataFrame:
    return ws.spark.table(ws.table(MASTER_TABLE[service])).drop("pickup_day")


def _backfill(spark: SparkSession, root: str, service: str) -> tuple[Workspace, Observation]:
    ws = Workspace.create(spark, f"backfill_{service}")
    obs = merge_files(ws, TripSources.at(spark, root).trips(service), service)
    return ws, obs


def backfill_yellow_master(spark: SparkSession, root: str) -> DataFrame:
    """The yellow master after merging every monthly file, oldest first."""
    ws, _ = _backfill(spark, root, "yellow")
    return master_rows(ws, "yellow")


def backfill_green_master(spark: SparkSession, root: str) -> DataFrame:
    """The green master after merging every monthly file, oldest first."""
    ws, _ = _backfill(spark, root, "green")
    return master_rows(ws, "green")


def merge_month_into_master(spark: SparkSession, root: str) -> DataFrame:
    """A master holding January and February, then the March file merged."""
    ws = Workspace.create(spark, "merge_month")
    yellow = TripSources.at(spark, root).yellow()
    first_months = month_file_names("yellow", date(2024, 1, 1), date(2024, 2, 1), "csv")
    merge_files(ws, yellow.where(F.col("filename").isin(first_months)), "yellow")
    merge_month(ws, monthly_file(yellow, "yellow_tripdata_2024-03.csv"), "yellow")
    return master_rows(ws, "yellow")


def rows_by_file_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Master rows loaded from one year's files, per service.

    A key's rows all come from the earliest file that has it, so the masters
    need not be built: the number of rows per key and file is enough.
    """
    counts = []
    for service in ("yellow", "green"):
        rows = keyed_rows(TripSources.at(spark, root).trips(service), service).where(F.col("filename").isNotNull())
        first = (rows.groupBy("unique_row_id", "filename").agg(F.count(F.lit(1)).alias("rows"))
                     .groupBy("unique_row_id").agg(F.min(F.struct("filename", "rows")).alias("first")))
        counts.append(first.where(F.col("first.filename").like(f"{service}_tripdata_{year}%"))
                           .agg(F.coalesce(F.sum("first.rows"), F.lit(0)).alias("rows"))
                           .select(F.lit(service).alias("service"), "rows"))
    return counts[0].unionByName(counts[1])


def merge_losses(ws: Workspace, keyed: DataFrame, master: DataFrame) -> DataFrame:
    """What insert-only merges of the files in ``keyed`` left out of ``master``.

    One row per file: its ``lines``, those ``inserted`` and ``skipped``, and
    ``skipped_changed``, the skipped lines that equal no master row of their
    key in all columns but the file name (NULLs equal).

    Only keys found in several files can have lost a line, so first these keys
    are gathered from two narrow columns, and written, which lets Spark split a
    key with very many rows in the joins that follow.  Equal lines are then
    counted together instead of being paired with the master's copies.
    """
    key = "unique_row_id"
    values = [c for c in keyed.columns if c != "filename"]
    files = keyed.select(key, "filename").unionByName(master.select(key, "filename"))
    shared = files.groupBy(key).agg(F.min("filename").alias("first"), F.max("filename").alias("last"))
    folder = ws.scratch("shared-keys")
    shared.where("first < last").select(key).write.parquet(folder)
    shared = ws.spark.read.parquet(folder)
    # A line that is in the master has a master row equal to itself, so what has none was skipped.
    both = (keyed.join(shared, key, "left_semi")
                 .unionByName(master.join(shared, key, "left_semi").withColumn("filename", F.lit(None).cast("string"))
                              .withColumn("kept", F.lit(True)), allowMissingColumns=True))
    lines = both.groupBy(*values, "filename").agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept"))
    equal = lines.groupBy(*values).agg(F.max("kept").alias("kept"), F.collect_list(F.struct("filename", "n")).alias("files"))
    changed = equal.where("kept IS NULL").select(F.inline("files"))
    none = F.lit(0).cast("bigint")
    counts = (keyed.groupBy("filename").agg(F.count(F.lit(1)).alias("lines"))
              .withColumns({"inserted": none, "skipped_changed": none})
              .unionByName(master.groupBy("filename").agg(F.count(F.lit(1)).alias("inserted"))
                           .withColumns({"lines": none, "skipped_changed": none}))
              .unionByName(changed.select("filename", F.col("n").alias("skipped_changed"), none.alias("lines"),
                                          none.alias("inserted"))))
    return (counts.groupBy("filename").agg(F.sum("lines").alias("lines"), F.sum("inserted").alias("inserted"),
                                           F.sum("skipped_changed").alias("skipped_changed"))
            .where("lines > 0")
            .select("filename", "lines", "inserted", (F.col("lines") - F.col("inserted")).alias("skipped"), "skipped_changed"))


def merge_losses_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the yellow and green backfills skipped, per monthly file, and
    how many of them were not mere repeats but carried other values."""
    losses = []
    for service in ("yellow", "green"):
        ws, _ = _backfill(spark, root, service)
        keyed = keyed_rows(TripSources.at(spark, root).trips(service), service)
        losses.append(merge_losses(ws, keyed, master_rows(ws, service)).select(F.lit(service).alias("service"), "*"))
    return losses[0].unionByName(losses[1])


# Expected-result SQL (DuckDB).
def _keyed_sql(service: str) -> str:
    p, d = PICKUP[service], DROPOFF[service]
    return (f"SELECT unhex(md5(coalesce(VendorID, '') || coalesce(strftime({p}, '%Y-%m-%d %H:%M:%S'), '') || "
            f"coalesce(strftime({d}, '%Y-%m-%d %H:%M:%S'), '') || coalesce(PULocationID, '') || "
            f"coalesce(DOLocationID, ''))) AS unique_row_id, * FROM {service}_trips")


def _first_file_sql(service: str, where: str = "TRUE") -> str:
    return f"""
WITH k AS ({_keyed_sql(service)}), b AS (SELECT * FROM k WHERE {where}),
f AS (SELECT unique_row_id, min(filename) AS first_file FROM b GROUP BY 1)
SELECT b.* FROM b JOIN f ON b.unique_row_id = f.unique_row_id AND b.filename = f.first_file
"""


BACKFILL_YELLOW_MASTER_SQL = _first_file_sql("yellow")
BACKFILL_GREEN_MASTER_SQL = _first_file_sql("green")

MERGE_MONTH_INTO_MASTER_SQL = f"""
WITH m AS ({_first_file_sql("yellow", "filename IN ('yellow_tripdata_2024-01.csv', 'yellow_tripdata_2024-02.csv')")}),
k AS ({_keyed_sql("yellow")})
SELECT * FROM m
UNION ALL
SELECT * FROM k WHERE filename = 'yellow_tripdata_2024-03.csv'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM m)
"""

ROWS_BY_FILE_YEAR_SQL = f"""
SELECT 'yellow' AS service, count(*) AS rows FROM ({BACKFILL_YELLOW_MASTER_SQL})
WHERE filename LIKE 'yellow_tripdata_2024%'
UNION ALL
SELECT 'green', count(*) FROM ({BACKFILL_GREEN_MASTER_SQL}) WHERE filename LIKE 'green_tripdata_2024%'
"""


def _losses_sql(service: str) -> str:
    values = ", ".join(f.name for f in RAW_SCHEMA[service].fields if f.name != "filename")
    return f"""
SELECT '{service}' AS service, filename, count(*) AS lines, count(*) FILTER (WHERE filename = first_file) AS inserted,
       count(*) FILTER (WHERE filename <> first_file) AS skipped,
       count(*) FILTER (WHERE filename <> first_file AND NOT coalesce(m.known, FALSE)) AS skipped_changed
FROM (SELECT unique_row_id, filename, CAST(row({values}) AS VARCHAR) AS content,
             min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM ({_keyed_sql(service)})) k
LEFT JOIN (SELECT DISTINCT unique_row_id, CAST(row({values}) AS VARCHAR) AS content, TRUE AS known FROM ({_first_file_sql(service)})) m
USING (unique_row_id, content)
GROUP BY filename
"""


MERGE_LOSSES_BY_FILE_SQL = f"{_losses_sql('yellow')} UNION ALL {_losses_sql('green')}"
