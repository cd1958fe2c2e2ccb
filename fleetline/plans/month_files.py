"""Tables built from a folder of monthly trip files.

``load_months`` reads a range of months, whose columns may have drifted, into
one typed table.  ``refresh_months`` keeps a table in step with the folder: it
remembers which files the table was built from and touches only months whose
file has come, changed or gone since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetline.plans.backfill import RAW_SCHEMA
from fleetline.plans.workspace import Workspace
from fleetline.schemas import schema, with_field
from fleetline.sinks.incremental import overwrite_partitions, written_aside
from fleetline.sinks.tables import ensure_table, replace_table
from fleetline.sources.files import file_marks, scan_month_files, scan_months

log = logging.getLogger(__name__)

LOADED_FILES = schema([("filename", "string"), ("mark", "string"), ("load_no", "int")])


@dataclass(frozen=True)
class LoadReport:
    rows: dict[str, int]
    missing: list[str]


def load_months(ws: Workspace, folder: str, service: str, start: date, end: date) -> tuple[DataFrame, LoadReport]:
    """Replace the service's table by the files of the months touching
    [start, end].  Every line gives a row with the declared columns; a column
    that its file lacks is NULL."""
    table, declared = ws.table(f"{service}_months"), RAW_SCHEMA[service]
    rows, missing = scan_months(ws.spark, folder, service, start, end, declared=declared)
    if rows is None:
        rows = ws.spark.createDataFrame([], declared)
    replace_table(_as_listed(rows), table)
    loaded = ws.spark.table(table)
    # One value for each monthly file.
    report = LoadReport(dict(sorted(map(tuple, loaded.groupBy("filename").count().collect()))), missing)
    log.info("rows loaded per file: %s; months without a file: %s", report.rows, report.missing)
    return loaded, report


def refresh_months(ws: Workspace, folder: str, service: str) -> dict[str, str]:
    """Bring the service's table up to date with the monthly files in
    ``folder``; returns for each file whether it was kept, replaced, added or
    removed.

    The table is partitioned by file, and ``load_no`` says which run wrote a
    row.  New rows are written aside first, so a file that can't be read
    leaves the table as it was.  Without a change nothing is written.  A run
    that ends between the table and its list of files is simply repeated by
    the next one.
    """
    spark, table, files = ws.spark, refreshed_table(ws, service), ws.table(f"{service}_loaded_files")
    ensure_table(spark, table, _refreshed_schema(service), ["filename"])
    ensure_table(spark, files, LOADED_FILES)
    # Both lists have one entry for each monthly file.
    now, before = _marks(spark, folder), {r.filename: r for r in spark.table(files).collect()}
    changes = {}
    for name in sorted({*now, *before}):
        changes[name] = ("added" if name not in before else "removed" if name not in now else
                         "kept" if now[name] == before[name].mark else "replaced")
    log.info("monthly files: %s", changes)
    new = [name for name, change in changes.items() if change in ("added", "replaced")]
    gone = [name for name, change in changes.items() if change == "removed"]
    if not new and not gone:
        return changes
    load_no = max((r.load_no for r in before.values()), default=0) + 1
    if new:
        rows = scan_month_files(spark, folder, new, RAW_SCHEMA[service]).withColumn("load_no", F.lit(load_no))
        rows = written_aside(ws, rows, "months")
    else:
        rows = spark.createDataFrame([], _refreshed_schema(service))
    overwrite_partitions(spark, table, rows, "filename", new + gone)
    listed = [(name, now[name], load_no if name in new else before[name].load_no) for name in sorted(now)]
    replace_table(spark.createDataFrame(listed, LOADED_FILES), files)
    return changes


def refreshed_table(ws: Workspace, service: str) -> str:
    return ws.table(f"{service}_refreshed")


def refreshed_rows(ws: Workspace, service: str) -> DataFrame:
    """The refreshed table in the declared column order, with ``load_no`` last."""
    rows = ws.spark.table(refreshed_table(ws, service))
    return _as_listed(rows.select(*RAW_SCHEMA[service].names, "load_no"))


def _refreshed_schema(service: str) -> StructType:
    values = StructType([f for f in RAW_SCHEMA[service].fields if f.name != "filename"])
    return with_field(with_field(values, "load_no", "int"), "filename", "string")


def _as_listed(rows: DataFrame) -> DataFrame:
    """Trip tables name a line's monthly file with the ending .csv, whatever form it was delivered in."""
    return rows.withColumn("filename", F.regexp_replace("filename", r"\.[^.]+$", ".csv"))


def _marks(spark: SparkSession, folder: str) -> dict[str, str]:
    """A digest of each monthly file's part files, with their sizes and times of change."""
    name = F.regexp_extract("path", r"([^/]+_tripdata_[0-9]{4}-[0-9]{2}\.[^/]+)", 1).alias("filename")
    part = F.concat_ws(" ", "path", F.col("length").cast("string"), F.unix_micros("modified").cast("string")).alias("part")
    parts = file_marks(spark, folder).select(name, part).where("filename <> ''")
    marks = parts.groupBy("filename").agg(F.sha2(F.array_join(F.array_sort(F.collect_list("part")), "\n"), 256))
    return dict(map(tuple, marks.collect()))
