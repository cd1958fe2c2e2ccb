"""Incremental loads on Parquet catalog tables.

* ``merge_insert_only`` appends the batch rows whose key the target lacks
  (an anti-join); it never updates.  With ``first_by`` it also reproduces a
  sequence of merges, one file at a time in ``first_by`` order: a key lands
  only from the earliest file that carries it, with all of that file's rows.
* ``replace_time_interval`` / ``replace_date_interval`` replace the rows of
  an interval in a day-partitioned table: rows of touched days outside the
  interval are kept, the new rows are added, and the result replaces these
  days by dynamic partition overwrite.  Days that became empty are dropped.
  ``written_aside`` and ``overwrite_partitions`` are the two halves of this, for jobs
  that check rows before a table gets them.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.filters import as_datetime, half_open, touched_days
from fleetline.plans.workspace import Workspace
from fleetline.sinks.tables import observed_value


def merge_insert_only(batch: DataFrame, table: str, key: str, first_by: str | None = None,
                      day_column: str | None = None, day_of_batch: str | None = None,
                      prune_target: bool = True) -> Observation:
    """Append ``batch`` rows whose ``key`` is absent from ``table``.

    ``day_column`` (the table's partition column) and ``day_of_batch`` (the
    batch column it derives from) restrict the target scan to the days the
    batch covers; this is exact because equal keys imply equal days, and it
    is skipped when the batch has a NULL day or ``prune_target`` is off (a
    backfill covering every day gains nothing from it).  Returns an
    observation of the rows inserted.
    """
    target = batch.sparkSession.table(table)
    if prune_target and day_column and day_of_batch:
        target = same_days(target, day_column, batch, day_of_batch)
    fresh = rows_without_key(batch, target.select(key), key, first_by)
    obs = Observation()
    if day_column and day_column not in fresh.columns and day_of_batch:
        fresh = fresh.withColumn(day_column, F.to_date(day_of_batch))
    out = fresh.select(*target.columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    if day_column:
        out = out.hint("rebalance", day_column)
    out.write.insertInto(table)
    return obs


def same_days(target: DataFrame, day_column: str, batch: DataFrame, day_of_batch: str) -> DataFrame:
    """``target`` on the days of ``batch``, or all of it if the batch has a NULL day."""
    # One value per calendar day of the batch: bounded by the calendar, not by the data volume.
    days = [r[0] for r in batch.select(F.to_date(day_of_batch)).distinct().collect()]
    return target if None in days else target.where(F.col(day_column).isin(days))


def rows_without_key(batch: DataFrame, existing: DataFrame, key: str, first_by: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key isn't among ``existing``; with ``first_by``, only those of the key's first file."""
    if not first_by:
        return batch.join(existing, key, "left_anti")
    # Work on one row per (key, file) first: copies of a trip collapse
    # on the mappers, so a key carried by millions of rows costs one row
    # in the anti-join and in the choice of its earliest file.
    pairs = batch.groupBy(key, first_by).agg(F.count(F.lit(1)).alias("__rows"))
    first = (pairs.join(existing, key, "left_anti")
                  .groupBy(key).agg(F.min(first_by).alias(first_by)))
    return batch.join(first, [key, first_by], "left_semi")


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, column: str, values: list) -> None:
    """Make ``rows`` the complete content of some partitions of ``table``, those
    where ``column`` is one of ``values``: overwrite the ones that have rows
    and drop the ones left without any.  ``rows`` must not be computed from
    ``table``, and are computed once."""
    written = Observation()
    # A list of partitions, not of data: days of an interval, or monthly files.
    listed = F.to_json(F.collect_set(F.col(column).cast("string")))
    rows = rows.select(*spark.table(table).columns)
    # Only the partitions present in the rows are replaced; the session setting
    # (not a writer option) is what ``insertInto`` honours.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.observe(written, listed.alias("values")).hint("rebalance", column).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    seen = observed_value(written, "values")
    present = {str(r[0]) for r in rows.select(column).distinct().collect()} if seen is None else set(json.loads(seen))
    emptied = sorted({str(value) for value in values} - present)
    if emptied:
        specs = ", ".join(f"PARTITION (`{column}` = '{value}')" for value in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def written_aside(ws: Workspace, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to this run's folder and read them back, so that they
    can be checked before they enter a table, or replace the table they were
    computed from."""
    folder = ws.scratch(name)
    rows.write.parquet(folder)
    return ws.spark.read.schema(rows.schema).parquet(folder)


def _midnight(value) -> bool:
    v = as_datetime(value)
    return (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0)


def interval_days(spark: SparkSession, df: DataFrame, table: str, ts_column: str, start, end,
                  day_column: str) -> DataFrame:
    """What the days that ``start <= ts < end`` touches will hold in ``table``
    once the rows of ``df`` replace those of the interval: these rows, and the
    stored ones of the same days outside the interval.

    When both bounds are midnights the interval covers whole days, nothing
    of those days is kept and the table is not read.
    """
    new = df.where(half_open(ts_column, start, end)).withColumn(day_column, F.to_date(ts_column))
    columns = spark.table(table).columns
    if _midnight(start) and _midnight(end):
        return new.select(*columns)
    kept = (spark.table(table)
                 .where(F.col(day_column).isin(touched_days(start, end)))
                 .where(~half_open(ts_column, start, end)))
    return kept.unionByName(new.select(*columns))


def replace_time_interval(ws: Workspace, df: DataFrame, table: str, ts_column: str, start, end,
                          day_column: str) -> None:
    """Delete the rows with ``start <= ts < end`` from ``table``, then insert
    the rows of ``df`` in that interval.  Rerunning gives the same table."""
    rows = interval_days(ws.spark, df, table, ts_column, start, end, day_column)
    if not (_midnight(start) and _midnight(end)):
        rows = written_aside(ws, rows, "swap")
    overwrite_partitions(ws.spark, table, rows, day_column, touched_days(start, end))


def replace_date_interval(ws: Workspace, df: DataFrame, table: str, date_column: str,
                          start: date, end: date, df_reads_target: bool = False) -> None:
    """Replace whole dates ``start <= d < end`` of a table partitioned by
    ``date_column`` with the rows of ``df`` on those dates.  Set
    ``df_reads_target`` when ``df`` is computed from ``table`` itself."""
    days = touched_days(start, end)
    rows = df.where(F.col(date_column).isin(days))
    overwrite_partitions(ws.spark, table, written_aside(ws, rows, "swap") if df_reads_target else rows, date_column, days)
