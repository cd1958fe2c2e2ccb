"""Writers for catalog tables and folders.

Full refreshes write a new table version and swap it in; a plan must never
overwrite the table it reads (Spark would delete the input first), so jobs
that rewrite a table from itself stage the rows elsewhere first (see
``fleetline.sinks.incremental``).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def observed_value(obs: Observation, name: str):
    """A value gathered by ``DataFrame.observe`` during a write.  When the
    optimizer proves the written rows empty it removes the observed subtree
    and an empty row comes back, which the JVM refuses to convert with an
    assertion; that case gives None.  Any other error is raised."""
    try:
        return obs.get.get(name)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return None


def observed(obs: Observation, name: str = "rows") -> int:
    """A count gathered during a write; zero if nothing was written."""
    return int(observed_value(obs, name) or 0)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def replace_table(df: DataFrame, table: str) -> Observation:
    """Create or replace ``table`` from ``df`` (full refresh).  Returns an
    observation holding the rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet").saveAsTable(table)
    return obs


def write_if_absent(df: DataFrame, table: str) -> bool:
    """Write ``table`` only when it does not exist yet; returns whether it
    was written."""
    spark = df.sparkSession
    if table_exists(spark, table):
        return False
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return True


def _ddl_type(data_type) -> str:
    return data_type.simpleString()


def ensure_table(spark: SparkSession, table: str, schema: StructType, partition_by: list[str] | None = None,
                 comments: dict[str, str] | None = None) -> None:
    """Create a documented Parquet table if it does not exist.  Partition
    columns must be the last fields of ``schema``."""
    comments = comments or {}
    cols = []
    for f in schema.fields:
        text = comments.get(f.name)
        note = " COMMENT '" + text.replace("'", "\\'") + "'" if text else ""
        cols.append(f"`{f.name}` {_ddl_type(f.dataType)}{note}")
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet{parts}")


def append_table(df: DataFrame, table: str, rebalance_by: str | None = None) -> Observation:
    """Append rows to an existing table, by the table's column order.  A
    rerun appends the rows again.  ``rebalance_by`` (a partition column)
    gathers each partition's rows into few files before writing."""
    obs = Observation()
    columns = df.sparkSession.table(table).columns
    out = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    if rebalance_by:
        out = out.hint("rebalance", rebalance_by)
    out.write.insertInto(table)
    return obs


def write_partitioned_sorted(df: DataFrame, table: str, day_column: str, sort_by: list[str]) -> None:
    """Replace ``table`` partitioned by ``day_column`` with rows sorted by
    ``sort_by`` inside each file.  Rows are rebalanced by day first, so each
    day is written by few tasks and a very large day is split across tasks."""
    (df.hint("rebalance", day_column)
       .sortWithinPartitions(day_column, *sort_by)
       .write.mode("overwrite").format("parquet").partitionBy(day_column).saveAsTable(table))


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> None:
    """Rewrite ``df`` at ``path`` as ``n`` Parquet files of about equal rows
    (round-robin repartition), replacing the folder's content."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, name: str, kind: str) -> DataFrame:
    """Store a model as a view (``kind='view'``) or a table (``'table'``)."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        replace_table(df, name)
        return spark.table(name)
    raise ValueError(f"unknown materialization {kind!r}")


def permanent_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a catalog view, which other sessions can read too."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def write_jdbc_replace(df: DataFrame, url: str, table: str, batch: int = 10_000,
                       properties: dict[str, str] | None = None) -> None:
    """Replace a database table, inserting in batches of ``batch`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batch)
    df.write.jdbc(url, table, mode="overwrite", properties=props)
