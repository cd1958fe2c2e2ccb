"""Reading the corpus tables and keeping intermediate rows in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.session import shared_dir


#: Makes Spark delete a statement's shuffle files when the statement has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/fleetline/corpus/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of earlier steps, and the planner knows
    the table's real size.  As nothing reads the shuffle files of the write
    again, they are deleted at once and don't pile up over many steps.
    """
    spark = rows.sparkSession
    path, before = new_folder(spark, label), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with further columns that are evaluated once for each row.

    The optimizer copies a column's expression into filters and lambdas that
    use it, which would run it again for every array element.  It can't copy
    what comes out of a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))
