"""Readers for the platform's raw tables.

The raw trip tables keep one row per line of a monthly file together with the
file's name in ``filename``; a monthly file is therefore a filter on that
column, which Parquet row-group statistics and partition pruning serve
without reading other months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally only some columns."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def monthly_file(trips: DataFrame, filename: str) -> DataFrame:
    """The lines of one monthly file."""
    return trips.where(F.col("filename") == F.lit(filename))


@dataclass(frozen=True)
class TripSources:
    """The raw tables of one data folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "TripSources":
        ensure_utc(spark)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def yellow(self) -> DataFrame:
        return self.table("yellow_trips")

    def green(self) -> DataFrame:
        return self.table("green_trips")

    def fhv(self) -> DataFrame:
        return self.table("fhv_trips")

    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    def payment_types(self) -> DataFrame:
        return self.table("payment_types")

    def ride_messages(self) -> DataFrame:
        return self.table("ride_messages")

    def ride_pages(self) -> DataFrame:
        return self.table("ride_pages")

    def trips(self, service: str) -> DataFrame:
        return {"yellow": self.yellow, "green": self.green, "fhv": self.fhv}[service]()
