"""Six months of yellow trips in three warehouse forms.

* an **external** table that names the monthly files where they lie,
* a **native** full-refresh copy,
* a copy **partitioned by drop-off day**, sorted by vendor inside each
  day, so that a drop-off date-range query reads only its own days.

The queries over these tables count rows, count distinct pickup locations,
read two location columns, count zero fares and list vendors in a drop-off
range; each reads only the columns it names.  The tables are built once for an
application and remember the state of their source files; they are built again
only when that has changed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.operators.filters import filter_closed
from fleetline.plans.workspace import Workspace
from fleetline.sinks.tables import replace_table, table_exists, write_partitioned_sorted
from fleetline.sources.files import file_marks, month_file_names
from fleetline.sources.tables import TripSources

FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2024, 6, 1)
#: Table property that holds the state of the source files.
BUILT_FROM = "fleetline.built_from"
RANGE_START = "2024-03-01 00:00:00"
RANGE_END = "2024-03-15 00:00:00"


def six_month_files() -> list[str]:
    return month_file_names("yellow", FIRST_MONTH, LAST_MONTH, "csv")


@dataclass(frozen=True)
class Warehouse:
    ws: Workspace
    source_path: str

    @property
    def external_table(self) -> str:
        return self.ws.table("external_yellow_tripdata")

    @property
    def native_table(self) -> str:
        return self.ws.table("yellow_tripdata_non_partitioned")

    @property
    def partitioned_table(self) -> str:
        return self.ws.table("yellow_tripdata_partitioned")

    def external(self) -> DataFrame:
        """The six monthly files, read in place through the external table."""
        spark = self.ws.spark
        if not spark.catalog.tableExists(self.external_table.replace("`", "")):
            spark.sql(f"CREATE TABLE {self.external_table} USING parquet LOCATION '{self.source_path}'")
        spark.catalog.refreshTable(self.external_table)
        return spark.table(self.external_table).where(F.col("filename").isin(six_month_files()))

    def build_native(self) -> DataFrame:
        replace_table(self.external(), self.native_table)
        return self._mark(self.native_table)

    def build_partitioned(self) -> DataFrame:
        rows = self.external().withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
        write_partitioned_sorted(rows, self.partitioned_table, "dropoff_date", ["VendorID"])
        return self._mark(self.partitioned_table)

    def native(self) -> DataFrame:
        """The native table, built again only if the source files have changed."""
        return self.ws.spark.table(self.native_table) if self._current(self.native_table) else self.build_native()

    def partitioned(self) -> DataFrame:
        """The partitioned table, built again only if the source files have changed."""
        return self.ws.spark.table(self.partitioned_table) if self._current(self.partitioned_table) else self.build_partitioned()

    def _source_mark(self) -> str:
        """Changes whenever a source file comes, changes or goes."""
        files = file_marks(self.ws.spark, self.source_path)
        return "-".join(str(x) for x in files.agg(
            F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modified"))).first())

    def _mark(self, table: str) -> DataFrame:
        self.ws.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUILT_FROM}' = '{self._source_mark()}')")
        return self.ws.spark.table(table)

    def _current(self, table: str) -> bool:
        if not table_exists(self.ws.spark, table):
            return False
        built = {r.key: r.value for r in self.ws.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        return built.get(BUILT_FROM) == self._source_mark()


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The application's warehouse over a data folder; all queries share its tables."""
    source = TripSources.at(spark, root).path("yellow_trips")
    token = hashlib.sha256(f"{spark.sparkContext.applicationId} {source}".encode()).hexdigest()[:12]
    return Warehouse(Workspace.create(spark, "warehouse", token=token), source)


def build_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build all three tables anew; returns the partitioned table read back."""
    wh = Warehouse(Workspace.create(spark, "warehouse_build"), TripSources.at(spark, root).path("yellow_trips"))
    wh.build_native()
    return wh.build_partitioned().drop("dropoff_date")


def trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the native six-month table."""
    return open_warehouse(spark, root).native().agg(F.count(F.lit(1)).alias("trips"))


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup locations, counted on the external and on the native
    table; both must agree."""
    wh = open_warehouse(spark, root)
    native = wh.native().agg(F.count_distinct("PULocationID").alias("distinct_pickups"))
    external = wh.external().agg(F.count_distinct("PULocationID").alias("distinct_pickups"))
    on_native, on_external = native.first()[0], external.first()[0]
    if on_native != on_external:
        raise RuntimeError(f"external and native tables disagree: {on_external} != {on_native}")
    return native


def pickup_dropoff_projection(spark: SparkSession, root: str,
                              columns: tuple[str, ...] = ("PULocationID", "DOLocationID")) -> DataFrame:
    """The location columns of the native table; only the named ones are read."""
    return open_warehouse(spark, root).native().select(*columns)


def zero_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with a fare of exactly zero."""
    return open_warehouse(spark, root).native().where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def vendors_in_dropoff_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors with drop-offs in the closed range, on the plain and
    on the day-partitioned table (which reads only the range's days)."""
    wh = open_warehouse(spark, root)
    plain = filter_closed(wh.native(), "tpep_dropoff_datetime", RANGE_START, RANGE_END).select("VendorID").distinct()
    pruned = filter_closed(wh.partitioned(), "tpep_dropoff_datetime", RANGE_START, RANGE_END,
                           day_column="dropoff_date").select("VendorID").distinct()
    if not plain.exceptAll(pruned).unionAll(pruned.exceptAll(plain)).isEmpty():
        raise RuntimeError("plain and partitioned tables disagree")
    return pruned


# Expected-result SQL (DuckDB).
_SIX_MONTHS = """SELECT * FROM yellow_trips WHERE filename IN ('yellow_tripdata_2024-01.csv',
 'yellow_tripdata_2024-02.csv', 'yellow_tripdata_2024-03.csv', 'yellow_tripdata_2024-04.csv',
 'yellow_tripdata_2024-05.csv', 'yellow_tripdata_2024-06.csv')"""

BUILD_WAREHOUSE_TABLES_SQL = _SIX_MONTHS
TRIP_COUNT_SQL = f"SELECT count(*) AS trips FROM ({_SIX_MONTHS})"
DISTINCT_PICKUP_LOCATIONS_SQL = f"SELECT count(DISTINCT PULocationID) AS distinct_pickups FROM ({_SIX_MONTHS})"
PICKUP_DROPOFF_PROJECTION_SQL = f"SELECT PULocationID, DOLocationID FROM ({_SIX_MONTHS})"
ZERO_FARE_TRIPS_SQL = f"SELECT count(*) AS trips FROM ({_SIX_MONTHS}) WHERE fare_amount = 0"
VENDORS_IN_DROPOFF_RANGE_SQL = f"""
SELECT DISTINCT VendorID FROM ({_SIX_MONTHS})
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""
