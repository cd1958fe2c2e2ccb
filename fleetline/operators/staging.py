"""Staging models: typed, renamed trip columns per service, and their union.

Yellow codes are cast strictly (bad text fails the job); green rate code,
trip type and payment type are cast leniently because the green files carry
text such as ``N/A``.  Rows without a vendor (or, for for-hire trips,
without a dispatching base) are dropped; nothing is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetline.schemas import MONEY

# Each staged column and the SQL that gives it from a raw row.  A CAST fails the
# job on text that doesn't convert, TRY_CAST turns such text into NULL.
YELLOW_COLUMNS = {
    "vendor_id": "CAST(VendorID AS BIGINT)",
    "rate_code_id": "CAST(RatecodeID AS BIGINT)",
    "pickup_location_id": "CAST(PULocationID AS BIGINT)",
    "dropoff_location_id": "CAST(DOLocationID AS BIGINT)",
    "pickup_datetime": "CAST(tpep_pickup_datetime AS TIMESTAMP_NTZ)",
    "dropoff_datetime": "CAST(tpep_dropoff_datetime AS TIMESTAMP_NTZ)",
    "store_and_fwd_flag": "CAST(store_and_fwd_flag AS STRING)",
    "passenger_count": "CAST(passenger_count AS BIGINT)",
    **{name: f"CAST({name} AS {MONEY})" for name in (
        "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount")},
    "payment_type": "CAST(payment_type AS BIGINT)",
}
GREEN_COLUMNS = {
    "vendor_id": "CAST(VendorID AS BIGINT)",
    "rate_code_id": "TRY_CAST(RatecodeID AS BIGINT)",
    "pickup_location_id": "CAST(PULocationID AS BIGINT)",
    "dropoff_location_id": "CAST(DOLocationID AS BIGINT)",
    "pickup_datetime": "CAST(lpep_pickup_datetime AS TIMESTAMP_NTZ)",
    "dropoff_datetime": "CAST(lpep_dropoff_datetime AS TIMESTAMP_NTZ)",
    "store_and_fwd_flag": "CAST(store_and_fwd_flag AS STRING)",
    "passenger_count": "CAST(passenger_count AS BIGINT)",
    "trip_distance": f"CAST(trip_distance AS {MONEY})",
    "trip_type": "TRY_CAST(trip_type AS BIGINT)",
    **{name: f"CAST({name} AS {MONEY})" for name in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
        "total_amount")},
    "payment_type": "TRY_CAST(payment_type AS BIGINT)",
}


def _select(columns: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def stage_yellow(raw: DataFrame) -> DataFrame:
    """17 typed columns of the yellow staging model."""
    return raw.where("VendorID IS NOT NULL").selectExpr(*_select(YELLOW_COLUMNS))


def stage_green(raw: DataFrame) -> DataFrame:
    """19 typed columns of the green staging model."""
    return raw.where("VendorID IS NOT NULL").selectExpr(*_select(GREEN_COLUMNS))


def staging_view_sql(columns: dict[str, str], source: str, pickups: tuple[str, str] | None = None) -> str:
    """The same models as SQL over a catalog table, for views that outlast a
    session.  ``pickups`` keeps only trips picked up from the first time up
    to, but not including, the second."""
    rows = f"SELECT {', '.join(_select(columns))} FROM {source} WHERE VendorID IS NOT NULL"
    if pickups is None:
        return rows
    start, end = pickups
    pickup = columns["pickup_datetime"]
    return f"{rows} AND {pickup} >= TIMESTAMP_NTZ'{start}' AND {pickup} < TIMESTAMP_NTZ'{end}'"


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Seven typed columns of the for-hire staging model; base codes are kept
    exactly as stored and repeated rows are all kept."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num").cast("string"),
        F.col("pulocationid").cast("bigint").alias("pickup_location_id"),
        F.col("dolocationid").cast("bigint").alias("dropoff_location_id"),
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("dropoff_datetime").cast("timestamp_ntz"),
        F.col("sr_flag").cast("string"),
        F.col("affiliated_base_number").cast("string"),
    )


def tag_service(df: DataFrame, column: str, service: str) -> DataFrame:
    """Add a constant service label."""
    return df.withColumn(column, F.lit(service))


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack staged green and yellow trips into one 20-column table.

    Yellow rows get trip type 1 and an e-hail fee of 0; rows are tagged
    ``Green`` or ``Yellow``.  Nothing is de-duplicated.
    """
    green_tagged = tag_service(green, "service_type", "Green")
    yellow_tagged = tag_service(
        yellow.withColumns({"trip_type": F.lit(1).cast("bigint"), "ehail_fee": F.lit(0).cast(MONEY)}),
        "service_type", "Yellow")
    return green_tagged.unionByName(yellow_tagged.select(*green_tagged.columns))


# Column renames that align the yellow and green monthly files on common names.
SERVICE_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and map service-specific names (``tpep_``,
    ``lpep_``, location ids) to the common ones."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    renames = {k: v for k, v in SERVICE_RENAMES.items() if k in lowered.columns}
    return lowered.withColumnsRenamed(renames)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Pad missing columns with typed NULL, cast present ones, drop extras
    and fix the column order.  Names match whatever their case."""
    present = {name.lower() for name in df.columns}
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
