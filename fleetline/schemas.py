"""Schemas of the raw inputs and the modelled tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = "decimal(38,9)"

# Type names used in the schemas below.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "binary": BinaryType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(38,9)": DecimalType(38, 9),
}


def schema(fields: list[tuple[str, str]]) -> StructType:
    """A nullable schema from (name, type name) pairs."""
    return StructType([StructField(name, _TYPES[type_name], True) for name, type_name in fields])

# Raw yellow monthly file, columns in file order (plus the source file name).
YELLOW_RAW = schema([
    ("filename", "string"),
    ("VendorID", "string"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "decimal(38,9)"),
    ("RatecodeID", "string"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("payment_type", "bigint"),
    ("fare_amount", "decimal(38,9)"),
    ("extra", "decimal(38,9)"),
    ("mta_tax", "decimal(38,9)"),
    ("tip_amount", "decimal(38,9)"),
    ("tolls_amount", "decimal(38,9)"),
    ("improvement_surcharge", "decimal(38,9)"),
    ("total_amount", "decimal(38,9)"),
    ("congestion_surcharge", "decimal(38,9)"),
])

# Raw green monthly file, columns in the green file order.
GREEN_RAW = schema([
    ("filename", "string"),
    ("VendorID", "string"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("passenger_count", "bigint"),
    ("trip_distance", "decimal(38,9)"),
    ("fare_amount", "decimal(38,9)"),
    ("extra", "decimal(38,9)"),
    ("mta_tax", "decimal(38,9)"),
    ("tip_amount", "decimal(38,9)"),
    ("tolls_amount", "decimal(38,9)"),
    ("ehail_fee", "decimal(38,9)"),
    ("improvement_surcharge", "decimal(38,9)"),
    ("total_amount", "decimal(38,9)"),
    ("payment_type", "bigint"),
    ("trip_type", "string"),
    ("congestion_surcharge", "decimal(38,9)"),
])

FHV_RAW = schema([
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pulocationid", "bigint"),
    ("dolocationid", "bigint"),
    ("sr_flag", "int"),
    ("affiliated_base_number", "string"),
])

ZONES = schema([
    ("LocationID", "int"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
])

PAYMENT_TYPES = schema([
    ("payment_type_id", "int"),
    ("payment_type_name", "string"),
])

# The seven-column raw trip layer of an interval run.
INGESTED_TRIPS = schema([
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("fare_amount", "double"),
    ("payment_type", "int"),
    ("taxi_type", "string"),
])

STAGED_TRIPS = schema([
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("fare_amount", "double"),
    ("taxi_type", "string"),
    ("payment_type_name", "string"),
])

DAILY_REPORT = schema([
    ("trip_date", "date"),
    ("taxi_type", "string"),
    ("payment_type", "string"),
    ("trip_count", "bigint"),
    ("total_fare", "double"),
    ("avg_fare", "double"),
])

# Fields of one trip message on the topic.
TRIP_MESSAGE = schema([
    ("lpep_pickup_datetime", "string"),
    ("lpep_dropoff_datetime", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
])

# A landed topic segment: one row per delivered message.
TOPIC_RECORD = schema([
    ("topic_partition", "int"),
    ("msg_offset", "bigint"),
    ("broker_time", "timestamp_ntz"),
    ("payload", "string"),
])

# What the master tables' columns are for in this library.
MASTER_COMMENTS = {
    "unique_row_id": "Row key; a merge inserts only keys that the table lacks",
    "filename": "Source of the row; of several files with one key the earliest counts",
    "VendorID": "In the row key; staging leaves out rows without it",
    "tpep_pickup_datetime": "In the row key; its day is the partition of the yellow table",
    "tpep_dropoff_datetime": "In the row key; ends the duration of a yellow trip",
    "lpep_pickup_datetime": "In the row key; its day is the partition of the green table",
    "lpep_dropoff_datetime": "In the row key; ends the duration of a green trip",
    "passenger_count": "Passed on to staging as an integer",
    "trip_distance": "Miles; compared in the questions about short and long trips",
    "RatecodeID": "Text as delivered; staging turns what is no number into NULL",
    "store_and_fwd_flag": "Passed on unchanged",
    "PULocationID": "In the row key; joins the zone lookup as the start of a trip",
    "DOLocationID": "In the row key; joins the zone lookup as the end of a trip",
    "payment_type": "Joins the payment names; codes without a name are allowed",
    "fare_amount": "Summed and averaged in the daily report; refunds are negative",
    "extra": "Part of total_amount, not reported alone",
    "mta_tax": "Part of total_amount, not reported alone",
    "tip_amount": "Ranked in the question about the best tip",
    "tolls_amount": "Part of total_amount, not reported alone",
    "ehail_fee": "Green files only and nearly always NULL",
    "improvement_surcharge": "Part of total_amount, not reported alone",
    "total_amount": "Revenue in the monthly mart",
    "trip_type": "Green files only; text as delivered",
    "congestion_surcharge": "NULL where a file's line breaks off early",
}


def with_field(base: StructType, name: str, data_type: str) -> StructType:
    """A copy of ``schema`` with one more field (``StructType.add`` would
    change the shared schema in place)."""
    return StructType([*base.fields, StructField(name, _TYPES[data_type], True)])
