"""File sources and table writers on files written here."""

import glob
import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetline.plans import monthly
from fleetline.schemas import PAYMENT_TYPES, schema
from fleetline.operators.staging import normalize_columns
from fleetline.sinks.tables import ensure_table, write_repartitioned
from fleetline.sources.files import external_csv, load_seed, month_file_names, scan_csv, scan_months
from fleetline.sources.tables import TripSources, monthly_file


def test_month_file_names_cross_the_year():
    assert month_file_names("green", date(2023, 12, 5), date(2024, 2, 1)) == [
        "green_tripdata_2023-12.parquet", "green_tripdata_2024-01.parquet", "green_tripdata_2024-02.parquet"]


def test_scan_months_skips_missing_files_and_tags_file_names(spark):
    folder = tempfile.mkdtemp(prefix="months-")
    march = spark.createDataFrame([(datetime(2024, 3, 2), 1)], "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    # A later file whose column names drifted to upper case.
    april = spark.createDataFrame([(datetime(2024, 4, 2), 2, 9.5)],
                                  "TPEP_PICKUP_DATETIME timestamp_ntz, PULOCATIONID int, fare_amount double")
    march.coalesce(1).write.parquet(f"{folder}/yellow_tripdata_2024-03.parquet")
    april.coalesce(1).write.parquet(f"{folder}/yellow_tripdata_2024-04.parquet")
    frames, skipped = scan_months(spark, folder, "yellow", date(2024, 2, 1), date(2024, 4, 30))
    assert skipped == ["yellow_tripdata_2024-02.parquet"]
    rows = sorted(normalize_columns(frames).collect(), key=lambda r: r.filename)
    assert [r.filename for r in rows] == ["yellow_tripdata_2024-03.parquet", "yellow_tripdata_2024-04.parquet"]
    assert [r.pickup_location_id for r in rows] == [1, 2] and rows[0].fare_amount is None


def test_typed_csv_fails_on_bad_values_and_ignores_extra_fields(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "trips.csv")
    with open(path, "w") as f:
        f.write("VendorID,fare_amount\n1,10.5,extra\n2,\n")
    typed = external_csv(spark, "csv_trips", path, schema([("VendorID", "bigint"), ("fare_amount", "double")]))
    assert sorted(map(tuple, typed.collect()), key=repr) == [(1, 10.5), (2, None)]
    with open(path, "a") as f:
        f.write("x,1.0\n")
    with pytest.raises(Exception):
        external_csv(spark, "csv_trips", path, schema([("VendorID", "bigint"), ("fare_amount", "double")])).collect()
    inferred = scan_csv(spark, path, infer=False)
    assert dict(inferred.dtypes)["VendorID"] == "string"


def test_seed_loads_typed_rows(spark, ws):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "payment_lookup.csv")
    with open(path, "w") as f:
        f.write("payment_type_id,payment_type_name\n0,flex\n1,card\n")
    seed = load_seed(spark, path, PAYMENT_TYPES, ws.table("payment_lookup"))
    assert sorted(map(tuple, seed.collect())) == [(0, "flex"), (1, "card")]


def test_month_load_replaces_trips_and_writes_zones_once(spark, sf001, ws):
    src = TripSources.at(spark, sf001)
    month = monthly_file(src.green(), monthly.GREEN_MONTH_FILE)
    first = monthly.load_month(ws, month, src.zones())
    again = monthly.load_month(ws, month, src.zones().limit(3))
    assert first["zones_written"] and not again["zones_written"]
    assert first["rows"] == again["rows"] == spark.table(ws.table("green_taxi_trips")).count() == month.count()
    assert spark.table(ws.table("zones")).count() == 265


def test_repartitioned_month_has_four_even_files(spark, sf001, ws):
    rows = monthly_file(TripSources.at(spark, sf001).yellow(), monthly.YELLOW_MONTH_FILE)
    target = ws.path("four")
    for _ in range(2):
        write_repartitioned(rows, target, 4)
    local = target.replace("file:", "")
    counts = [spark.read.parquet(p).count() for p in sorted(glob.glob(f"{local}/part-*.parquet"))]
    assert len(counts) == 4 and sum(counts) == rows.count() and max(counts) - min(counts) <= 1


def test_documented_table_keeps_column_comments(spark, ws):
    table = ws.table("documented")
    ensure_table(spark, table, schema([("fare_amount", "double"), ("day", "date")]), ["day"],
                 {"fare_amount": "Time-and-distance fare"})
    described = {r.col_name: r.comment for r in spark.sql(f"DESCRIBE TABLE {table}").collect()}
    assert described["fare_amount"] == "Time-and-distance fare"


def test_partitioned_files_are_sorted_by_vendor(spark, ws):
    import pyarrow.parquet as pq

    from fleetline.sinks.tables import write_partitioned_sorted

    rows = [(date(2024, 3, 1 + i % 3), str(v)) for i, v in enumerate([2, 1, None, 2, 1, 1, 2, None, 1])]
    df = spark.createDataFrame(rows, "day date, VendorID string")
    write_partitioned_sorted(df, ws.table("by_day"), "day", ["VendorID"])
    local = ws.path("warehouse", "by_day").replace("file:", "")
    files = glob.glob(f"{local}/day=*/*.parquet")
    assert files
    for path in files:
        vendors = pq.read_table(path).column("VendorID").to_pylist()
        assert vendors == sorted(vendors, key=lambda v: (v is not None, v or ""))


def test_gzipped_csv_files_load_into_a_table(spark, ws):
    import gzip

    from fleetline.sources.files import load_csv_files

    folder = tempfile.mkdtemp(prefix="gz-")
    for month, rows in [("01", "1,B00001,2.5\n2,B00002,\n"), ("02", "3,b00001 ,1.0\n")]:
        with gzip.open(os.path.join(folder, f"fhv_tripdata_2019-{month}.csv.gz"), "wt") as f:
            f.write("id,dispatching_base_num,fare\n" + rows)
    table = load_csv_files(spark, f"{folder}/fhv_tripdata_2019-*.csv.gz", ws.table("fhv_raw"))
    assert dict(table.dtypes) == {"id": "int", "dispatching_base_num": "string", "fare": "double"}
    assert table.count() == 3
    again = load_csv_files(spark, f"{folder}/fhv_tripdata_2019-01.csv.gz", ws.table("fhv_raw"))
    assert again.count() == 2


def test_sql_check_compares_a_scalar(spark):
    from fleetline.quality.checks import sql_check

    spark.createDataFrame([(1,), (2,)], "k int").createOrReplaceTempView("sql_check_rows")
    ok = sql_check(spark, "t", "row_count_two", "SELECT count(*) FROM sql_check_rows", 2).first()
    bad = sql_check(spark, "t", "row_count_three", "SELECT count(*) FROM sql_check_rows", 3).first()
    assert ok.passed and ok.violations == 0 and not bad.passed and bad.violations == 1
