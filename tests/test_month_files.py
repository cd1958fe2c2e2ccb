"""Tables built from monthly files, and warehouse tables that are built once."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetline.plans.month_files import load_months, refresh_months, refreshed_rows
from fleetline.plans.warehouse import Warehouse
from fleetline.schemas import YELLOW_RAW
from tests.test_operators import yellow_row


def month(spark, number, *fares):
    name = f"yellow_tripdata_2024-{number:02d}.csv"
    return spark.createDataFrame([yellow_row(filename=name, VendorID="1", tpep_pickup_datetime=datetime(2024, number, 3, 8),
                                             payment_type=fare) for fare in fares], YELLOW_RAW)


def path(folder, number):
    return f"{folder}/yellow_tripdata_2024-{number:02d}.parquet"


def test_months_with_other_names_types_and_columns(spark, ws):
    folder = ws.path("drift")
    month(spark, 1, 1, 2).drop("filename").write.parquet(path(folder, 1))
    april = month(spark, 4, 3).drop("filename", "extra").withColumn("payment_type", F.lit(3.0)).withColumn("new", F.lit("x"))
    april.toDF(*[c.upper() for c in april.columns]).write.parquet(path(folder, 4))
    for _ in range(2):
        rows, report = load_months(ws, folder, "yellow", date(2023, 12, 5), date(2024, 4, 2))
        assert report.rows == {"yellow_tripdata_2024-01.csv": 2, "yellow_tripdata_2024-04.csv": 1}
        assert report.missing == ["yellow_tripdata_2023-12.parquet", "yellow_tripdata_2024-02.parquet", "yellow_tripdata_2024-03.parquet"]
        want = month(spark, 1, 1, 2).union(month(spark, 4, 3).withColumn("extra", F.lit(None).cast("decimal(38,9)")))
        assert rows.schema == YELLOW_RAW and sorted(map(repr, rows.collect())) == sorted(map(repr, want.collect()))


def test_refresh_touches_changed_months_only(spark, ws):
    folder = ws.path("refresh")
    for number in (1, 2):
        month(spark, number, number).drop("filename").write.parquet(path(folder, number))
    names = [f"yellow_tripdata_2024-{n:02d}.parquet" for n in (1, 2, 3)]
    assert refresh_months(ws, folder, "yellow") == {names[0]: "added", names[1]: "added"}
    month(spark, 2, 7, 8).drop("filename").write.mode("overwrite").parquet(path(folder, 2))

    def rows():
        return sorted((r.payment_type, r.load_no) for r in refreshed_rows(ws, "yellow").collect())

    # A made-up file that isn't Parquet stops the run before the table changes.
    spark.createDataFrame([("no trips",)], "value string").write.text(path(folder, 3))
    with pytest.raises(Exception):
        refresh_months(ws, folder, "yellow")
    assert rows() == [(1, 1), (2, 1)]
    month(spark, 3, 9).drop("filename").write.mode("overwrite").parquet(path(folder, 3))
    assert refresh_months(ws, folder, "yellow") == {names[0]: "kept", names[1]: "replaced", names[2]: "added"}
    assert rows() == [(1, 1), (7, 2), (8, 2), (9, 2)]
    files = sorted(refreshed_rows(ws, "yellow").inputFiles())
    assert set(refresh_months(ws, folder, "yellow").values()) == {"kept"}
    assert sorted(refreshed_rows(ws, "yellow").inputFiles()) == files


def test_warehouse_tables_are_built_once(spark, ws):
    source = ws.path("trips")
    month(spark, 1, 1, 2).write.parquet(source)
    warehouse = Warehouse(ws, source)
    files = [sorted(t.inputFiles()) for t in (warehouse.native(), warehouse.partitioned())]
    assert [sorted(t.inputFiles()) for t in (warehouse.native(), warehouse.partitioned())] == files
    month(spark, 2, 3).write.mode("append").parquet(source)
    assert warehouse.native().count() == warehouse.partitioned().count() == 3
    again = [sorted(t.inputFiles()) for t in (warehouse.native(), warehouse.partitioned())]
    assert all(not set(old) & set(new) for old, new in zip(files, again))
    assert [sorted(t.inputFiles()) for t in (warehouse.native(), warehouse.partitioned())] == again
