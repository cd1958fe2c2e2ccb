"""Operators on small rows built here, including odd ones (NULL keys,
unknown codes, text that is not a number)."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetline.functions.keys import row_key, row_key_hex
from fleetline.functions.time import duration_hours, file_month, hour_start, month_start
from fleetline.operators.dedupe import Order, first_per_key
from fleetline.operators.lookups import join_payment, join_zone
from fleetline.operators.ranking import bottom_k, top_k
from fleetline.operators.reports import daily_report, share_pct
from fleetline.operators.staging import conform, normalize_columns, stage_green, stage_yellow, union_services
from fleetline.plans.interval import ingest_trips
from fleetline.quality import checks as qc
from fleetline.schemas import GREEN_RAW, INGESTED_TRIPS, YELLOW_RAW

T0 = datetime(2024, 3, 1, 8, 0, 0)
M = Decimal("10.500000000")


def yellow_row(**kw):
    base = dict(filename="yellow_tripdata_2024-03.csv", VendorID="1", tpep_pickup_datetime=T0,
                tpep_dropoff_datetime=datetime(2024, 3, 1, 8, 20), passenger_count=1, trip_distance=M,
                RatecodeID="1", store_and_fwd_flag="N", PULocationID="161", DOLocationID="236", payment_type=1,
                fare_amount=M, extra=M, mta_tax=M, tip_amount=M, tolls_amount=M, improvement_surcharge=M,
                total_amount=M, congestion_surcharge=M)
    base.update(kw)
    return tuple(base[f.name] for f in YELLOW_RAW.fields)


def green_row(**kw):
    base = dict(filename="green_tripdata_2024-03.csv", VendorID="2", lpep_pickup_datetime=T0,
                lpep_dropoff_datetime=datetime(2024, 3, 1, 8, 20), store_and_fwd_flag="N", RatecodeID="1",
                PULocationID="74", DOLocationID="75", passenger_count=1, trip_distance=M, fare_amount=M, extra=M,
                mta_tax=M, tip_amount=M, tolls_amount=M, ehail_fee=None, improvement_surcharge=M, total_amount=M,
                payment_type=1, trip_type="1", congestion_surcharge=M)
    base.update(kw)
    return tuple(base[f.name] for f in GREEN_RAW.fields)


def test_green_codes_cast_leniently(spark):
    raw = spark.createDataFrame([green_row(RatecodeID="N/A", trip_type=""), green_row(RatecodeID=None),
                                 green_row(VendorID=None)], GREEN_RAW)
    rows = stage_green(raw).select("rate_code_id", "trip_type").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(None, None), (None, 1)], key=repr)


def test_yellow_codes_cast_strictly(spark):
    raw = spark.createDataFrame([yellow_row(RatecodeID="N/A")], YELLOW_RAW)
    with pytest.raises(Exception):
        stage_yellow(raw).collect()


def test_union_gives_yellow_defaults(spark):
    green = stage_green(spark.createDataFrame([green_row()], GREEN_RAW))
    yellow = stage_yellow(spark.createDataFrame([yellow_row(), yellow_row()], YELLOW_RAW))
    out = union_services(green, yellow)
    assert len(out.columns) == 20 and out.columns[-1] == "service_type"
    rows = out.where("service_type = 'Yellow'").select("trip_type", "ehail_fee").collect()
    assert [tuple(r) for r in rows] == [(1, Decimal("0E-9"))] * 2


def test_row_key_matches_md5_and_collides_without_separator(spark):
    df = spark.createDataFrame(
        [("1", T0, T0, "1", "23"), ("1", T0, T0, "12", "3"), (None, T0, None, None, "3")],
        "v string, p timestamp_ntz, d timestamp_ntz, pu string, do string")
    keys = [r[0] for r in df.select(row_key_hex("v", "p", "d", "pu", "do")).collect()]
    text = "12024-03-01 08:00:002024-03-01 08:00:00123"
    assert keys[0] == keys[1] == hashlib.md5(text.encode()).hexdigest()
    assert keys[2] == hashlib.md5("2024-03-01 08:00:003".encode()).hexdigest()
    separated = [r[0] for r in df.select(row_key_hex("v", "p", "d", "pu", "do", "|")).collect()]
    assert separated[0] != separated[1]
    raw = df.select(row_key("v", "p", "d", "pu", "do")).first()[0]
    assert len(raw) == 16 and bytes(raw).hex() == keys[0]


def test_first_per_key_matches_brute_force(spark):
    rows = [
        (T0, None, 1.0, "yellow", "cash"), (T0, None, 1.0, "green", None), (T0, None, 1.0, "green", "card"),
        (T0, 5, None, "yellow", None), (T0, 5, None, "yellow", "dispute"), (None, None, None, "yellow", "cash"),
        (None, None, None, "yellow", "cash"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, loc int, fare double, taxi_type string, name string")
    got = first_per_key(df, ["ts", "loc", "fare"], [Order("taxi_type"), Order("name")])
    expected = {}
    for r in rows:
        key = r[:3]
        rank = (r[3], r[4] is None, r[4] or "")
        if key not in expected or rank < expected[key][0]:
            expected[key] = (rank, r)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((v[1] for v in expected.values()), key=repr)


def test_payment_lookup_keeps_unknown_and_null_codes(spark):
    trips = spark.createDataFrame([(1,), (9,), (None,)], "payment_type int")
    lookup = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type_name string")
    got = sorted(map(tuple, join_payment(trips, lookup).collect()), key=repr)
    assert got == sorted([(1, "card"), (9, None), (None, None)], key=repr)


def test_zone_join_inner_drops_unmatched_and_merges_names(spark):
    zones = spark.createDataFrame([(1, "A", "Same", "x"), (2, "B", "Same", "x"), (3, "C", None, None)],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame([(1,), (2,), (3,), (99,), (None,)], "loc int")
    named = join_zone(trips, zones, F.col("loc"), "zone")
    counts = {r[0]: r[1] for r in named.groupBy("zone").count().collect()}
    assert counts == {"Same": 2, None: 1}


def test_top_and_bottom_break_ties_and_put_null_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 1)], "name string, n int")
    assert top_k(df, "n", 1, [F.asc_nulls_last("name")]).first()["name"] == "a"
    assert bottom_k(df, "n", 1, [F.asc_nulls_last("name")]).first()["name"] == "d"
    assert [r["name"] for r in top_k(df, "n", 5, [F.asc_nulls_last("name")]).collect()] == ["a", "b", None, "d", "c"]


def test_share_pct_keeps_nulls_in_denominator_and_is_null_when_empty(spark):
    df = spark.createDataFrame([("Credit",), ("CREDIT",), ("credit ",), (None,), ("Credit",), ("Cash",)], "p string")
    assert share_pct(df, F.col("p") == "Credit", "pct").first()[0] == 33.33
    assert share_pct(df.limit(0), F.col("p") == "Credit", "pct").first()[0] is None
    halves = spark.createDataFrame([("Credit",)] * 1 + [("Cash",)] * 7, "p string")
    assert share_pct(halves, F.col("p") == "Credit", "pct").first()[0] == 12.5


def test_time_helpers(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 23, 59, 59), datetime(2024, 3, 31, 22, 0, 0),
                                 "yellow_tripdata_2024-03.csv")], "a timestamp_ntz, b timestamp_ntz, f string")
    row = df.select(duration_hours("a", "b").alias("h"), month_start("a").alias("m"), file_month("f").alias("fm"),
                    hour_start("a").alias("hs")).first()
    assert row["h"] == pytest.approx(-7199 / 3600)
    assert row["m"] == date(2024, 3, 1) and row["fm"] == date(2024, 3, 1)
    assert row["hs"] == datetime(2024, 3, 31, 23, 0)


def test_normalize_and_conform_repair_drift(spark):
    df = spark.createDataFrame([(T0, T0, 5, 7, "x")],
                               "TPEP_PICKUP_DATETIME timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                               "PULocationID int, DOLocationID int, extra_col string")
    out = conform(normalize_columns(df).withColumn("taxi_type", F.lit("yellow")), INGESTED_TRIPS)
    assert out.columns == [f.name for f in INGESTED_TRIPS.fields]
    row = out.first()
    assert row["pickup_location_id"] == 5 and row["fare_amount"] is None and row["payment_type"] is None


def test_ingest_keeps_closed_interval_and_month_files_only(spark):
    rows = [
        yellow_row(filename="yellow_tripdata_2024-03.csv", tpep_pickup_datetime=datetime(2024, 3, 1)),
        yellow_row(filename="yellow_tripdata_2024-04.csv", tpep_pickup_datetime=datetime(2024, 4, 1)),
        yellow_row(filename="yellow_tripdata_2024-04.csv", tpep_pickup_datetime=datetime(2024, 4, 1, 0, 0, 1)),
        yellow_row(filename="yellow_tripdata_2024-04.csv", tpep_pickup_datetime=datetime(2024, 3, 31, 23)),
        yellow_row(filename="yellow_tripdata_2024-05.csv", tpep_pickup_datetime=datetime(2024, 3, 31, 23)),
        yellow_row(filename="yellow_tripdata_2024-03.csv", tpep_pickup_datetime=datetime(2024, 2, 29, 23)),
    ]
    raw = spark.createDataFrame(rows, YELLOW_RAW)
    got = ingest_trips({"yellow": raw}, datetime(2024, 3, 1), datetime(2024, 4, 1))
    assert sorted(r[0] for r in got.collect()) == [datetime(2024, 3, 1), datetime(2024, 3, 31, 23),
                                                     datetime(2024, 4, 1)]


def test_daily_report_counts_refunds_and_null_payment(spark):
    staged = spark.createDataFrame(
        [(T0, "yellow", None, 10.0), (T0, "yellow", None, -10.0), (T0, "yellow", None, None),
         (T0, "green", "cash", 5.0)], "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, "
                                      "fare_amount double")
    rows = {(r["taxi_type"], r["payment_type"]): r for r in daily_report(staged).collect()}
    assert rows[("yellow", None)]["trip_count"] == 3
    assert rows[("yellow", None)]["total_fare"] == 0.0 and rows[("yellow", None)]["avg_fare"] == 0.0
    assert rows[("green", "cash")]["avg_fare"] == 5.0


def test_checks_pass_and_fail(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert all(r[4] for r in qc.run_checks(spark, "t", good, [qc.not_null("v"), qc.unique("k"), qc.not_empty(),
                                                              qc.non_negative("k"), qc.positive("k")]))
    bad = spark.createDataFrame([(None, None), (None, "b"), (-1, "c")], "k int, v string")
    rows = {r[1]: r for r in qc.run_checks(spark, "t", bad, [qc.not_null("v"), qc.unique("k"), qc.non_negative("k"),
                                                             qc.accepted_values("k", [1, 2])],
                                           raise_on_failure=False)}
    assert rows["not_null"][3] == 1 and rows["unique"][3] == 1 and rows["non_negative"][3] == 1
    assert rows["accepted_values"][3] == 1
    with pytest.raises(qc.CheckFailed):
        qc.run_checks(spark, "t", bad.limit(0), [qc.not_empty()])
