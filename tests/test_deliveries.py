"""Loading delivered CSV files.  The files are made up for the tests, broken lines included."""

import gzip
from datetime import datetime
from decimal import Decimal

from fleetline.plans.deliveries import COLUMNS, HEADER, delivered_lines, load_lines


def line(**changed):
    values = {field.name: "" for field in COLUMNS}
    values |= {"VendorID": "2", "lpep_pickup_datetime": "2024-03-01 10:00:00", "fare_amount": "12.50", "payment_type": "1"}
    return ",".join((values | changed).values())


def test_plain_and_gzipped_files_load_by_the_same_rules(spark, ws, tmp_path):
    good = [line(), line(), line(store_and_fwd_flag='"a, ""b"""'), line(trip_type='""', VendorID=" 2 "), line() + ",x,y"]
    bad = [line(lpep_pickup_datetime="2024-02-30 10:00:00"), line(payment_type="1.0"), line(fare_amount="12x"),
           "2,2024-03-01 10:00:00"]
    (tmp_path / "a.csv").write_bytes("\r\n".join([HEADER, "", *good, *bad]).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(("\n".join([HEADER, *good]) + "\n").encode()))
    (tmp_path / "c.csv").write_text(HEADER)
    for _ in range(2):
        rows = load_lines(ws, delivered_lines(spark, str(tmp_path))).collect()
        assert sorted(r.filename for r in rows) == ["a.csv"] * 5 + ["b.csv"] * 5
    for name in ("a.csv", "b.csv"):
        mine = [r for r in rows if r.filename == name]
        assert sorted(r.store_and_fwd_flag or "" for r in mine) == ["", "", "", "", 'a, "b"']
        assert sorted(r.VendorID for r in mine) == [" 2 ", "2", "2", "2", "2"]
        assert {(r.lpep_pickup_datetime, r.fare_amount, r.payment_type, r.trip_type) for r in mine} == {
            (datetime(2024, 3, 1, 10), Decimal("12.5"), 1, None)}
    assert {tuple(r) for r in spark.table(ws.table("load_report")).collect()} == {("a.csv", 5, 4), ("b.csv", 5, 0)}
    aside = spark.table(ws.table("lines_set_aside")).collect()
    assert sorted(r.line for r in aside) == sorted(bad)
