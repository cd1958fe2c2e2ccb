"""Comparing Spark rows with DuckDB rows, with a float tolerance."""

import math
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ["taxi_zones", "payment_types", "yellow_trips", "green_trips", "fhv_trips", "ride_messages", "ride_pages"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple("NaN" if isinstance(x, float) and math.isnan(x) else
                      round(x, 2) if isinstance(x, float) else x for x in row))


def normalized(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows_equal(got, want):
    got, want = normalized(got), normalized(want)
    assert len(got) == len(want), f"{len(got)} vs {len(want)} rows"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(df, con, sql):
    cur = con.execute(sql)
    want = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert_rows_equal(df.collect(), want)
