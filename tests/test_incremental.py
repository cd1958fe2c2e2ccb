"""Incremental loads: insert-only merges and interval replacement."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetline.plans import backfill, interval
from fleetline.plans.interval import INTERVAL_END, INTERVAL_START, IntervalRun
from fleetline.plans.workspace import Workspace
from fleetline.quality import checks
from fleetline.schemas import YELLOW_RAW, schema
from fleetline.sinks.incremental import replace_date_interval, replace_time_interval, same_days
from fleetline.sinks.tables import ensure_table, observed
from fleetline.sources.tables import TripSources
from tests.test_operators import yellow_row


def _random_month_rows(rng, n):
    rows = []
    for _ in range(n):
        month = rng.choice([1, 2, 3])
        day = rng.choice([1, 2])
        vendor = rng.choice(["1", "2", None])
        pu, do = rng.choice([("1", "23"), ("12", "3"), ("161", "1")])
        rows.append(yellow_row(filename=f"yellow_tripdata_2024-0{month}.csv", VendorID=vendor,
                               tpep_pickup_datetime=datetime(2024, 1, day, 8), PULocationID=pu, DOLocationID=do,
                               payment_type=rng.randint(0, 3)))
    return rows


def _master(ws):
    return sorted(map(tuple, backfill.master_rows(ws, "yellow").collect()), key=repr)


def test_backfill_equals_sequential_merges_and_reruns_insert_nothing(spark):
    rng = random.Random(7)
    for _ in range(2):
        raw = spark.createDataFrame(_random_month_rows(rng, 30), YELLOW_RAW)
        one_shot = Workspace.create(spark, "one_shot")
        backfill.merge_files(one_shot, raw, "yellow")
        sequential = Workspace.create(spark, "sequential")
        for month in ["01", "02", "03"]:
            backfill.merge_month(sequential, raw.where(F.col("filename") == f"yellow_tripdata_2024-{month}.csv"),
                                 "yellow")
        assert _master(one_shot) == _master(sequential)
        before = _master(one_shot)
        assert observed(backfill.merge_files(one_shot, raw, "yellow")) == 0
        assert _master(one_shot) == before
        # Every key lands from its earliest file only, with all that file's rows.
        # The key is the separator-less text, so (1, 23) and (12, 3) share it.
        def text(r):
            fmt = "%Y-%m-%d %H:%M:%S"
            return "".join([r.VendorID or "", r.tpep_pickup_datetime.strftime(fmt),
                            r.tpep_dropoff_datetime.strftime(fmt), r.PULocationID or "", r.DOLocationID or ""])

        first_file = {}
        for r in raw.collect():
            first_file[text(r)] = min(first_file.get(text(r), r.filename), r.filename)
        expected = [r for r in raw.collect() if first_file[text(r)] == r.filename]
        assert len(before) == len(expected)


def test_month_merge_prunes_the_target_to_batch_days(spark, capsys):
    ws = Workspace.create(spark, "prune")
    raw = spark.createDataFrame(_random_month_rows(random.Random(3), 10), YELLOW_RAW)
    backfill.merge_files(ws, raw, "yellow")
    target = spark.table(ws.table("yellow_tripdata"))
    days = same_days(target, "pickup_day", raw.where("day(tpep_pickup_datetime) = 1"), "tpep_pickup_datetime")
    days.explain("formatted")
    assert "PartitionFilters: [isnotnull(pickup_day" in capsys.readouterr().out
    assert {r.pickup_day for r in days.collect()} == {date(2024, 1, 1)}


STAGED = schema([("ts", "timestamp_ntz"), ("v", "int"), ("day", "date")])


def _table(ws, rows):
    table = ws.table("staged")
    ensure_table(ws.spark, table, STAGED, ["day"])
    df = ws.spark.createDataFrame([(t, v, t.date()) for t, v in rows], STAGED)
    df.write.insertInto(table)
    return table


def test_replace_time_interval_keeps_outside_rows_and_is_idempotent(spark):
    ws = Workspace.create(spark, "interval")
    old = [(datetime(2024, 3, 1, 6), 1), (datetime(2024, 3, 1, 18), 2), (datetime(2024, 3, 2, 9), 3),
           (datetime(2024, 3, 3, 9), 4), (datetime(2024, 3, 4, 9), 5)]
    table = _table(ws, old)
    new = spark.createDataFrame([(datetime(2024, 3, 1, 13), 10), (datetime(2024, 3, 5, 1), 99)], "ts timestamp_ntz, v int")
    start, end = datetime(2024, 3, 1, 12), datetime(2024, 3, 4)
    for _ in range(2):
        replace_time_interval(ws, new, table, "ts", start, end, "day")
        got = sorted((r.ts, r.v) for r in spark.table(table).collect())
        assert got == [(datetime(2024, 3, 1, 6), 1), (datetime(2024, 3, 1, 13), 10), (datetime(2024, 3, 4, 9), 5)]
    days = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    assert days == ["day=2024-03-01", "day=2024-03-04"]


def test_replace_date_interval_replaces_whole_dates(spark):
    ws = Workspace.create(spark, "dates")
    table = _table(ws, [(datetime(2024, 3, 1, 6), 1), (datetime(2024, 3, 2, 6), 2), (datetime(2024, 3, 3, 6), 3)])
    new = spark.createDataFrame([(datetime(2024, 3, 1, 7), 7, date(2024, 3, 1))], STAGED)
    replace_date_interval(ws, new, table, "day", date(2024, 3, 1), date(2024, 3, 3))
    got = sorted((r.ts, r.v) for r in spark.table(table).collect())
    assert got == [(datetime(2024, 3, 1, 7), 7), (datetime(2024, 3, 3, 6), 3)]


def test_interval_rerun_leaves_staging_and_report_unchanged(spark, data_dir):
    run = IntervalRun(Workspace.create(spark, "rerun"), TripSources.at(spark, os.path.join(data_dir, "sf0.001")))
    run.run(INTERVAL_START, INTERVAL_END)
    staged = sorted(map(tuple, run.staged().collect()), key=repr)
    report = sorted(map(tuple, run.report_rows().collect()), key=repr)
    raw_rows = spark.table(run.raw_table).count()
    first_load = dict(run.loaded)
    run.run(INTERVAL_START, INTERVAL_END)
    assert sorted(map(tuple, run.staged().collect()), key=repr) == staged
    assert sorted(map(tuple, run.report_rows().collect()), key=repr) == report
    assert spark.table(run.raw_table).count() == 2 * raw_rows == 2 * sum(first_load.values())
    assert all(r[4] for r in run.check_rows) and len(run.check_rows) == 10


@pytest.mark.parametrize("layer", ["STAGED_CHECKS", "STAGED_SQL_CHECKS", "REPORT_CHECKS"])
def test_a_failed_check_leaves_both_tables_as_they_were(spark, data_dir, monkeypatch, layer):
    run = interval.IntervalRun(Workspace.create(spark, "failing"), TripSources.at(spark, os.path.join(data_dir, "sf0.001")))
    run.run(datetime(2024, 3, 1), datetime(2024, 3, 3))

    def tables():
        return [sorted(map(tuple, df.collect()), key=repr) for df in (run.staged(), run.report_rows())]

    before = tables()
    bad = {"none": ("SELECT count(*) FROM {table}", 0)} if layer == "STAGED_SQL_CHECKS" else [
        checks.accepted_values("taxi_type", ["none"])]
    monkeypatch.setattr(interval, layer, bad)
    with pytest.raises(checks.CheckFailed):
        run.run(datetime(2024, 3, 1, 12), datetime(2024, 4, 1))
    assert tables() == before and all(before)


def test_losses_of_a_key_with_many_copies(spark):
    """Pairing the copies of this key would take 90,000 million comparisons."""
    first = spark.range(300_000).selectExpr("X'01' AS unique_row_id", "'a' AS filename", "CAST(NULL AS INT) AS v")
    again = first.selectExpr("unique_row_id", "'b' AS filename", "v")
    changed = spark.createDataFrame([(b"\x01", "b", 7), (b"\x01", "b", 7), (b"\x02", "b", None)], first.schema)
    losses = backfill.merge_losses(Workspace.create(spark, "losses"), first.union(again).union(changed),
                                   first.union(changed.where("unique_row_id = X'02'")))
    assert sorted(map(tuple, losses.collect())) == [("a", 300_000, 300_000, 0, 0), ("b", 300_003, 1, 300_002, 2)]


def test_adjacent_intervals_equal_one_full_run(spark, data_dir):
    src = TripSources.at(spark, os.path.join(data_dir, "sf0.01"))
    whole = IntervalRun(Workspace.create(spark, "whole"), src)
    whole.run(datetime(2024, 3, 1), datetime(2024, 4, 1))
    split = IntervalRun(Workspace.create(spark, "split"), src)
    split.run(datetime(2024, 3, 1), datetime(2024, 3, 16, 12))
    split.run(datetime(2024, 3, 16, 12), datetime(2024, 4, 1))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(split.staged()) == rows(whole.staged())
    assert rows(split.report_rows()) == rows(whole.report_rows())
