"""Physical plans: filters reach the scan, scans read only named columns,
day-partitioned tables prune days, lookups are broadcast, and no Python
code runs per row."""

import re

import pytest

from fleetline.plans import interval, models, monthly, profiling, warehouse
from fleetline.plans.warehouse import RANGE_END, RANGE_START
from fleetline.operators.filters import filter_closed


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_day_question_pushes_filters_and_prunes_columns(spark, sf001, capsys):
    text = plan(monthly.trips_on_day(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(filename), IsNotNull(tpep_pickup_datetime), EqualTo(filename," in text
    assert "ReadSchema: struct<filename:string,tpep_pickup_datetime:timestamp_ntz>" in text


def test_projection_reads_two_columns(spark, sf001, capsys):
    text = plan(warehouse.pickup_dropoff_projection(spark, sf001), capsys)
    assert "ReadSchema: struct<PULocationID:string,DOLocationID:string>" in text
    text = plan(warehouse.pickup_dropoff_projection(spark, sf001, ("PULocationID",)), capsys)
    assert "ReadSchema: struct<PULocationID:string>" in text


def test_partitioned_range_reads_only_its_days(spark, sf001, capsys):
    wh = warehouse.open_warehouse(spark, sf001)
    pruned = filter_closed(wh.partitioned(), "tpep_dropoff_datetime", RANGE_START, RANGE_END,
                           day_column="dropoff_date").select("VendorID").distinct()
    text = plan(pruned, capsys)
    assert "PartitionFilters: [isnotnull(dropoff_date" in text
    assert re.search(r"dropoff_date#\d+ >= 2024-03-01", text) and re.search(r"dropoff_date#\d+ <= 2024-03-15", text)


def test_zone_lookup_is_broadcast(spark, sf001, capsys):
    text = plan(models.monthly_zone_revenue(spark, sf001), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("query", [interval.staged_preview, interval.payment_ranking, models.zone_pair_trips,
                                   profiling.duplicate_trips, profiling.row_key_collisions])
def test_no_python_evaluation(spark, sf001, capsys, query):
    text = plan(query(spark, sf001), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_dedupe_combines_before_the_shuffle(spark, sf001, capsys):
    text = plan(interval.staged_frame(spark, sf001), capsys)
    assert "partial_min" in text and "Window" not in text


def test_backfill_combines_copies_before_joining(spark, sf001, capsys, ws):
    from fleetline.plans import backfill
    from fleetline.sinks.incremental import rows_without_key
    from fleetline.sources.tables import TripSources

    existing = spark.table(backfill.ensure_master(ws, "yellow")).select("unique_row_id")
    keyed = backfill.keyed_rows(TripSources.at(spark, sf001).yellow(), "yellow")
    text = plan(rows_without_key(keyed, existing, "unique_row_id", "filename"), capsys)
    assert "Window" not in text and "LeftAnti" in text and "LeftSemi" in text
    # In the printed tree, what runs first stands further down.
    tree = text.split("\n\n")[0]
    assert tree.index("LeftAnti") < tree.rindex("HashAggregate")


def test_late_rule_scans_ranges_without_a_global_sort(spark, sf001, capsys):
    from fleetline.plans.messages import decoded_frame
    from fleetline.streaming.late import late_messages

    late_messages(decoded_frame(spark, sf001), ranges=3).explain()
    lines = [line.strip(" :") for line in capsys.readouterr().out.splitlines()]
    # The message rows are windowed per range; only the one-row-per-range
    # carry table goes through a single partition.
    assert any(line.startswith("+- Window [max(event_time") and "windowspecdefinition(__range" in line
               for line in lines)
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single and all(lines[i + 1].startswith("+- HashAggregate(keys=[__range") for i in single)
