"""Topic decoding, the late-row rule, replay-safe sinks and a small stream
run, on messages built here.  The payloads are made up for the tests,
including deliberately broken ones."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetline.schemas import TOPIC_RECORD, schema
from fleetline.streaming import jobs, sessions
from fleetline.streaming.decode import decode_messages, quarantine
from fleetline.streaming.late import LateSink, late_messages
from fleetline.streaming.runner import run_until_done
from fleetline.streaming.sessions import SessionTable
from fleetline.streaming.sinks import BatchSink
from fleetline.streaming.topic import read_topic_files

B0 = datetime(2024, 10, 1, 0, 0, 0)
START = datetime(2024, 10, 1, tzinfo=timezone.utc).timestamp()


def msg(pickup, pu=161, tip="1.5", distance="2.0", extra=""):
    return ('{"lpep_pickup_datetime": "%s", "lpep_dropoff_datetime": "2024-10-01 01:00:00", "PULocationID": %s, '
            '"DOLocationID": 1, "passenger_count": 1.0, "trip_distance": %s, "tip_amount": %s, '
            '"total_amount": 10.0%s}' % (pickup, pu, distance, tip, extra))


def records(spark, payloads):
    rows = [(0, i, B0 + timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_decode_keeps_partial_messages_and_quarantines_non_objects(spark):
    payloads = [
        msg("2024-10-01 00:10:00"),
        msg("2024-10-01 00:11:00", distance="NaN"),
        msg("2024-10-01 00:12:00", pu='"N/A"'),
        msg("2024-10-01T00:13:00"),
        msg("2024-10-01 00:14:00")[:40],
        "not json at all",
        "{}",
        "null",
        msg("2024-10-01 00:15:00").replace(', "tip_amount": 1.5', ""),
        '{"PULocationID": "N/A", "trip_distance": "far"}',
        "[1, 2]",
        msg("2024-10-01 00:16:00") + " x",
        "{} {}",
        '{"PULocationID": 5}, {}',
        msg("2024-10-01 00:17:00", extra=', "note": {"a": "}{"}') + " \n",
    ]
    rm = records(spark, payloads)
    bad = sorted(r.msg_offset for r in quarantine(rm).collect())
    assert bad == [4, 5, 7, 10, 11, 12, 13]
    decoded = {r.msg_offset: r for r in decode_messages(rm).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 6, 8, 9, 14]
    assert decoded[9].PULocationID is None and decoded[9].trip_distance is None
    assert decoded[1].trip_distance != decoded[1].trip_distance  # NaN
    assert decoded[2].PULocationID is None and decoded[2].DOLocationID == 1
    assert decoded[3].lpep_pickup_datetime is None
    assert decoded[6].lpep_pickup_datetime is None and decoded[6].PULocationID is None
    assert decoded[8].tip_amount is None and decoded[8].total_amount == 10.0


def test_late_rule_matches_brute_force(spark):
    # Pickup minutes in arrival order; several arrive after later events.
    minutes = [0, 5, 70, 30, 200, 65, 61, 59, 300, 180, 240, 299, 301, 120]
    payloads = [msg((datetime(2024, 10, 1) + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")) for m in minutes]
    rows = [(0, i, B0 + timedelta(seconds=45 * i), p) for i, p in enumerate(payloads)]
    rm = spark.createDataFrame(rows, TOPIC_RECORD)
    got = sorted(r.msg_offset for r in late_messages(decode_messages(rm), "1 hour", 5).collect())
    expected, greatest = [], None
    for i, m in enumerate(minutes):
        event = datetime(2024, 10, 1) + timedelta(minutes=m)
        window_end = event.replace(minute=0, second=0) + timedelta(hours=1)
        if greatest is not None and window_end <= greatest - timedelta(seconds=5):
            expected.append(i)
        greatest = event if greatest is None else max(greatest, event)
    assert got == expected and expected


def test_upsert_sink_replay_leaves_table_unchanged(spark, ws):
    s = schema([("k", "int"), ("n", "bigint")])
    sink = BatchSink(ws.path("upsert"), "upsert", ("k",))
    sink.write(spark.createDataFrame([(1, 1), (2, 1)], s), 0)
    sink.write(spark.createDataFrame([(1, 3)], s), 1)
    first = sorted(map(tuple, sink.read(spark, s).collect()))
    sink.write(spark.createDataFrame([(1, 3)], s), 1)
    assert sorted(map(tuple, sink.read(spark, s).collect())) == first == [(1, 3), (2, 1)]
    append = BatchSink(ws.path("append"), "append")
    append.write(spark.createDataFrame([(1, 1)], s), 0)
    append.write(spark.createDataFrame([(1, 1)], s), 0)
    assert append.read(spark, s).count() == 1


def test_stream_counts_equal_batch_counts(spark, ws):
    minutes = [0, 1, 7, 3, 12, 4, 30, 2, 31, 29]
    payloads = [msg((datetime(2024, 10, 1) + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"),
                    pu=161 if m % 2 else "null") for m in minutes]
    rm = records(spark, payloads + ["{broken"])
    folder = ws.path("topic")
    for i in range(3):
        rm.where(F.col("msg_offset") % 3 == i).coalesce(1).write.parquet(f"{folder}/{i:05d}")
    counts_schema = schema([("window_start", "timestamp"), ("PULocationID", "int"), ("num_trips", "bigint")])
    sink = BatchSink(ws.path("sink"), "upsert", ("window_start", "PULocationID"))
    report = run_until_done(jobs.five_minute_counts(decode_messages(read_topic_files(spark, folder, 1))), sink,
                            ws.path("checkpoint"), "update")
    assert report.input_rows == 11
    batch = jobs.five_minute_counts(decode_messages(rm))
    assert sorted(map(tuple, sink.read(spark, counts_schema).collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)
    found = {(r.window_start.minute, r.PULocationID): r.num_trips
             for r in jobs.location_sessions(decode_messages(rm)).collect()}
    assert found[(1, 161)] == 3 and found[(29, 161)] == 2 and found[(0, None)] == 3


def test_late_rule_does_not_depend_on_the_number_of_ranges(spark, sf001):
    from fleetline.plans.messages import decoded_frame

    sent = decoded_frame(spark, sf001)
    one = sorted(map(tuple, late_messages(sent, ranges=1).collect()))
    seven = sorted(map(tuple, late_messages(sent, ranges=7).collect()))
    assert one == seven and one


def decoded(spark, events):
    """Messages given as (minute, location) in arrival order."""
    fields = "topic_partition int, msg_offset bigint, broker_time timestamp_ntz, lpep_pickup_datetime timestamp, PULocationID int"
    start = datetime(2024, 10, 1, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(0, i, B0 + timedelta(seconds=i), None if m is None else start + timedelta(minutes=m), place)
         for i, (m, place) in events], fields)


def stored_sessions(spark, sink):
    return sorted((round((r.t - START) / 60), r.place, r.num_trips) for r in sink.read(spark).selectExpr(
        "unix_timestamp(window_start) AS t", "PULocationID AS place", "num_trips").collect())


def sessions_of(events, gap=5):
    """(first minute, location, events) of every session."""
    found, last = {}, {}
    for minute, place in sorted(e for e in events if e[0] is not None):
        if place not in last or minute - last[place][1] > gap:
            last[place] = minute, minute
        last[place] = last[place][0], minute
        found[last[place][0], place] = found.get((last[place][0], place), 0) + 1
    return sorted((m, p, n) for (m, p), n in found.items())


def test_sessions_are_merged_into_the_table(spark, ws):
    """Random messages of three days, late ones among them, some batches delivered twice."""
    pick = random.Random(5)
    events = [(pick.randrange(4300), pick.randrange(4)) for _ in range(700)] + [(None, 1)]
    pick.shuffle(events)
    numbered = list(enumerate(events))
    sink = SessionTable(ws.table("sessions"), ws.path("aside"))
    for b in range(5):
        some = decoded(spark, numbered[b * 141:(b + 1) * 141])
        sink.write(some, b)
        if b % 2:
            sink.write(some, b)
        assert stored_sessions(spark, sink) == sessions_of(events[:(b + 1) * 141])


def test_a_late_message_joins_sessions_and_leaves_other_days_alone(spark, ws):
    day = 24 * 60
    sink = SessionTable(ws.table("joined"), ws.path("aside_joined"))
    sink.write(decoded(spark, list(enumerate([(day - 4, 7), (day + 6, 7), (day + 6, 8), (3 * day, 7), (5 * day, 7)]))), 0)

    def files():
        return {r.start_day.day: r.file for r in spark.read.table(sink.table).selectExpr(
            "start_day", "_metadata.file_name AS file").distinct().collect()}

    before = files()
    sink.write(decoded(spark, [(9, (day + 1, 7))]), 1)
    assert stored_sessions(spark, sink) == [(day - 4, 7, 3), (day + 6, 8, 1), (3 * day, 7, 1), (5 * day, 7, 1)]
    spark.catalog.refreshTable(sink.table)
    after = files()
    assert sorted(after) == [1, 2, 4, 6] and {d: after[d] == before[d] for d in after} == {1: False, 2: False, 4: True, 6: True}
    # The only session of the second day joins one of the first: its day is left empty and goes.
    sink.write(decoded(spark, [(10, (day - 2, 8)), (11, (day + 2, 8))]), 2)
    spark.catalog.refreshTable(sink.table)
    assert sorted(files()) == [1, 4, 6]
    assert stored_sessions(spark, sink)[:2] == [(day - 4, 7, 3), (day - 2, 8, 3)]


def test_a_batch_whose_copy_into_the_table_broke_off_is_not_counted_again(spark, ws, monkeypatch):
    sink = SessionTable(ws.table("broken"), ws.path("aside_broken"))
    sink.write(decoded(spark, [(0, (0, 1))]), 0)
    with monkeypatch.context() as broken:
        broken.setattr(sessions, "overwrite_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink.write(decoded(spark, [(1, (3, 1))]), 1)
    for _ in range(2):
        sink.write(decoded(spark, [(1, (3, 1))]), 1)
        assert stored_sessions(spark, sink) == [(0, 1, 2)]
    sink.write(decoded(spark, [(2, (None, 1))]), 2)
    assert stored_sessions(spark, sink) == [(0, 1, 2)]


def test_late_messages_are_set_aside_batch_by_batch(spark, ws):
    pick = random.Random(6)
    events = list(enumerate((i + pick.choice([0, 0, 0, -90, -200]), 1) for i in range(0, 900, 3)))
    events[50] = 50, (None, 1)
    whole = late_messages(decoded(spark, events))
    sink = LateSink(ws.path("late"))
    for b in range(4):
        for _ in range(1 + b % 2):  # some batches come twice
            sink.write(decoded(spark, events[b * 75:(b + 1) * 75]), b)
    found = sorted(map(tuple, sink.read(spark).collect()))
    assert found and found == sorted(map(tuple, whole.collect()))


def test_late_rule_orders_ties_across_partitions(spark):
    # Two partitions whose messages arrive at the same instants; ties go by
    # partition, then offset.
    minutes = {(0, 0): 0, (1, 0): 90, (0, 1): 10, (1, 1): 20, (0, 2): 200, (1, 2): 80, (0, 3): 150, (1, 3): 260}
    rows = []
    for (part, offset), m in minutes.items():
        pickup = (datetime(2024, 10, 1) + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((part, offset, B0 + timedelta(minutes=offset), msg(pickup)))
    rm = spark.createDataFrame(rows, TOPIC_RECORD)
    got = sorted((r.topic_partition, r.msg_offset) for r in
                 late_messages(decode_messages(rm), "1 hour", 5, ranges=3).collect())
    expected, greatest = [], None
    for part, offset in sorted(minutes, key=lambda k: (k[1], k[0])):
        event = datetime(2024, 10, 1) + timedelta(minutes=minutes[(part, offset)])
        window_end = event.replace(minute=0) + timedelta(hours=1)
        if greatest is not None and window_end <= greatest - timedelta(seconds=5):
            expected.append((part, offset))
        greatest = event if greatest is None else max(greatest, event)
    assert got == sorted(expected) and expected


def test_restart_from_checkpoint_counts_every_message_once(spark, ws):
    minutes = [0, 1, 7, 3, 12, 4, 30, 2, 31, 29, 33, 6]
    rows = []
    for i, m in enumerate(minutes):
        part, offset = i % 2, i // 2
        pickup = (datetime(2024, 10, 1) + timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((part, offset, B0 + timedelta(seconds=i), msg(pickup, pu=161 if m % 3 else 7)))
    rm = spark.createDataFrame(rows, TOPIC_RECORD)
    half = len(minutes) // 4  # messages per partition in the first run
    folder, checkpoint = ws.path("topic"), ws.path("checkpoint")
    counts_schema = schema([("window_start", "timestamp"), ("PULocationID", "int"), ("num_trips", "bigint")])
    sink = BatchSink(ws.path("sink"), "upsert", ("window_start", "PULocationID"))

    def run():
        stream = decode_messages(read_topic_files(spark, folder, 1))
        return run_until_done(jobs.five_minute_counts(stream), sink, checkpoint, "update", state_partitions=2)

    rm.where(F.col("msg_offset") < half).coalesce(1).write.parquet(f"{folder}/a")
    first = run()
    rm.where(F.col("msg_offset") >= half).coalesce(1).write.parquet(f"{folder}/b")
    second = run()
    assert first.input_rows + second.input_rows == len(minutes)
    batch = jobs.five_minute_counts(decode_messages(rm))
    assert sorted(map(tuple, sink.read(spark, counts_schema).collect()), key=repr) == \
        sorted(map(tuple, batch.collect()), key=repr)


def test_closed_sessions_without_late_messages_are_exact(spark, sf001):
    from fleetline.plans.messages import decoded_frame
    from fleetline.plans.streams import stream_session_watermarked

    sent = (decoded_frame(spark, sf001).where("lpep_pickup_datetime IS NOT NULL")
            .selectExpr("broker_time", "topic_partition", "msg_offset", "PULocationID AS place",
                        "unix_timestamp(lpep_pickup_datetime) AS t").collect())
    latest, sessions, last = None, {}, {}
    late = set()
    for r in sorted(sent, key=lambda r: r[:3]):
        if latest is not None and r.t <= latest - 5:
            late.add((r.place, r.t))
        latest = r.t if latest is None else max(latest, r.t)
    for r in sorted(sent, key=lambda r: r.t):
        start, end = last.get(r.place, (None, None))
        start = r.t if start is None or r.t - end > 300 else start
        last[r.place] = start, r.t
        sessions.setdefault((start, r.place), []).append(r.t)
    closed = {key: times for key, times in sessions.items() if max(times) + 300 <= latest - 5}
    exact = {key: len(times) for key, times in closed.items() if not any((key[1], t) in late for t in times)}
    found = {(r.t, r.place): r.num_trips for r in stream_session_watermarked(spark, sf001)
             .selectExpr("unix_timestamp(window_start) AS t", "PULocationID AS place", "num_trips").collect()}
    assert exact and {key: found.get(key) for key in exact} == exact
    assert sum(found.values()) <= sum(map(len, closed.values()))
