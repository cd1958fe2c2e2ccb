"""Property tests against brute force on rows generated here."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetline.operators.dedupe import Order, first_per_key

row = st.tuples(
    st.sampled_from([None, datetime(2024, 3, 1), datetime(2024, 3, 1) + timedelta(minutes=1)]),
    st.sampled_from([None, 1, 161]),
    st.sampled_from([None, -5.0, 0.0, 10.5]),
    st.sampled_from(["green", "yellow"]),
    st.sampled_from([None, "card", "cash"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=0, max_size=25))
def test_first_per_key_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp_ntz, loc int, fare double, taxi_type string, name string")
    got = sorted(map(tuple, first_per_key(df, ["ts", "loc", "fare"], [Order("taxi_type"), Order("name")]).collect()),
                 key=repr)
    best = {}
    for r in rows:
        rank = (r[3], r[4] is None, r[4] or "")
        if r[:3] not in best or rank < best[r[:3]][0]:
            best[r[:3]] = (rank, r)
    assert got == sorted((v[1] for v in best.values()), key=repr)
