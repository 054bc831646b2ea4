"""Small hand-made inputs for window bounds, ties, routing and lateness."""

import datetime as dt

from pyspark.sql import functions as F

from pagetally.operators import lateness, traffic
from pagetally.operators.reports import local_window_bounds

T0 = dt.datetime(2019, 4, 23, 11, 39, 20)

# Made-up click rows: (offset ms after T0, user, page, title, point type).
ROWS = [
    (0, "u1", "home", None, "screen"),
    (1000, "u1", "home", None, "screen"),
    (2000, "u2", "find", None, "screen"),
    (2500, "u1", "home", "list", "event"),
    (3000, "u3", "find", None, "screen"),
    (3500, "u1", "home", "list", "event"),
    (4000, "u4", "service", None, "screen"),
    (4999, "u2", "home", None, "screen"),
    (5000, "u1", "home", None, "screen"),
    (6000, "u5", "find", "banner", "swipe"),
]


def events(spark):
    rows = [(T0 + dt.timedelta(milliseconds=ms), u, p, t, pt) for ms, u, p, t, pt in ROWS]
    df = spark.createDataFrame(rows, "event_time timestamp, user_id string, category string, title string, point_type string")
    return df.withColumn("arrival_time", F.col("event_time")).withColumn("user_name", F.col("user_id"))


def test_click_slots(spark):
    got = {(r.page, r.title, r.window_start): (r.pv, r.uv) for r in traffic.click_slot_pv_uv(events(spark)).collect()}
    assert got == {("home", "list", T0): (2, 1), ("find", "banner", T0 + dt.timedelta(seconds=5)): (1, 1)}


def test_user_activity_window_label(spark):
    acts = traffic.user_activity(events(spark), "10 seconds", users=["u1"])
    row = local_window_bounds(acts, 8, end=None).first()
    assert (row.n_points, row.n_titles) == (5, 2)
    assert row.win_start == dt.datetime(2019, 4, 23, 19, 39, 20)


def test_throughput_counts_non_null_point_types(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "screen" if i != 13 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "arrival_time timestamp, point_type string")
    got = sorted(r.n_points for r in traffic.window_throughput(df).collect())
    assert got == [9, 10, 10]


def test_late_rows_in_one_partition(spark):
    # Made-up (user, page, ms) rows in arrival order in one log partition.
    batches = [
        [(1, "home", 10000), (1, "home", 11000), (2, "home", 14999), (3, "find", 12000)],
        [(1, "home", 15000), (2, "find", 16000)],
        [(9, "home", 13000)],
        [(8, "home", 13500)],
        [(0, "zz", 99000)],
    ]
    flat = [r for b in batches for r in b]
    df = spark.createDataFrame(
        [("t", 0, i, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)) for i, (_, _, ms) in enumerate(flat)],
        "topic string, partition int, offset long, event_time timestamp",
    )
    late = {r.offset: r.late for r in lateness.late_events(df).collect()}
    assert [o for o, v in sorted(late.items()) if v] == [6, 7]
    summary = lateness.late_rows_by_partition(df).first()
    assert (summary.n_rows, summary.n_late, summary.max_lag_ms) == (9, 2, 3000)
