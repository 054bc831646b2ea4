from collections import defaultdict

from brute import late_flags

from pagetally.operators import lateness
from pagetally.plans import ingest, traffic


def test_late_audit_matches_brute_force(spark, tables):
    events = [r.asDict() for r in ingest.land_app_log(spark, tables).collect()]
    expected = late_flags(events, 5)
    got = {(r.topic, r.partition, r.offset): r.late for r in traffic.late_event_audit(spark, tables).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    summary = {(r.topic, r.partition): r for r in traffic.late_rows_by_partition(spark, tables).collect()}
    agg = defaultdict(lambda: [0, 0, 0])
    for (topic, part, _), (late, lag) in expected.items():
        a = agg[(topic, part)]
        a[0] += 1
        a[1] += late
        a[2] = max(a[2], lag or 0)
    assert {k: [r.n_rows, r.n_late, r.max_lag_ms] for k, r in summary.items()} == {k: v for k, v in agg.items()}


def test_chunked_scan_equals_single_chunk(spark, tables):
    events = ingest.land_app_log(spark, tables)
    small = {(r.partition, r.offset): r.late for r in lateness.late_events(events, chunk_offsets=7).collect()}
    whole = {(r.partition, r.offset): r.late for r in lateness.late_events(events, chunk_offsets=1 << 40).collect()}
    assert small == whole


def test_screen_audit(spark, tables):
    from pagetally.plans.inputs import screen_events

    events = [r.asDict() for r in screen_events(spark, tables).collect()]
    expected = late_flags(events, 5)
    got = {(r.topic, r.partition, r.offset): r.late for r in traffic.screen_late_event_audit(spark, tables).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
