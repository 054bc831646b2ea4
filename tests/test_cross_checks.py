"""Cross-checks between reports that must agree, and brute force for the rest."""

import json
from collections import Counter, defaultdict

from brute import lifetimes, us, window_start

from pagetally.plans import features, ingest, registry, traffic


def test_quarantine_summary_adds_up(spark, tables):
    summary = {(r.source, r.reason): (r.n_rejected, r.n_records) for r in ingest.quarantine_summary(spark, tables).collect()}
    app = Counter(r.reason for r in ingest.quarantine_app_log(spark, tables).collect())
    screen = Counter(r.reason for r in ingest.quarantine_screen_log(spark, tables).collect())
    assert {k[1]: v[0] for k, v in summary.items() if k[0] == "app_log"} == dict(app)
    assert {k[1]: v[0] for k, v in summary.items() if k[0] == "screen_log"} == dict(screen)
    n_app = ingest.read_app_log(spark, tables).count()
    assert all(v[1] == n_app for k, v in summary.items() if k[0] == "app_log")
    assert n_app - sum(app.values()) == ingest.land_app_log(spark, tables).count()


def test_activity_features_match_brute_force(spark, tables):
    acts = [r.asDict() for r in traffic.user_activity(spark, tables).collect() if r.user_name is not None]
    writes = defaultdict(list)
    for a in acts:
        writes[a["user_name"]].append(a)
    as_of = max(us(a["window_start"]) for a in acts) + 10_000_000
    ttl = 600 * 1_000_000
    want = {}
    for k, ws in writes.items():
        times = [us(a["window_start"]) + 10_000_000 for a in ws]
        starts = lifetimes(times, ttl)
        s = starts[-1][0]
        if not as_of < s + ttl:
            continue
        last = max((a for a in ws if us(a["window_start"]) + 10_000_000 >= s), key=lambda a: a["window_start"])
        want[(k, "n_points")] = str(last["n_points"])
        want[(k, "n_titles")] = str(last["n_titles"])
        want[(k, "win_start")] = last["win_start"].strftime("%Y-%m-%d %H:%M:%S")
    got = {
        (r.user_name, r.feature): r.value
        for r in features.user_activity_features(spark, tables).collect()
        if r.feature != "user_name"
    }
    assert got == want
