import datetime as dt
from collections import defaultdict

from brute import lifetimes, us

from pagetally.operators import features
from pagetally.plans import features as plans
from pagetally.plans.inputs import table

T0 = dt.datetime(2026, 3, 2)


def writes_df(spark, rows):
    return spark.createDataFrame(
        rows, "user_name string, n_points long, n_titles long, last_page string, win_start timestamp, write_time timestamp, seq long"
    )


def test_lifetimes_example(spark):
    secs = [100, 500, 699, 700, 1250, 1400]
    rows = [("u", 1, 1, "p", T0, T0 + dt.timedelta(seconds=s), i) for i, s in enumerate(secs)]
    got = sorted((r.lifetime_start, r.n_writes) for r in features.feature_expiry(writes_df(spark, rows)).collect())
    assert got == [(T0 + dt.timedelta(seconds=100), 3), (T0 + dt.timedelta(seconds=700), 2), (T0 + dt.timedelta(seconds=1400), 1)]


def test_lifetimes_match_brute_force(spark, tables):
    writes = table(spark, tables, "feature_writes")
    by_key = defaultdict(list)
    for r in writes.collect():
        if r.user_name is not None:
            by_key[r.user_name].append(us(r.write_time))
    exp = {(k, s): n for k, ts in by_key.items() for s, n in lifetimes(ts, 600 * 1_000_000)}
    got = {(r.user_name, us(r.lifetime_start)): r.n_writes for r in plans.feature_expiry(spark, tables).collect()}
    assert got == exp
    short = {(r.user_name, us(r.lifetime_start)): r.n_writes for r in features.feature_expiry(writes, ttl_seconds=37).collect()}
    exp = {(k, s): n for k, ts in by_key.items() for s, n in lifetimes(ts, 37 * 1_000_000)}
    assert short == exp


def test_upsert_field_by_field(spark):
    rows = [
        ("u", 1, 5, "home", T0, T0 + dt.timedelta(seconds=1), 1),
        ("u", 2, None, None, T0, T0 + dt.timedelta(seconds=2), 2),
        ("u", 2, None, None, T0, T0 + dt.timedelta(seconds=2), 2),
        (None, 9, 9, "x", T0, T0 + dt.timedelta(seconds=3), 3),
    ]
    got = {r.feature: r.value for r in features.feature_upsert(writes_df(spark, rows)).collect()}
    assert got == {"user_name": "u", "n_points": "2", "n_titles": None, "last_page": None, "win_start": "2026-03-02 00:00:00"}


def test_live_hash_expiry(spark):
    t = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [("u", 1, 1, "a", T0, t(100), 1), ("u", 2, 2, "b", T0, t(500), 2), ("u", 3, 3, "a", T0, t(700), 3)]
    df = writes_df(spark, rows)
    import pyspark.sql.functions as F

    at = lambda s: {r.feature: (r.value, r.expires_at) for r in features.live_features(df, as_of=F.lit(t(s)), order_cols=["write_time", "seq"]).collect()}
    assert at(699)["last_page"] == ("b", t(700))
    assert at(700)["last_page"] == ("a", t(1300)) and at(700)["n_points"] == ("3", t(1300))
    assert at(1300) == {}


def test_publish_job_against_brute_force(spark, tables):
    rows = [r.asDict() for r in table(spark, tables, "feature_writes").collect()]
    as_of = max(r["write_time"] for r in rows)
    by_key = defaultdict(list)
    for r in rows:
        if r["user_name"] is not None and r["write_time"] <= as_of:
            by_key[r["user_name"]].append(r)
    exp = {}
    ttl = 600 * 1_000_000
    for k, ws in by_key.items():
        starts = lifetimes([us(w["write_time"]) for w in ws], ttl)
        s = starts[-1][0]
        if not us(as_of) < s + ttl:
            continue
        live = sorted((w for w in ws if us(w["write_time"]) >= s), key=lambda w: (w["write_time"], w["seq"]))
        last = live[-1]
        exp[(k, "n_points")] = str(last["n_points"])
        exp[(k, "last_page")] = last["last_page"]
    got = {(r.user_name, r.feature): r.value for r in plans.user_feature_publish_job(spark, tables).collect()}
    assert {k: v for k, v in got.items() if k[1] in ("n_points", "last_page")} == exp


def test_live_features_follow_only_keys_that_wrote_within_the_ttl(spark, monkeypatch):
    followed = []
    assign = features.assign_lifetimes

    def spy(writes, *args):
        followed.extend(r[0] for r in writes.select("user_name").distinct().collect())
        return assign(writes, *args)

    monkeypatch.setattr(features, "assign_lifetimes", spy)
    # Made-up users and writes for the test: seconds of their writes; a starts anew at 700.
    seconds = {"a": [0, 500, 700, 1000], "b": [100, 400], "c": [300, 800], None: [1000]}
    writes = spark.createDataFrame([(u, s) for u, at in seconds.items() for s in at], "user_name string, s long")
    writes = writes.selectExpr("user_name", "s", "timestamp_seconds(s) write_time")
    live = features.live_features(writes, features=["s"], ttl_seconds=600)
    got = {r.user_name: (r.value, r.ends) for r in live.selectExpr("*", "unix_seconds(expires_at) ends").collect()}
    assert got == {"a": ("1000", 1300)}
    assert sorted(followed) == ["a", "c"]
