import json

from pagetally.operators import registry
from pagetally.plans import registry as plans
from pagetally.plans.inputs import table


def test_compact_and_lookup(spark, tables):
    rows = [r.asDict() for r in table(spark, tables, "registry_log").collect()]
    best = {}
    for r in rows:
        if r["query_id"] not in best or r["version"] > best[r["query_id"]]["version"]:
            best[r["query_id"]] = r
    got = {r.query_id: r.asDict() for r in plans.registry_compact(spark, tables).collect()}
    assert got == best
    look = {r.query_id: r for r in plans.registry_lookup(spark, tables).collect()}
    assert look["no_such_query"].found is False and look["no_such_query"].sql is None
    for k in ("pv_by_page", "uv_by_page", "Pv_By_Page"):
        assert look[k].found == (k in best)


def test_expired_latest_hides_older(spark):
    changes = spark.createDataFrame(
        [("q1", "SELECT 1 AS a", 900, 1), ("q1", "SELECT 2 AS a", 100, 2), ("q2", "SELECT 3 AS a", 900, 1)],
        "query_id string, sql string, expiry_ms long, version long",
    ).selectExpr("*", "timestamp'2026-01-01 00:00:00' AS written_at")
    runnable = registry.runnable_queries(registry.registry_compact(changes), 100)
    assert [r.query_id for r in runnable.collect()] == ["q2"]


def test_stored_pv_query_matches_page_pv(spark, tables, scratch):
    from collections import Counter

    from pagetally.plans import traffic

    out = plans.registered_queries_job(spark, tables, output_root=scratch + "/reg2").collect()
    got = Counter()
    for r in out:
        if r.query_id == "pv_by_page":
            d = json.loads(r.result)
            got[(d.get("page"), d["window_end"], d["pv"])] += 1
    if not got:
        return
    want = Counter(
        (r.page, r.window_end.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.window_end.microsecond // 1000:03d}Z", r.pv)
        for r in traffic.page_pv(spark, tables).collect()
    )
    assert got == want


def test_append_then_compact_round_trip(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    first = spark.createDataFrame([("q1", "SELECT 1 AS a", None, 1, t)], "query_id string, sql string, expiry_ms long, version long, written_at timestamp")
    later = spark.createDataFrame([("q1", None, 5, 2, t), ("Q1", "SELECT 2 AS a", None, 1, t)], first.schema)
    path = scratch + "/registry"
    registry.registry_append(first, path)
    registry.registry_append(later, path)
    compacted = {r.query_id: r for r in registry.registry_upsert(registry.read_registry(spark, path)).collect()}
    assert compacted["q1"].version == 2 and compacted["q1"].sql is None and compacted["q1"].expiry_ms == 5
    assert compacted["Q1"].sql == "SELECT 2 AS a"
