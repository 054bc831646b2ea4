from collections import defaultdict

from brute import leaderboard_order, page_pv_uv, us, window_start

from pagetally.plans import ingest, traffic


def landed(spark, tables):
    return [r.asDict() for r in ingest.land_app_log(spark, tables).collect()]


def test_page_pv_uv_and_rank_match_brute_force(spark, tables):
    events = landed(spark, tables)
    expected = page_pv_uv(events, 5)
    pv = {(r.page, us(r.window_start)): r.pv for r in traffic.page_pv(spark, tables).collect()}
    uv = {(r.page, us(r.window_start)): r.uv for r in traffic.page_uv(spark, tables).collect()}
    assert pv == {k: v[0] for k, v in expected.items()}
    assert uv == {k: v[1] for k, v in expected.items()}
    ranked = traffic.page_uv_rank(spark, tables).collect()
    by_window = defaultdict(list)
    for r in ranked:
        by_window[us(r.window_end)].append(r)
        assert r.uv <= r.pv
    for rows in by_window.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [(r.page, r.uv) for r in rows] == leaderboard_order([(r.page, r.uv) for r in rows])
    assert sum(r.pv for r in ranked) == sum(1 for e in events if e["point_type"] == "screen")


def test_click_slots_and_exposure(spark, tables):
    events = landed(spark, tables)
    clicks = [e for e in events if e["point_type"] is not None and e["point_type"] != "screen"]
    pv, users = defaultdict(int), defaultdict(set)
    for e in clicks:
        k = (e["category"], e["title"], window_start(e["event_time"], 5))
        pv[k] += 1
        if e["user_id"] is not None:
            users[k].add(e["user_id"])
    got = {(r.page, r.title, us(r.window_start)): (r.pv, r.uv) for r in traffic.click_slot_pv_uv(spark, tables).collect()}
    assert got == {k: (pv[k], len(users[k])) for k in pv}

    exp = defaultdict(lambda: [0, set(), 0, set()])
    for e in events:
        if e["point_type"] is None:
            continue
        k = (e["category"], window_start(e["event_time"], 3600))
        i = 0 if e["point_type"] == "screen" else 2
        exp[k][i] += 1
        if e["user_id"] is not None:
            exp[k][i + 1].add(e["user_id"])
    got = {
        (r.page, us(r.window_start)): (r.screen_pv, r.screen_uv, r.click_pv, r.click_uv)
        for r in traffic.page_exposure_click_counts(spark, tables).collect()
    }
    assert got == {k: (v[0], len(v[1]), v[2], len(v[3])) for k, v in exp.items()}


def test_slot_rank_order(spark, tables):
    rows = traffic.slot_uv_rank(spark, tables).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.page, r.window_start)].append(r)
    for g in groups.values():
        g.sort(key=lambda r: r.rank)
        assert [r.rank for r in g] == list(range(1, len(g) + 1))
        key = [(-r.uv, -r.pv, r.title is None, r.title or "") for r in g]
        assert key == sorted(key)


def test_daily_and_hourly_users(spark, tables):
    events = landed(spark, tables)
    days = defaultdict(lambda: [0, set()])
    for e in events:
        if e["point_type"] == "screen":
            d = days[(e["category"], e["event_time"].date())]
            d[0] += 1
            if e["user_id"] is not None:
                d[1].add(e["user_id"])
    got = {(r.page, r.day): (r.pv, r.uv) for r in traffic.daily_page_pv_uv(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in days.items()}
    approx = {(r.page, r.day): r.uv_approx for r in traffic.approx_daily_page_uv(spark, tables).collect()}
    for k, (pv, uv) in got.items():
        assert abs(approx[k] - uv) <= 0.05 * uv
    hours = defaultdict(lambda: [0, set()])
    for e in events:
        h = hours[window_start(e["event_time"], 3600)]
        h[0] += 1
        if e["user_id"] is not None:
            h[1].add(e["user_id"])
    got = {us(r.hour_start): (r.n_events, r.n_users) for r in traffic.active_users_per_hour(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in hours.items()}
    approx = {us(r.hour_start): r.n_users_approx for r in traffic.approx_active_users_per_hour(spark, tables).collect()}
    assert all(abs(approx[k] - v[1]) <= 0.05 * v[1] for k, v in got.items())


def test_arrival_window_reports(spark, tables):
    declared = [r.asDict() for r in ingest.declared_event_table(spark, tables).collect()]
    exp = defaultdict(int)
    for r in declared:
        exp[window_start(r["arrival_time"], 10)] += r["point_type"] is not None
    got = {us(r.window_start): r.n_points for r in traffic.window_throughput(spark, tables).collect()}
    assert got == dict(exp)
    rows = traffic.window_throughput(spark, tables).collect()
    assert all(us(r.win_start) - us(r.window_start) == 8 * 3600 * 1_000_000 for r in rows)
    act = defaultdict(lambda: [0, 0])
    for r in declared:
        a = act[(r["user_name"], window_start(r["arrival_time"], 10))]
        a[0] += r["point_type"] is not None
        a[1] += r["title"] is not None
    got = {(r.user_name, us(r.window_start)): [r.n_points, r.n_titles] for r in traffic.user_activity(spark, tables).collect()}
    assert got == dict(act)
    one = traffic.user_activity(spark, tables, users=["mbr6000001"]).collect()
    assert {r.user_name for r in one} <= {"mbr6000001"}


def is_space(c: str) -> bool:
    """Java's Character.isWhitespace."""
    import unicodedata

    if c in "\u00a0\u2007\u202f":
        return False
    return unicodedata.category(c) in ("Zs", "Zl", "Zp") or "\t" <= c <= "\r" or "\x1c" <= c <= "\x1f"


def test_recharge_count(spark, tables):
    events = landed(spark, tables)
    exp = defaultdict(int)
    for e in events:
        uid = e["user_id"]
        visible = uid is not None and any(not is_space(c) for c in uid)
        if visible and e["point_type"] == "screen" and e["action"] == "recharge":
            exp[(e["category"], window_start(e["event_time"], 5))] += 1
    got = {
        (r.page, us(r.win_start) - 8 * 3600 * 1_000_000): r.n
        for r in traffic.recharge_screen_count(spark, tables).collect()
    }
    assert got == dict(exp)


def test_drop_anonymous_rule(spark):
    from pagetally.operators.clean import drop_anonymous

    ids = [None, "", " ", "\t", "\u3000", "\u00a0", " 7 ", "\u2007", "\u2003x"]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    kept = [r.user_id for r in drop_anonymous(df).collect()]
    assert kept == ["\u00a0", " 7 ", "\u2007", "\u2003x"]


def test_leaderboard_lists_and_render(spark, tables):
    from pagetally.plans.inputs import screen_events

    events = [r.asDict() for r in screen_events(spark, tables).collect()]
    expected = page_pv_uv(events, 5, page="page")
    lists = {us(r.window_end): [(p.page, p["count"]) for p in r.pages] for r in traffic.screen_uv_leaderboard(spark, tables).collect()}
    want = defaultdict(list)
    for (page, start), (pv, uv) in expected.items():
        want[start + 5_000_000].append((page, uv))
    assert lists == {k: leaderboard_order(v) for k, v in want.items()}
    pv_lists = {us(r.window_end): [(p.page, p["count"]) for p in r.pages] for r in traffic.screen_pv_leaderboard(spark, tables).collect()}
    want = defaultdict(list)
    for (page, start), (pv, uv) in expected.items():
        want[start + 5_000_000].append((page, pv))
    assert pv_lists == {k: leaderboard_order(v) for k, v in want.items()}
    line = traffic.render_report(spark, tables).orderBy("window_end").first().line
    assert line.startswith("[PageViewCount{pageName='") and line.endswith("}]")


def test_render_report_format(spark):
    import datetime as dt

    from pagetally.operators.reports import render_report

    df = spark.createDataFrame(
        [(dt.datetime(2019, 4, 24, 5, 31, 37, 968000), [("home", 3), (None, 1)])],
        "window_end timestamp, pages array<struct<page:string,count:bigint>>",
    )
    assert render_report(df, "Asia/Shanghai").first().line == (
        "[PageViewCount{pageName='home', windowEnd=2019-04-24 13:31:37, count=3}, "
        "PageViewCount{pageName='null', windowEnd=2019-04-24 13:31:37, count=1}]"
    )
