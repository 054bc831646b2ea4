"""Sessions, click attribution and restated daily reports against plain Python."""

from collections import defaultdict

from brute import us

from pagetally.plans import ingest, journeys, traffic

GAP = 1800 * 1_000_000


def known_users(spark, tables):
    return [r.asDict() for r in ingest.drop_anonymous_users(spark, tables).collect()]


def test_sessions_match_brute_force(spark, tables):
    by_user = defaultdict(list)
    for e in known_users(spark, tables):
        by_user[e["user_id"]].append(e)
    expected = set()
    for user, events in by_user.items():
        events.sort(key=lambda e: (us(e["event_time"]), e["topic"], e["partition"], e["offset"]))
        sessions = [[events[0]]]
        for a, b in zip(events, events[1:]):
            if us(b["event_time"]) - us(a["event_time"]) >= GAP:
                sessions.append([])
            sessions[-1].append(b)
        for s in sessions:
            views = [e["category"] for e in s if e["point_type"] == "screen"]
            clicks = sum(e["point_type"] not in (None, "screen") for e in s)
            expected.add((
                user, us(s[0]["event_time"]), us(s[-1]["event_time"]), len(s), len(views), clicks,
                len(set(views) - {None}), views[0] if views else None, views[-1] if views else None,
            ))
    rows = journeys.visitor_sessions_job(spark, tables).collect()
    assert {(r[0], us(r[1]), us(r[2]), *r[3:]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_clicks_find_latest_exposure(spark, tables):
    events = known_users(spark, tables)
    seen = defaultdict(list)
    for e in events:
        if e["point_type"] == "screen" and e["category"] is not None:
            seen[e["user_id"], e["category"]].append(us(e["event_time"]))
    expected = {}
    for e in events:
        if e["point_type"] not in (None, "screen"):
            at = us(e["event_time"])
            best = max((t for t in seen[e["user_id"], e["category"]] if t <= at), default=None)
            expected[e["topic"], e["partition"], e["offset"]] = (
                e["user_id"], e["category"], e["title"], at, best, None if best is None else (at - best) // 1000
            )
    rows = journeys.click_attribution(spark, tables).collect()
    got = {tuple(r[:3]): (*r[3:6], us(r[6]), None if r[7] is None else us(r[7]), r[8]) for r in rows}
    assert got == expected and len(rows) == len(expected)


def test_restatements_match_brute_force(spark, tables):
    arrived = defaultdict(lambda: defaultdict(list))
    for r in ingest.land_app_log(spark, tables).collect():
        if r.point_type == "screen":
            arrived[r.category, r.event_time.date()][r.arrival_time.date()].append(r.user_id)
    expected = set()
    for (page, day), known in arrived.items():
        pv, users = 0, set()
        for on in sorted(known):
            pv += len(known[on])
            users |= set(known[on]) - {None}
            expected.add((page, day, on, len(known[on]), pv, len(users)))
    rows = traffic.daily_report_restatements(spark, tables).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
