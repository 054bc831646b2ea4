"""Plain-Python versions of the reports, row by row, to check the Spark plans.

They read small inputs completely into memory and follow each definition
literally; they are only for tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def us(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def from_us(v: int) -> dt.datetime:
    return (EPOCH + dt.timedelta(microseconds=v)).replace(tzinfo=None)


def window_start(ts: dt.datetime, size_s: int) -> int:
    u = us(ts)
    return u - (u % (size_s * 1_000_000))


def page_pv_uv(events, size_s: int, page="category"):
    """{(page, start_us): (pv, uv)} over point_type exactly 'screen'."""
    pv = defaultdict(int)
    users = defaultdict(set)
    for e in events:
        if e["point_type"] != "screen" or e["event_time"] is None:
            continue
        k = (e[page], window_start(e["event_time"], size_s))
        pv[k] += 1
        if e["user_id"] is not None:
            users[k].add(e["user_id"])
    return {k: (pv[k], len(users[k])) for k in pv}


def leaderboard_order(items):
    """Sort (page, count) pairs: count desc, page asc by code point, NULL last."""
    return sorted(items, key=lambda pc: (-pc[1], pc[0] is None, pc[0] or ""))


def late_flags(events, size_s: int):
    """{(topic, partition, offset): (late, lag_ms)} in offset order per partition."""
    out = {}
    by_part = defaultdict(list)
    for e in events:
        by_part[(e["topic"], e["partition"])].append(e)
    for rows in by_part.values():
        rows.sort(key=lambda e: e["offset"])
        prev = None
        for e in rows:
            t = us(e["event_time"])
            end = window_start(e["event_time"], size_s) + size_s * 1_000_000
            late = prev is not None and end <= prev
            lag = (prev - t) // 1000 if prev is not None else None
            out[(e["topic"], e["partition"], e["offset"])] = (late, lag)
            prev = t if prev is None else max(prev, t)
    return out


def active_keywords(messages, updates, initial="java"):
    """Per message row: (keyword, update_seq) of the greatest (ts, seq) update not after it."""
    ups = sorted(updates, key=lambda u: (u["ts"], u["seq"]))
    out = []
    for m in messages:
        kw, seq = initial, None
        for u in ups:
            if u["ts"] <= m["ts"]:
                kw, seq = u["keyword"], u["seq"]
            else:
                break
        out.append((m, kw, seq))
    return out


def lifetimes(times_us: list[int], ttl_us: int):
    """[(start, n_writes)] of one key, writes in any order."""
    out = []
    start = None
    for t in sorted(times_us):
        if start is None or t >= start + ttl_us:
            start = t
            out.append([start, 0])
        out[-1][1] += 1
    return [tuple(x) for x in out]


# Java's Character.isWhitespace, as the landing rules define white space.
def is_space(c: str) -> bool:
    import unicodedata

    if c in "\u00a0\u2007\u202f":
        return False
    return unicodedata.category(c) in ("Zs", "Zl", "Zp") or "\t" <= c <= "\r" or "\x1c" <= c <= "\x1f"


def strip_space(s: str) -> str:
    i, j = 0, len(s)
    while i < j and is_space(s[i]):
        i += 1
    while j > i and is_space(s[j - 1]):
        j -= 1
    return s[i:j]


def exact_int(s, bits):
    import re

    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def positional_record(text):
    """(reason, fields) of one positional value by the landing rules."""
    if text is None:
        return "malformed", None
    t = strip_space(text)
    if not (len(t) >= 2 and t[0] == "{" and t[-1] == "}"):
        return "malformed", None
    parts = t[1:-1].split(",")
    if len(parts) != 6:
        return "field_count", None
    if any(":" not in p for p in parts):
        return "malformed", None
    vals = []
    for p in parts:
        raw = strip_space(p.split(":", 1)[1])
        if raw == "null":
            vals.append(None)
        elif len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
            vals.append(raw[1:-1])
        else:
            vals.append(raw)
    rt = exact_int(vals[5], 64)
    if rt is None:
        return "bad_time", None
    return None, (vals[0], vals[1], vals[2], vals[3], exact_int(vals[4], 32), rt)


def json_record(text):
    """(reason, user_id, request_time) of one JSON value by the landing rules."""
    import json

    def reject(_):
        raise ValueError

    if text is None:
        return "malformed", None, None
    try:
        obj = json.loads(text, parse_constant=reject)
    except ValueError:
        return "malformed", None, None
    if not isinstance(obj, dict):
        return "malformed", None, None

    def as_text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    rt = as_text(obj.get("request_time"))
    if rt is None:
        return "missing_time", None, None
    value = exact_int(rt, 64)
    if value is None:
        return "bad_time", None, None
    return None, as_text(obj.get("user_id")), value
