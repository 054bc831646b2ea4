import datetime as dt
import time
from collections import Counter

from brute import active_keywords

from pagetally.operators import intercept
from pagetally.plans import intercept as plans
from pagetally.plans.inputs import table


def test_fixed_keyword_is_literal_and_case_sensitive(spark):
    # Made-up chat texts for the test.
    texts = ["javascript", "Java", "a_c", "", None, "ｊａｖａ", "%java%"]
    df = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), t) for i, t in enumerate(texts)], "id long, ts timestamp, text string")
    assert [r.id for r in intercept.keyword_intercept(df, "java").orderBy("id").collect()] == [0, 6]
    assert [r.id for r in intercept.keyword_intercept(df, "a.c").collect()] == []
    assert [r.id for r in intercept.keyword_intercept(df, "").orderBy("id").collect()] == [0, 1, 2, 3, 5, 6]


def test_updates_between_messages(spark):
    t = lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    # Made-up chat messages and keyword updates for the test.
    msgs = spark.createDataFrame([(1, t(5), "java"), (2, t(9), "php"), (3, t(10), "php"), (4, t(11), "java")], "id long, ts timestamp, text string")
    ups = spark.createDataFrame([(1, t(10), "php")], "seq long, ts timestamp, keyword string")
    hits = intercept.dynamic_keyword_intercept(msgs, ups).orderBy("id").collect()
    assert [(r.id, r.keyword, r.update_seq) for r in hits] == [(1, "java", None), (3, "php", 1)]
    feed = intercept.intercept_feed(intercept.dynamic_keyword_intercept(msgs, ups), ups)
    assert feed.count() == 3


def test_dynamic_intercept_matches_brute_force(spark, tables):
    msgs = table(spark, tables, "chat_messages")
    ups = table(spark, tables, "keyword_updates")
    m_rows = [r.asDict() for r in msgs.collect()]
    u_rows = [r.asDict() for r in ups.collect()]
    labelled = active_keywords(m_rows, u_rows)
    exp = Counter(
        (m["id"], m["ts"], m["text"], kw, seq)
        for m, kw, seq in labelled
        if m["text"] is not None and kw in m["text"]
    )
    for bucket, salts in ((3600, 8), (60, 3), (86400 * 30, 1)):
        got = Counter(
            tuple(r)
            for r in intercept.dynamic_keyword_intercept(msgs, ups, bucket_seconds=bucket, salts=salts).collect()
        )
        assert got == exp
    # Periods: seen and hit counts per active update.
    counts = {r.update_seq: (r.n_messages, r.n_hits, r.keyword) for r in plans.keyword_hit_counts(spark, tables).collect()}
    exp_counts = Counter()
    exp_hits = Counter()
    for m, kw, seq in labelled:
        exp_counts[seq] += 1
        exp_hits[seq] += m["text"] is not None and kw in m["text"]
    for seq, (n, h, _) in counts.items():
        assert (n, h) == (exp_counts.get(seq, 0), exp_hits.get(seq, 0))
    beaten = {u["seq"] for u in u_rows for v in u_rows if v["ts"] == u["ts"] and v["seq"] > u["seq"]}
    assert set(counts) == {None} | {u["seq"] for u in u_rows if u["seq"] not in beaten}


def test_what_if(spark, tables):
    msgs = [r.text for r in table(spark, tables, "chat_messages").collect()]
    ups = [r.keyword for r in table(spark, tables, "keyword_updates").collect()]
    got = {r.keyword: (r.n_updates, r.n_hits) for r in plans.keyword_what_if(spark, tables).collect()}
    words = set(ups) | {"java"}
    assert got == {w: (ups.count(w), sum(1 for t in msgs if t is not None and w in t)) for w in words}


def test_what_if_searches_long_texts_in_time_that_grows_with_their_length(spark):
    # Made-up texts and keywords for the test.
    filler = "ja\nv \U0001f600" * 100_000
    msgs = spark.createDataFrame([(filler + "java",), (filler,), ("\U0001f600c",), (None,)], "text string")
    ups = spark.createDataFrame([("v \U0001f600j",), ("\U0001f600c",), ("c",), ("\nv",), ("",)], "keyword string")
    began = time.monotonic()
    got = {r.keyword: r.n_hits for r in intercept.keyword_what_if(msgs, ups).collect()}
    assert got == {"java": 1, "v \U0001f600j": 2, "\U0001f600c": 1, "c": 1, "\nv": 2, "": 3}
    assert time.monotonic() - began < 60
