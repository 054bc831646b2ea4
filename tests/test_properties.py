"""Property tests: generated records against the plain-Python rules."""

import datetime as dt
import json
import os

from brute import json_record, positional_record
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagetally.operators import ingest, traffic
from pagetally.schemas import RAW_LOG_SCHEMA

SPACE = st.sampled_from(["", " ", "  ", "\t", "　", " "])
WORD = st.text(alphabet=st.sampled_from(list("ab7 :\"'{}nul-0123456789,")), max_size=6)
VALUE = st.one_of(WORD, st.just("null"), st.just('"null"'), st.integers(-10**20, 10**20).map(str))


@st.composite
def positional_value(draw):
    n = draw(st.sampled_from([5, 6, 6, 6, 7]))
    parts = [draw(SPACE) + draw(WORD.filter(lambda w: ":" not in w and "," not in w)) + ":" + draw(SPACE) + draw(VALUE).replace(",", "") + draw(SPACE) for _ in range(n)]
    text = draw(SPACE) + "{" + ",".join(parts) + "}" + draw(SPACE)
    return draw(st.sampled_from([text, text, text, text[1:], text[:-1]]))


def as_log(spark, values):
    t0 = dt.datetime(2026, 3, 2)
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, t0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


settings.register_profile("spark", max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "12")), deadline=None, suppress_health_check=list(HealthCheck))
settings.load_profile("spark")


@given(st.lists(st.one_of(positional_value(), st.none()), min_size=1, max_size=30))
def test_positional_parse_follows_rules(spark, values):
    got = {
        r.offset: (r.reason, None if r.reason else (r.user_id, r.page, r.title, r.point_type, r.click, r.request_time))
        for r in ingest.parse_positional_events(as_log(spark, values))
        .select("offset", "reason", "user_id", "page", "title", "point_type", "click", "request_time")
        .collect()
    }
    assert got == {i: positional_record(v) for i, v in enumerate(values)}


JSON_SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-10**19, 10**19), st.text(max_size=5),
                        st.sampled_from(["1772409600000", "-5", "", "1.5e3", "null", " 7"]))


@st.composite
def json_value(draw):
    obj = draw(st.dictionaries(st.sampled_from(["user_id", "request_time", "User_Id", "title", "x"]),
                               st.one_of(JSON_SCALAR, st.lists(JSON_SCALAR, max_size=2)), max_size=4))
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    junk = draw(st.sampled_from(["", "", "", " ", "x", "}", "]", ",{}", "\n"]))
    cut = draw(st.sampled_from([None, None, None, -1, 3]))
    text = text + junk
    return text if cut is None else text[:cut]


@given(st.lists(st.one_of(json_value(), st.none()), min_size=1, max_size=30))
def test_json_parse_follows_rules(spark, values):
    # Generated times may fall outside Python's datetime range; event_time is not collected.
    rows = ingest.parse_json_events(as_log(spark, values)).select("offset", "reason", "user_id", "request_time").collect()
    got = {r.offset: (r.reason, None if r.reason else r.user_id, None if r.reason else r.request_time) for r in rows}
    assert got == {i: json_record(v) for i, v in enumerate(values)}


def test_results_do_not_depend_on_partitioning(spark, tables):
    from collections import Counter

    from pagetally.plans.inputs import TRAFFIC_COLUMNS, app_events

    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return Counter(tuple(r) for r in traffic.page_pv_uv(app_events(spark, tables, TRAFFIC_COLUMNS)).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")

    assert run(1) == run(13)
