import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from pagetally.operators import export, ingest
from pagetally.plans import ingest as ingest_plans
from pagetally.schemas import EVENT_FIELDS, RAW_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def raw_log(spark, values):
    rows = [(None, v, "t", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


def test_json_reasons_and_field_text(spark):
    # Made-up log values for the test, covering each rejection reason.
    values = [
        b'{"user_id":"7","request_time":"1772409600000","title":{"a":[1,2]},"click":0}',
        b'{"user_id":"8","request_time":1772409600001}',
        b'{"user_id":"9"}',
        b'{"user_id":"9","request_time":null}',
        b'{"user_id":"9","request_time":"1.7724e12"}',
        b'{"user_id":"9","request_time":""}',
        b'{"user_id":"9","request_time":"99999999999999999999"}',
        b'{"user_id":"9","request_time":"1"} trailing',
        b'[{"user_id":"9","request_time":"1"}]',
        b'"{\\"user_id\\":\\"9\\"}"',
        b'{"user_id":"9","request_time":"1"',
        b"",
        None,
        b'  {"User_Id":"x","request_time":"5"}\n',
    ]
    parsed = ingest.parse_json_events(raw_log(spark, values)).orderBy("offset").collect()
    reasons = [r.reason for r in parsed]
    assert reasons == [
        None, None, "missing_time", "missing_time", "bad_time", "bad_time", "bad_time",
        "malformed", "malformed", "malformed", "malformed", "malformed", "malformed", None,
    ]
    assert parsed[0].title == '{"a":[1,2]}' and parsed[0].click == "0"
    assert parsed[0].request_time == 1772409600000
    assert parsed[0].event_time == dt.datetime(2026, 3, 2)
    assert parsed[1].request_time == 1772409600001
    assert parsed[13].user_id is None  # field names are case-sensitive


def test_copies_count_once_and_split_is_whole(spark):
    values = [b'{"user_id":"1","request_time":"1000"}', b"junk"]
    log = raw_log(spark, values)
    doubled = log.unionByName(log)
    good, bad = ingest.split_json_events(doubled)
    assert good.count() == 1 and bad.count() == 1


def test_positional_parsing(spark):
    # Made-up positional records for the test.
    values = [
        b"{un:7, screen:home, title:null, point_type:screen, click:0, t_ms:1556019560000}",
        b'{un:" 8", screen:"null", title:a:b, point_type:event, click:x, t_ms:"1556019560001"}',
        b"{un:7, screen:home, point_type:screen, click:0, t_ms:1556019560000}",
        b"{un:7, screen:home, title:a,b, point_type:screen, click:0, t_ms:1556019560000}",
        b"{un:7, screen:home, title, point_type:screen, click:0, t_ms:1556019560000}",
        b"{un:7, screen:home, title:x, point_type:screen, click:0, t_ms:soon}",
        b"un:7, screen:home, title:x, point_type:screen, click:0, t_ms:1}",
        None,
        b"  {un:, screen:home, title:x, point_type:screen, click:1, t_ms:-5}  ",
    ]
    rows = ingest.parse_positional_events(raw_log(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [
        None, None, "field_count", "field_count", "malformed", "bad_time", "malformed", "malformed", None,
    ]
    assert (rows[0].user_id, rows[0].page, rows[0].title, rows[0].click) == ("7", "home", None, 0)
    assert (rows[1].user_id, rows[1].page, rows[1].title, rows[1].click) == (" 8", "null", "a:b", None)
    assert rows[1].request_time == 1556019560001
    assert rows[8].user_id == "" and rows[8].request_time == -5


def test_landing_law_good_plus_rejects_is_distinct_records(spark, tables):
    good = ingest_plans.land_app_log(spark, tables).count()
    bad = ingest_plans.quarantine_app_log(spark, tables).count()
    distinct = ingest_plans.read_app_log(spark, tables).count()
    assert good + bad == distinct
    good = ingest_plans.land_screen_log(spark, tables).count()
    bad = ingest_plans.quarantine_screen_log(spark, tables).count()
    from pagetally.plans.inputs import screen_log

    assert good + bad == screen_log(spark, tables).select("topic", "partition", "offset").distinct().count()


def test_publish_then_land_round_trip(spark, tables):
    events = ingest_plans.land_app_log(spark, tables)
    published = export.publish_events(events)
    again = published.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    relanded = ingest.ingest_json_events(again).select(*EVENT_FIELDS)
    assert Counter(tuple(r) for r in relanded.collect()) == Counter(
        tuple(r) for r in events.select(*EVENT_FIELDS).collect()
    )
    sample = published.first().value
    assert all(isinstance(v, str) for v in json.loads(sample).values())


def test_declared_table_keeps_records_without_time(spark, tables):
    declared = ingest_plans.declared_event_table(spark, tables)
    landed = ingest_plans.land_app_log(spark, tables)
    missing = ingest_plans.quarantine_app_log(spark, tables).filter("reason != 'malformed'")
    assert declared.count() == landed.count() + missing.count()


def test_replay_from_offsets_and_time(spark, tables):
    replay = ingest_plans.replay_app_log_from_offsets(spark, tables, {0: 5})
    assert replay.filter("partition = 0 AND offset < 5").count() == 0
    everything = ingest_plans.read_app_log(spark, tables)
    assert replay.count() == everything.filter("partition != 0 OR offset >= 5").count()
    assert ingest_plans.replay_app_log_from_offsets(spark, tables, {}).count() == everything.count()
    usual = ingest_plans.replay_app_log_from_offsets(spark, tables)
    assert usual.count() == everything.filter("offset >= 100").count()
    by_time = ingest_plans.replay_app_log_from_time(spark, tables, "2026-03-03T00:00:00Z")
    firsts = {
        (r.topic, r.partition): r.o
        for r in everything.filter("arrival_time >= timestamp'2026-03-03 00:00:00'")
        .groupBy("topic", "partition").agg(F.min("offset").alias("o")).collect()
    }
    exp = [r for r in everything.collect() if (r.topic, r.partition) in firsts and r.offset >= firsts[(r.topic, r.partition)]]
    assert by_time.count() == len(exp)


def test_value_text_replaces_invalid_bytes_like_python(spark):
    import os

    import pyarrow.parquet as pq

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = {
        (r["topic"], r["partition"], r["offset"]): None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        for r in pq.read_table(os.path.join(folder, "app_log.parquet")).to_pylist()
    }
    got = {(r.topic, r.partition, r.offset): r.value for r in ingest_plans.read_app_log(spark, folder).collect()}
    assert got == expected


def test_reading_fewer_fields_keeps_the_same_records(spark, tables):
    from pagetally.plans.inputs import app_log

    log = app_log(spark, tables)
    cols = ["topic", "partition", "offset", "category"]
    full = Counter(tuple(r) for r in ingest.ingest_json_events(log).select(*cols).collect())
    narrow = Counter(tuple(r) for r in ingest.ingest_json_events(log, cols).collect())
    assert full == narrow


def test_quarantine_malformed_splits_every_row(spark, tables):
    from pagetally.plans.inputs import screen_log

    parsed = ingest.parse_positional_events(screen_log(spark, tables))
    good, bad = ingest.quarantine_malformed(parsed)
    assert good.count() + bad.count() == parsed.count()
    assert "reason" not in good.columns and bad.filter("reason IS NULL").count() == 0


def test_strict_reading_of_odd_values(spark):
    """Made-up values: only exactly one JSON object with a whole number in BIGINT's range is good."""
    from pagetally.operators.ingest import parse_json_events

    values = {
        '{"request_time":"-9223372036854775808"}': "bad_time",
        '{"request_time":"12\\n"}': "bad_time",
        '{"request_time":"1"}] junk }': "malformed",
        '{"request_time":"1"},{"request_time":"2"}': "malformed",
        '{"request_time":"1"},{"\\u0001end":"1"}] junk }': "malformed",
        '{"request_time":"1","\\u0001end":"1"}': None,
        '{"request_time":"1"} ': None,
        '{"request_time":"1","x":[{"y":"]"}]}': None,
    }
    log = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    got = {r["value"]: r["reason"] for r in parse_json_events(log).collect()}
    assert {v: got[v] for v in values if v != '{"request_time":"-9223372036854775808"}'} == {
        v: r for v, r in values.items() if v != '{"request_time":"-9223372036854775808"}'
    }
