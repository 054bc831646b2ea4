"""Compare plans with the DuckDB SQL kept beside them."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from pagetally.plans import features, intercept, registry

TABLES = ["chat_messages", "keyword_updates", "registry_log", "feature_writes"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


def spark_rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "plan, sql",
    [
        (registry.registry_compact, registry.LATEST_REGISTRY_ROWS_SQL),
        (registry.registry_lookup, registry.REGISTRY_LOOKUP_SQL),
        (intercept.keyword_intercept, intercept.FIXED_KEYWORD_HITS_SQL),
        (intercept.dynamic_keyword_intercept, intercept.ACTIVE_KEYWORD_HITS_SQL),
        (intercept.keyword_what_if, intercept.KEYWORD_WHAT_IF_SQL),
        (intercept.keyword_hit_counts, intercept.KEYWORD_PERIOD_COUNTS_SQL),
        (intercept.keyword_periods, intercept.KEYWORD_PERIODS_SQL),
        (intercept.keyword_intercept_feed, intercept.INTERCEPT_FEED_SQL),
        (features.user_feature_publish_job, features.LIVE_FEATURE_HASH_SQL),
        (features.feature_upsert, features.LATEST_FEATURE_VALUES_SQL),
        (features.feature_expiry, features.FEATURE_LIFETIMES_SQL),
    ],
)
def test_plan_equals_duckdb_sql(spark, tables, plan, sql):
    assert spark_rows(plan(spark, tables)) == duck_rows(tables, sql)
