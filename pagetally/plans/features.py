"""Feature-store reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.time import shift_hours
from pagetally.operators import features, traffic
from pagetally.operators.feature_table import FeatureTable
from pagetally.operators.ingest import declared_table
from pagetally.plans.inputs import app_log, table
from pagetally.plans.traffic import ACTIVITY_FIELDS
from pagetally.session import run_folder

ACTIVITY_FEATURES = ["user_name", "n_points", "n_titles", "win_start"]

# Latest value per user and feature, field by field, in DuckDB SQL.
LATEST_FEATURE_VALUES_SQL = """
WITH w AS (SELECT * FROM feature_writes WHERE user_name IS NOT NULL),
e AS (
  SELECT user_name, 'user_name' AS feature, user_name AS value, write_time, seq FROM w
  UNION ALL SELECT user_name, 'n_points', CAST(n_points AS VARCHAR), write_time, seq FROM w
  UNION ALL SELECT user_name, 'n_titles', CAST(n_titles AS VARCHAR), write_time, seq FROM w
  UNION ALL SELECT user_name, 'last_page', last_page, write_time, seq FROM w
  UNION ALL SELECT user_name, 'win_start', strftime(timezone('UTC', win_start), '%Y-%m-%d %H:%M:%S'), write_time, seq FROM w
)
SELECT user_name, feature, value, write_time AS written_at FROM e
QUALIFY row_number() OVER (PARTITION BY user_name, feature ORDER BY write_time DESC, seq DESC) = 1
"""

# The live feature hash at the latest write time, with expiry, in DuckDB SQL.
LIVE_FEATURE_HASH_SQL = """
WITH RECURSIVE w AS (
  SELECT * FROM feature_writes WHERE user_name IS NOT NULL
),
t AS (SELECT DISTINCT user_name, write_time FROM w),
starts(user_name, s) AS (
  SELECT user_name, min(write_time) FROM t GROUP BY user_name
  UNION ALL
  SELECT t.user_name, min(t.write_time) FROM starts st
  JOIN t ON t.user_name = st.user_name AND t.write_time >= st.s + INTERVAL 600 SECOND
  GROUP BY t.user_name
),
live AS (
  SELECT user_name, max(s) AS s FROM starts GROUP BY user_name
  HAVING (SELECT max(write_time) FROM feature_writes) < max(s) + INTERVAL 600 SECOND
),
e AS (
  SELECT w.user_name, f.feature, f.value, w.write_time, w.seq, l.s
  FROM w JOIN live l ON w.user_name = l.user_name AND w.write_time >= l.s
  CROSS JOIN LATERAL (VALUES
    ('user_name', w.user_name),
    ('n_points', CAST(w.n_points AS VARCHAR)),
    ('n_titles', CAST(w.n_titles AS VARCHAR)),
    ('last_page', w.last_page),
    ('win_start', strftime(timezone('UTC', w.win_start), '%Y-%m-%d %H:%M:%S'))
  ) AS f(feature, value)
)
SELECT user_name, feature, value, write_time AS written_at, s + INTERVAL 600 SECOND AS expires_at FROM e
QUALIFY row_number() OVER (PARTITION BY user_name, feature ORDER BY write_time DESC, seq DESC) = 1
"""

# Lifetimes of 600 seconds per feature key, as a recursive query in DuckDB SQL.
FEATURE_LIFETIMES_SQL = """
WITH RECURSIVE w AS (
  SELECT user_name, write_time, count(*) AS n FROM feature_writes
  WHERE user_name IS NOT NULL GROUP BY user_name, write_time
),
starts(user_name, s) AS (
  SELECT user_name, min(write_time) FROM w GROUP BY user_name
  UNION ALL
  SELECT w.user_name, min(w.write_time) FROM starts st
  JOIN w ON w.user_name = st.user_name AND w.write_time >= st.s + INTERVAL 600 SECOND
  GROUP BY w.user_name
)
SELECT st.user_name, st.s AS lifetime_start, st.s + INTERVAL 600 SECOND AS lifetime_end,
  (SELECT sum(n) FROM w WHERE w.user_name = st.user_name
     AND w.write_time >= st.s AND w.write_time < st.s + INTERVAL 600 SECOND) AS n_writes
FROM starts st
"""


def feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest value per feature, upserted into a feature table and read back."""
    entries = features.feature_entries(table(spark, tables_dir, "feature_writes"), order_cols=["write_time", "seq"])
    stored = FeatureTable(run_folder(spark, "feature-table"))
    stored.write(entries.selectExpr("_key as key", "feature", "value", "written_at", "null as expires_at", "_order.seq"), version=0)
    return stored.read(spark).select(F.col("key").alias("user_name"), "feature", "value", "written_at")


def feature_expiry(spark: SparkSession, tables_dir: str, ttl_seconds: int = features.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Each feature key's lifetimes of ttl seconds from a first write."""
    return features.feature_expiry(table(spark, tables_dir, "feature_writes"), ttl_seconds=ttl_seconds)


def user_feature_publish_job(
    spark: SparkSession, tables_dir: str, ttl_seconds: int = features.DEFAULT_TTL_SECONDS, as_of=None
) -> DataFrame:
    """The live per-user feature hash, with expiry, at as_of (default: last write)."""
    return features.live_features(
        table(spark, tables_dir, "feature_writes"),
        order_cols=["write_time", "seq"],
        ttl_seconds=ttl_seconds,
        as_of=as_of,
    )


def activity_feature_writes(spark: SparkSession, tables_dir: str, offset_hours: int = 8) -> DataFrame:
    """user_activity rows as feature writes, written at each window's end."""
    declared = declared_table(app_log(spark, tables_dir), ACTIVITY_FIELDS)
    counts = traffic.user_activity(declared, "10 seconds")
    return counts.filter(F.col("user_name").isNotNull()).select(
        "user_name",
        "n_points",
        "n_titles",
        shift_hours(F.col("window_start"), offset_hours).alias("win_start"),
        F.col("window_end").alias("write_time"),
    )


def user_activity_features(
    spark: SparkSession, tables_dir: str, ttl_seconds: int = features.DEFAULT_TTL_SECONDS, as_of=None
) -> DataFrame:
    """Per-user activity counts of 10-second arrival windows as expiring features, by way of a feature table."""
    folder = run_folder(spark, "activity-features")
    # Lifetimes read the writes several times; stored, the log is parsed once.
    activity_feature_writes(spark, tables_dir).write.parquet(f"{folder}/writes")
    writes = spark.read.parquet(f"{folder}/writes")
    live = features.live_features(
        writes, features=ACTIVITY_FEATURES, order_cols=["write_time"], ttl_seconds=ttl_seconds, as_of=as_of
    )
    stored = FeatureTable(f"{folder}/hash")
    stored.write(live.withColumnRenamed("user_name", "key").withColumn("seq", F.lit(0)), version=0)
    return stored.read(spark).select(F.col("key").alias("user_name"), "feature", "value", "written_at", "expires_at")
