"""Keyword interception reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators import intercept
from pagetally.plans.inputs import table

# Messages containing the fixed keyword 'java', in DuckDB SQL.
FIXED_KEYWORD_HITS_SQL = """
SELECT id, ts, text, 'java' AS keyword
FROM chat_messages
WHERE text IS NOT NULL AND contains(text, 'java')
"""

# Messages containing the keyword active at their time (as-of join), in DuckDB SQL.
ACTIVE_KEYWORD_HITS_SQL = """
WITH active AS (
  SELECT ts, seq, keyword FROM keyword_updates
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1
),
labelled AS (
  SELECT m.id, m.ts, m.text, coalesce(a.keyword, 'java') AS keyword, a.seq AS update_seq
  FROM chat_messages m ASOF LEFT JOIN active a ON m.ts >= a.ts
)
SELECT id, ts, text, keyword, update_seq FROM labelled
WHERE text IS NOT NULL AND contains(text, keyword)
"""

# Messages seen and hit per keyword period, in DuckDB SQL.
KEYWORD_PERIOD_COUNTS_SQL = """
WITH active AS (
  SELECT ts, seq, keyword FROM keyword_updates
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1
),
periods AS (
  SELECT CAST(NULL AS BIGINT) AS update_seq, 'java' AS keyword, CAST(NULL AS TIMESTAMPTZ) AS from_ts,
         (SELECT min(ts) FROM active) AS to_ts
  UNION ALL
  SELECT seq, keyword, ts, lead(ts) OVER (ORDER BY ts) FROM active
),
labelled AS (
  SELECT m.text, a.seq, coalesce(a.keyword, 'java') AS kw
  FROM chat_messages m ASOF LEFT JOIN active a ON m.ts >= a.ts
),
counts AS (
  SELECT seq, count(*) AS n, count(*) FILTER (WHERE text IS NOT NULL AND contains(text, kw)) AS h
  FROM labelled GROUP BY seq
)
SELECT p.update_seq, p.keyword, p.from_ts, p.to_ts,
       coalesce(c.n, 0) AS n_messages, coalesce(c.h, 0) AS n_hits
FROM periods p LEFT JOIN counts c ON p.update_seq IS NOT DISTINCT FROM c.seq
"""

# Periods in which one keyword was active, in DuckDB SQL.
KEYWORD_PERIODS_SQL = """
WITH active AS (
  SELECT ts, seq, keyword FROM keyword_updates
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1
)
SELECT CAST(NULL AS BIGINT) AS update_seq, 'java' AS keyword, CAST(NULL AS TIMESTAMPTZ) AS from_ts,
       (SELECT min(ts) FROM active) AS to_ts
UNION ALL
SELECT seq, keyword, ts, lead(ts) OVER (ORDER BY ts) FROM active
"""

# One feed of hits and update acknowledgements, in DuckDB SQL.
INTERCEPT_FEED_SQL = """
WITH active AS (
  SELECT ts, seq, keyword FROM keyword_updates
  QUALIFY row_number() OVER (PARTITION BY ts ORDER BY seq DESC) = 1
),
labelled AS (
  SELECT m.id, m.ts, m.text, coalesce(a.keyword, 'java') AS keyword
  FROM chat_messages m ASOF LEFT JOIN active a ON m.ts >= a.ts
)
SELECT 'hit' AS kind, id AS ref_id, ts, keyword, text FROM labelled
WHERE text IS NOT NULL AND contains(text, keyword)
UNION ALL
SELECT 'ack', seq, ts, keyword, CAST(NULL AS VARCHAR) FROM keyword_updates
"""

# Hits of every keyword ever sent, and of 'java', if always active, in DuckDB SQL.
KEYWORD_WHAT_IF_SQL = """
WITH sent AS (SELECT keyword, count(*) AS n_updates FROM keyword_updates GROUP BY keyword),
kw AS (
  SELECT keyword, n_updates FROM sent
  UNION ALL
  SELECT 'java', 0 WHERE NOT EXISTS (SELECT 1 FROM sent WHERE keyword = 'java')
)
SELECT kw.keyword, kw.n_updates,
  (SELECT count(*) FROM chat_messages m WHERE m.text IS NOT NULL AND contains(m.text, kw.keyword)) AS n_hits
FROM kw
"""


def keyword_intercept(spark: SparkSession, tables_dir: str, keyword: str = intercept.INITIAL_KEYWORD) -> DataFrame:
    """Chat messages containing one fixed keyword."""
    return intercept.keyword_intercept(table(spark, tables_dir, "chat_messages"), keyword)


def dynamic_keyword_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages containing the keyword active at their time."""
    return intercept.dynamic_keyword_intercept(
        table(spark, tables_dir, "chat_messages"), table(spark, tables_dir, "keyword_updates")
    )


def keyword_intercept_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed of hits and update acknowledgements over the whole history."""
    updates = table(spark, tables_dir, "keyword_updates")
    hits = intercept.dynamic_keyword_intercept(table(spark, tables_dir, "chat_messages"), updates)
    return intercept.intercept_feed(hits, updates)


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages seen and intercepted per keyword period."""
    return intercept.keyword_hit_counts(
        table(spark, tables_dir, "chat_messages"), table(spark, tables_dir, "keyword_updates")
    )


def keyword_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each intercept keyword was active."""
    return intercept.keyword_periods(table(spark, tables_dir, "keyword_updates"))


def keyword_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits each keyword ever sent would have made if always active."""
    return intercept.keyword_what_if(
        table(spark, tables_dir, "chat_messages"), table(spark, tables_dir, "keyword_updates")
    )
