"""Stored queries and declared reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators import registry
from pagetally.plans.inputs import app_events, app_log, table
from pagetally.session import run_folder

# 2026-03-02 00:00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF_MS = 1772409600000
DEFAULT_LOOKUP_KEYS = ["pv_by_page", "uv_by_page", "Pv_By_Page", "no_such_query"]

# Latest version of each stored query, in DuckDB SQL over registry_log.
LATEST_REGISTRY_ROWS_SQL = """
SELECT query_id, sql, expiry_ms, version, written_at
FROM registry_log
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY version DESC) = 1
"""

# Stored SQL and expiry for the default lookup keys, in DuckDB SQL.
REGISTRY_LOOKUP_SQL = """
WITH latest AS (
  SELECT query_id, sql, expiry_ms FROM registry_log
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY version DESC) = 1
),
keys(query_id) AS (VALUES ('pv_by_page'), ('uv_by_page'), ('Pv_By_Page'), ('no_such_query'))
SELECT k.query_id, l.sql, l.expiry_ms, l.query_id IS NOT NULL AS found
FROM keys k LEFT JOIN latest l ON k.query_id = l.query_id
"""


def registry_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each stored query."""
    return registry.registry_compact(table(spark, tables_dir, "registry_log"))


def registry_lookup(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Stored SQL and expiry for a list of query ids, NULL where absent."""
    keys_df = spark.createDataFrame([(k,) for k in (keys or DEFAULT_LOOKUP_KEYS)], "query_id string")
    return registry.registry_lookup(keys_df, registry_compact(spark, tables_dir))


def write_report(spark: SparkSession, report, path: str) -> None:
    """Write which stored queries or specs ran, failed or were skipped, one row each."""
    rows = (
        [(q, "ran", None) for q in report.ran]
        + [(q, "failed", msg) for q, msg in report.failed.items()]
        + [(q, "skipped_expired", None) for q in report.skipped_expired]
        + [(q, "skipped_cleared", None) for q in report.skipped_cleared]
    )
    spark.createDataFrame(rows, "name string, status string, detail string").write.json(path)


def _union_outputs(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def registered_queries_job(
    spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, output_root: str | None = None
) -> DataFrame:
    """Run the stored, unexpired queries over the landed JSON events.

    The log is landed once to a table under the run folder, then every query
    reads that table as ``landed_events`` and writes its own output folder.
    Columns: query_id, version, result.
    """
    root = output_root or run_folder(spark, "registered-queries")
    landed_path = f"{root}/landed_events"
    app_events(spark, tables_dir).write.parquet(landed_path)
    compacted = registry.registry_compact(table(spark, tables_dir, "registry_log"))
    paths, report = registry.run_registered_queries(spark, landed_path, compacted, as_of_ms, f"{root}/queries")
    write_report(spark, report, f"{root}/report")
    return _union_outputs(spark, paths, "query_id string, version bigint, result string")
