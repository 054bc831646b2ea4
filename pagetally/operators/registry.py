"""Stored-query registry: an append-only change log and its latest-row view.

Each change row carries (query_id, sql, expiry_ms, version, written_at). The
compacted view keeps, per query_id (exact text), the row with the highest
version, whole, NULL cells included. Compaction is one grouped ``max_by``,
which aggregates map-side before the shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.time import iso_utc_millis
from pagetally.schemas import REGISTRY_LOG_SCHEMA

log = logging.getLogger(__name__)

REGISTRY_COLUMNS = ["query_id", "sql", "expiry_ms", "version", "written_at"]


def registry_append(changes: DataFrame, path: str) -> None:
    """Append change rows to the durable registry log (Parquet)."""
    changes.select(*REGISTRY_COLUMNS).write.mode("append").parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_LOG_SCHEMA).parquet(path)


def registry_compact(changes: DataFrame) -> DataFrame:
    """Latest version of each query. Columns: query_id, sql, expiry_ms, version, written_at."""
    row = F.struct(*[F.col(c) for c in REGISTRY_COLUMNS])
    latest = changes.groupBy("query_id").agg(F.max_by(row, F.col("version")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in REGISTRY_COLUMNS])


def registry_upsert(changes: DataFrame) -> DataFrame:
    """Last write wins per key: the compacted view of a change log."""
    return registry_compact(changes)


def registry_lookup(keys: DataFrame, compacted: DataFrame) -> DataFrame:
    """Look up sql and expiry for each key row (column query_id).

    Columns: query_id, sql, expiry_ms, found.
    """
    found = compacted.select("query_id", "sql", "expiry_ms", F.lit(True).alias("_found"))
    return keys.select("query_id").join(found, "query_id", "left").select(
        "query_id", "sql", "expiry_ms", F.coalesce("_found", F.lit(False)).alias("found")
    )


def runnable_queries(compacted: DataFrame, as_of_ms: int) -> DataFrame:
    """Compacted rows with SQL whose expiry is NULL or after as_of."""
    return compacted.filter(
        F.col("sql").isNotNull() & (F.col("expiry_ms").isNull() | (F.col("expiry_ms") > F.lit(as_of_ms)))
    )


@dataclass
class QueryRunReport:
    """What a run of stored queries did."""

    ran: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)
    skipped_expired: list[str] = field(default_factory=list)
    skipped_cleared: list[str] = field(default_factory=list)


def result_as_json(result: DataFrame) -> DataFrame:
    """Each row as a JSON object of its columns by output name.

    NULL values are left out; timestamps become ISO-8601 UTC text with
    milliseconds and 'Z'.
    """
    cols = []
    for f in result.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = iso_utc_millis(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return F.to_json(
        F.struct(*cols), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )


def session_with_table(spark: SparkSession, path: str, name: str, shape=None) -> SparkSession:
    """A new session in which the Parquet table at ``path`` is the only view, under ``name``.

    ``shape`` may turn the stored table into what the view shows.
    """
    alone = spark.newSession()
    alone.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    stored = alone.read.parquet(path)
    (shape(stored) if shape else stored).createOrReplaceTempView(name)
    return alone


def run_sql_to_output(spark: SparkSession, sql: str, output_path: str, label_cols: dict) -> None:
    """Run one SQL text and write its rows as (labels..., result JSON) to a folder.

    Raises whatever Spark raises when the SQL fails to parse, analyse or run.
    """
    result = spark.sql(sql)
    out = result.select(
        *[F.lit(v).alias(k) for k, v in label_cols.items()], result_as_json(result).alias("result")
    )
    out.write.parquet(output_path)


def run_registered_queries(
    spark: SparkSession,
    landed_path: str,
    compacted: DataFrame,
    as_of_ms: int,
    output_root: str,
) -> tuple[list[str], QueryRunReport]:
    """Run every stored, unexpired query over the landed events at ``landed_path``.

    The registry is a control table of stored queries; its compacted rows are
    the list of jobs to run, so they are collected to the driver. Each query runs
    in a session that has the view ``landed_events`` and no other, and writes
    its rows to its own folder under ``output_root``; a query whose SQL fails
    is reported and yields no rows. Returns the written folders and a report.
    """
    report = QueryRunReport()
    rows = compacted.collect()
    alone = session_with_table(spark, landed_path, "landed_events")
    written = []
    for i, r in enumerate(sorted(rows, key=lambda r: r["query_id"])):
        qid = r["query_id"]
        if r["sql"] is None:
            report.skipped_cleared.append(qid)
            continue
        if r["expiry_ms"] is not None and r["expiry_ms"] <= as_of_ms:
            report.skipped_expired.append(qid)
            continue
        path = f"{output_root}/q{i:05d}"
        try:
            run_sql_to_output(alone, r["sql"], path, {"query_id": qid, "version": int(r["version"])})
        except Exception as exc:  # the stored SQL is data; any failure is reported
            report.failed[qid] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
            log.warning("stored query %s failed: %s", qid, report.failed[qid])
            continue
        report.ran.append(qid)
        written.append(path)
    return written, report
