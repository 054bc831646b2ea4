"""Ingest reports over a data folder: landing, quarantine, replay, projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetally.operators import clean, export
from pagetally.operators.ingest import (
    declared_table,
    ingest_json_events,
    ingest_positional_events,
    parse_json_events,
    parse_positional_events,
    quarantine_json_events,
    quarantine_positional_events,
)
from pagetally.plans.inputs import app_events, app_log, screen_log
from pagetally.schemas import DECLARED_FIELDS
from pagetally.sources.logs import replay_from_offsets, replay_from_time, value_text


def land_app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON log as the typed 22-field event table with event time."""
    return ingest_json_events(app_log(spark, tables_dir))


def quarantine_app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON log records that cannot become events, with the reason."""
    return quarantine_json_events(app_log(spark, tables_dir))


def land_screen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional log as a six-field event table with event time."""
    return ingest_positional_events(screen_log(spark, tables_dir))


def quarantine_screen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional log records that cannot become events, with the reason."""
    return quarantine_positional_events(screen_log(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per source and reason, next to the distinct records read.

    One parse and de-duplication per log; good and rejected records are
    counted by reason in one aggregation, and the per-source total is a
    window over that handful of rows.
    """
    parts = []
    for source, parsed in (
        ("app_log", parse_json_events(app_log(spark, tables_dir))),
        ("screen_log", parse_positional_events(screen_log(spark, tables_dir))),
    ):
        by_reason = parsed.select("topic", "partition", "offset", "reason").distinct().groupBy(
            "reason"
        ).agg(F.count(F.lit(1)).alias("n_rejected"))
        parts.append(
            by_reason.select(
                F.lit(source).alias("source"),
                "reason",
                "n_rejected",
                F.sum("n_rejected").over(Window.partitionBy(F.lit(source))).alias("n_records"),
            ).filter(F.col("reason").isNotNull())
        )
    return parts[0].unionByName(parts[1])


def read_app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record's value as text, unparsed (batch read of the log)."""
    return value_text(app_log(spark, tables_dir)).distinct()


def replay_app_log_from_offsets(
    spark: SparkSession, tables_dir: str, start: dict[int, int] | None = None, default_start: int = 100
) -> DataFrame:
    """Records from given per-partition offsets; without any, offset 100 everywhere.

    Partitions absent from a given map start at their earliest record.
    """
    return replay_from_offsets(app_log(spark, tables_dir), start, default_start if start is None else None)


def replay_app_log_from_time(
    spark: SparkSession, tables_dir: str, start_time: str = "2026-03-03T00:00:00Z"
) -> DataFrame:
    """Records from the first offset per partition at or after start_time."""
    return replay_from_time(app_log(spark, tables_dir), start_time)


def declared_event_table(
    spark: SparkSession, tables_dir: str, fields: list[str] | None = None
) -> DataFrame:
    """The JSON log projected onto a declared field list, all text, with arrival time."""
    return declared_table(app_log(spark, tables_dir), fields or DECLARED_FIELDS)


def drop_anonymous_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events whose user id has a visible character."""
    return clean.drop_anonymous(app_events(spark, tables_dir))


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events labelled 'screen', 'event' or NULL by point type."""
    return clean.route_events(app_events(spark, tables_dir, ["topic", "partition", "offset", "point_type"]))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events as JSON text with every value quoted and a NULL key."""
    return export.publish_events(app_events(spark, tables_dir))
