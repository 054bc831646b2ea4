"""Visitor sessions and click attribution over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators import journeys
from pagetally.operators.clean import drop_anonymous
from pagetally.plans.inputs import app_events
from pagetally.session import run_folder

JOURNEY_COLUMNS = ["topic", "partition", "offset", "event_time", "user_id", "category", "title", "point_type"]


def visitor_sessions_job(
    spark: SparkSession, tables_dir: str, gap_seconds: int = 1800, output_path: str | None = None
) -> DataFrame:
    """Sessions of all known users, written to ``output_path`` (default: a new run folder)."""
    path = output_path or run_folder(spark, "visitor-sessions")
    columns = [c for c in JOURNEY_COLUMNS if c != "title"]
    events = drop_anonymous(app_events(spark, tables_dir, columns))
    journeys.visitor_sessions(events, gap_seconds).write.parquet(path)
    return spark.read.parquet(path)


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click of a known user with their latest earlier exposure of the page."""
    path = run_folder(spark, "click-attribution-events")
    drop_anonymous(app_events(spark, tables_dir, JOURNEY_COLUMNS)).write.parquet(path)
    return journeys.click_attribution(spark.read.parquet(path))
