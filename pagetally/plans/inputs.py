"""Shared inputs of the query plans: the tables of a data folder, landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators.ingest import ingest_json_events, ingest_positional_events
from pagetally.sources.tables import read_table


def app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log")


def screen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screen_log")


# Columns the traffic reports read from landed JSON events.
TRAFFIC_COLUMNS = ["category", "title", "point_type", "event_time", "user_id"]
# Columns the traffic reports read from landed positional events.
SCREEN_TRAFFIC_COLUMNS = ["page", "title", "point_type", "event_time", "user_id"]


def app_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Good rows of the landed JSON log, limited to ``columns`` when given."""
    return ingest_json_events(app_log(spark, tables_dir), columns)


def screen_events(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Good rows of the landed positional log, limited to ``columns`` when given."""
    return ingest_positional_events(screen_log(spark, tables_dir), columns)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
