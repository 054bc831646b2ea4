"""Traffic reports over a data folder: PV/UV, ranks, throughput, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetally.operators import lateness, ranking, reports, traffic
from pagetally.operators.clean import drop_anonymous
from pagetally.operators.export import export_documents, page_count_documents
from pagetally.operators.ingest import declared_table
from pagetally.plans.inputs import SCREEN_TRAFFIC_COLUMNS, TRAFFIC_COLUMNS, app_events, app_log, screen_events
from pagetally.schemas import DECLARED_FIELDS
from pagetally.session import run_folder

ACTIVITY_FIELDS = ["user_id", "user_name", "request_time", "point_type", "title"]
LATENESS_COLUMNS = ["topic", "partition", "offset", "event_time"]


def page_pv(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Page views per page in tumbling event-time windows of the JSON log."""
    return traffic.page_pv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)


def page_uv(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Exact unique visitors per page in tumbling event-time windows."""
    return traffic.page_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)


def click_slot_pv_uv(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks and unique clicking users per (page, title) slot and window."""
    return traffic.click_slot_pv_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)


def positional_slot_pv_uv(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks and unique clickers per slot in windows of the positional log."""
    return traffic.click_slot_pv_uv(screen_events(spark, tables_dir, SCREEN_TRAFFIC_COLUMNS), size, page="page")


def daily_page_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PV and exact UV per page and UTC day."""
    return traffic.daily_page_pv_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS))


def daily_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page's daily PV and UV grew as late events arrived."""
    columns = ["category", "point_type", "event_time", "arrival_time", "user_id"]
    return traffic.daily_restatements(app_events(spark, tables_dir, columns))


def approx_daily_page_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PV and an HLL++ UV estimate per page and UTC day."""
    return traffic.approx_daily_page_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS))


def active_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and exact distinct users per UTC hour."""
    return traffic.active_users(app_events(spark, tables_dir, TRAFFIC_COLUMNS), "1 hour")


def approx_active_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and an HLL++ estimate of distinct users per UTC hour."""
    return traffic.approx_active_users(app_events(spark, tables_dir, TRAFFIC_COLUMNS), "1 hour")


def page_exposure_click_counts(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Per page and hour: views and viewers next to clicks and clickers."""
    return traffic.exposure_click_counts(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)


def page_uv_rank(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Pages ranked by exact UV within each window, with PV alongside."""
    counts = traffic.page_pv_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)
    return ranking.rank_pages(counts, "uv").select("window_end", "page", "pv", "uv", "rank")


def slot_uv_rank(spark: SparkSession, tables_dir: str, size: str = "1 hour") -> DataFrame:
    """Click slots of each page ranked by unique clickers within each window."""
    counts = traffic.click_slot_pv_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)
    return ranking.rank_slots(counts).select("page", "title", "window_start", "pv", "uv", "rank")


def window_throughput(
    spark: SparkSession, tables_dir: str, size: str = "10 seconds", offset_hours: int = 8
) -> DataFrame:
    """Records with a point type per arrival-time window, start relabelled."""
    declared = declared_table(app_log(spark, tables_dir), DECLARED_FIELDS)
    counts = traffic.window_throughput(declared, size)
    return reports.local_window_bounds(counts, offset_hours, end=None).select(
        "window_start", "win_start", "n_points"
    )


def user_activity(
    spark: SparkSession,
    tables_dir: str,
    size: str = "10 seconds",
    offset_hours: int = 8,
    users: list[str] | None = None,
) -> DataFrame:
    """Per user name and arrival-time window: records with a point type and a title."""
    declared = declared_table(app_log(spark, tables_dir), ACTIVITY_FIELDS)
    counts = traffic.user_activity(declared, size, users)
    return reports.local_window_bounds(counts, offset_hours, end=None).select(
        "user_name", "window_start", "win_start", "n_points", "n_titles"
    )


def recharge_screen_count(
    spark: SparkSession,
    tables_dir: str,
    size: str = "5 seconds",
    offset_hours: int = 8,
    point_type: str = "screen",
    action: str = "recharge",
) -> DataFrame:
    """Recharge screen views per page and window, bounds labelled +8 h."""
    events = drop_anonymous(app_events(spark, tables_dir, ["user_id", "point_type", "action", "category", "event_time"]))
    counts = traffic.target_action_count(events, point_type, action, size)
    return reports.local_window_bounds(counts, offset_hours).select("page", "win_start", "win_end", "n")


def late_event_audit(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Every landed JSON event labelled on time or late in arrival order."""
    return lateness.late_events(app_events(spark, tables_dir, LATENESS_COLUMNS), size)


def screen_late_event_audit(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Every positional event labelled on time or late in arrival order."""
    return lateness.late_events(screen_events(spark, tables_dir, LATENESS_COLUMNS), size)


def late_rows_by_partition(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Rows, late rows and the largest lag per log partition."""
    return lateness.late_rows_by_partition(app_events(spark, tables_dir, LATENESS_COLUMNS), size)


def page_uv_leaderboard(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per window of the JSON log, every page by exact UV (one list per window)."""
    return ranking.uv_leaderboard(traffic.page_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size))


def screen_uv_leaderboard(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per window of the positional log, every page by exact UV."""
    return ranking.uv_leaderboard(traffic.page_uv(screen_events(spark, tables_dir, SCREEN_TRAFFIC_COLUMNS), size, page="page"))


def screen_pv_leaderboard(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per window of the positional log, every page by page views."""
    return ranking.pv_leaderboard(traffic.page_pv(screen_events(spark, tables_dir, SCREEN_TRAFFIC_COLUMNS), size, page="page"))


def render_report(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each window's positional UV leaderboard as one text line, local end times."""
    return reports.render_report(screen_uv_leaderboard(spark, tables_dir), zone)


def export_page_counts(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, max_actions: int = 1
) -> DataFrame:
    """Page-view counts per page and 5-second window as bulk-index documents.

    The documents are written as newline-delimited bulk requests of at most
    ``max_actions`` documents each to ``output_path`` (default: a new run
    folder); the documents are returned.
    """
    docs = page_count_documents(traffic.page_pv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), "5 seconds"))
    export_documents(docs, output_path or run_folder(spark, "page-count-documents"), max_actions=max_actions)
    return docs


def page_pv_uv(spark: SparkSession, tables_dir: str, size: str = "5 seconds") -> DataFrame:
    """PV and UV per page and window in one aggregation."""
    return traffic.page_pv_uv(app_events(spark, tables_dir, TRAFFIC_COLUMNS), size)
