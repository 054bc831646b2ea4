"""Page and slot traffic: page views (PV) and exact unique visitors (UV).

All counts group by an epoch-aligned tumbling window. A group with no rows
yields no row. UV counts distinct non-NULL user ids as exact text. The single
distinct aggregate plans as a two-level hash aggregation (partial on
(keys, user), then on keys), so a hot page is spread over its users before
the final shuffle and a hot user collapses to one row per group map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetally.functions.time import utc_day
from pagetally.operators.clean import EVENT, SCREEN, route_column, select_route


def _windowed(events: DataFrame, size: str, time_col: str, keys: list) -> DataFrame:
    return events.groupBy(F.window(time_col, size).alias("_w"), *keys)


def _flatten(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *metrics,
    )


def page_pv(events: DataFrame, size: str = "5 seconds", page: str = "category") -> DataFrame:
    """Page views per page and window over rows with point_type exactly 'screen'.

    Columns: page, window_start, window_end, pv.
    """
    screens = select_route(events, SCREEN)
    agg = _windowed(screens, size, "event_time", [F.col(page).alias("page")]).agg(
        F.count(F.lit(1)).alias("pv")
    )
    return _flatten(agg, ["page"], ["pv"])


def page_uv(events: DataFrame, size: str = "5 seconds", page: str = "category") -> DataFrame:
    """Exact unique visitors per page and window over 'screen' rows.

    Columns: page, window_start, window_end, uv.
    """
    screens = select_route(events, SCREEN)
    agg = _windowed(screens, size, "event_time", [F.col(page).alias("page")]).agg(
        F.countDistinct("user_id").alias("uv")
    )
    return _flatten(agg, ["page"], ["uv"])


def page_pv_uv(events: DataFrame, size: str = "5 seconds", page: str = "category") -> DataFrame:
    """PV and UV per page and window in one aggregation.

    Columns: page, window_start, window_end, pv, uv.
    """
    screens = select_route(events, SCREEN)
    agg = _windowed(screens, size, "event_time", [F.col(page).alias("page")]).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")
    )
    return _flatten(agg, ["page"], ["pv", "uv"])


def click_slot_pv_uv(
    events: DataFrame, size: str = "5 seconds", page: str = "category", title: str = "title"
) -> DataFrame:
    """Clicks and unique clicking users per slot (page, title) and window.

    Input rows are the 'event' route: point_type not NULL and not 'screen'.
    Columns: page, title, window_start, window_end, pv, uv.
    """
    clicks = select_route(events, EVENT)
    agg = _windowed(
        clicks, size, "event_time", [F.col(page).alias("page"), F.col(title).alias("title")]
    ).agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))
    return _flatten(agg, ["page", "title"], ["pv", "uv"])


def daily_page_pv_uv(events: DataFrame, page: str = "category") -> DataFrame:
    """PV and exact UV per page and UTC calendar day. Columns: page, day, pv, uv."""
    screens = select_route(events, SCREEN)
    return screens.groupBy(F.col(page).alias("page"), utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")
    )


def daily_restatements(events: DataFrame, page: str = "category") -> DataFrame:
    """How each page's daily PV and UV stood at the end of each UTC day of arrival.

    A user counts from the first day on which one of their views arrived. Users are
    folded to one row per day of arrival before anything is ordered. Columns: page,
    day, known_on, new_pv, pv, uv.
    """
    per_user = select_route(events, SCREEN).groupBy(
        F.col(page).alias("page"), utc_day(F.col("event_time")).alias("day"), "user_id",
        utc_day(F.col("arrival_time")).alias("known_on"),
    ).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("known_on").over(Window.partitionBy("page", "day", "user_id"))
    fresh = F.col("user_id").isNotNull() & (F.col("known_on") == F.col("first"))
    per_day = per_user.withColumn("first", first).groupBy("page", "day", "known_on").agg(
        F.sum("n").cast("bigint").alias("new_pv"), F.count_if(fresh).alias("new_uv")
    )
    so_far = Window.partitionBy("page", "day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda column: F.sum(column).over(so_far).cast("bigint")
    return per_day.select("page", "day", "known_on", "new_pv", total("new_pv").alias("pv"), total("new_uv").alias("uv"))


def approx_daily_page_uv(
    events: DataFrame, page: str = "category", rsd: float = 0.01
) -> DataFrame:
    """PV and HyperLogLog++ UV estimate per page and UTC day.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    every estimate far inside a 5% bound. The sketch merges map-side, so the
    shuffle carries one sketch per group and task instead of every user.
    Columns: page, day, pv, uv_approx.
    """
    screens = select_route(events, SCREEN)
    return screens.groupBy(F.col(page).alias("page"), utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_approx"),
    )


def active_users(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Events and exact distinct users per window over all rows.

    Columns: hour_start, n_events, n_users.
    """
    agg = events.groupBy(F.window("event_time", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    )
    return agg.select(F.col("_w.start").alias("hour_start"), "n_events", "n_users")


def approx_active_users(events: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Events and an HLL++ estimate of distinct users per window.

    Columns: hour_start, n_events, n_users_approx.
    """
    agg = events.groupBy(F.window("event_time", size).alias("_w")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx"),
    )
    return agg.select(F.col("_w.start").alias("hour_start"), "n_events", "n_users_approx")


def exposure_click_counts(events: DataFrame, size: str = "1 hour", page: str = "category") -> DataFrame:
    """Per page and window: screen PV/UV and click PV/UV side by side.

    Aggregates once by (page, window, route) with a single distinct count,
    then folds the two routes of each group together; the second step runs
    over the small per-route result. Counts of a missing kind are 0.
    Columns: page, window_start, screen_pv, screen_uv, click_pv, click_uv.
    """
    routed = events.select(
        F.col(page).alias("page"), "event_time", "user_id", route_column().alias("route")
    ).filter(F.col("route").isNotNull())
    per_route = routed.groupBy(F.window("event_time", size).alias("_w"), "page", "route").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")
    )

    def pick(metric: str, route: str):
        return F.sum(F.when(F.col("route") == route, F.col(metric)).otherwise(F.lit(0))).cast("bigint")

    return per_route.groupBy("page", F.col("_w.start").alias("window_start")).agg(
        pick("pv", SCREEN).alias("screen_pv"),
        pick("uv", SCREEN).alias("screen_uv"),
        pick("pv", EVENT).alias("click_pv"),
        pick("uv", EVENT).alias("click_uv"),
    )


def target_action_count(
    events: DataFrame,
    point_type: str = "screen",
    action: str = "recharge",
    size: str = "5 seconds",
    page: str = "category",
) -> DataFrame:
    """Rows matching point_type and action exactly, per page and window.

    Columns: page, window_start, window_end, n.
    """
    kept = events.filter((F.col("point_type") == F.lit(point_type)) & (F.col("action") == F.lit(action)))
    agg = _windowed(kept, size, "event_time", [F.col(page).alias("page")]).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _flatten(agg, ["page"], ["n"])


def window_throughput(declared: DataFrame, size: str = "10 seconds", time_col: str = "arrival_time") -> DataFrame:
    """Records with a non-NULL point_type per window, no key.

    Columns: window_start, window_end, n_points.
    """
    agg = declared.groupBy(F.window(time_col, size).alias("_w")).agg(
        F.count("point_type").alias("n_points")
    )
    return agg.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n_points"
    )


def user_activity(
    declared: DataFrame,
    size: str = "10 seconds",
    users: list[str] | None = None,
    time_col: str = "arrival_time",
) -> DataFrame:
    """Per user name and window: records with a point type and with a title.

    ``users`` keeps only those names (exact text); NULL names appear only when
    it is None. Columns: user_name, window_start, window_end, n_points, n_titles.
    """
    rows = declared if users is None else declared.filter(F.col("user_name").isin(list(users)))
    agg = rows.groupBy("user_name", F.window(time_col, size).alias("_w")).agg(
        F.count("point_type").alias("n_points"), F.count("title").alias("n_titles")
    )
    return agg.select(
        "user_name",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "n_points",
        "n_titles",
    )
