"""What one visitor did in sequence: sessions, and the exposure before each click.

Both need events in time order per user. A few users send a large share of all events,
so no user's events are ever sorted in one task: events are first folded into time
buckets, and only the buckets of a user are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagetally.operators.clean import EVENT, SCREEN, route_column


def visitor_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each visitor: a pause of ``gap_seconds`` or more starts a new one.

    Two events in one bucket as long as the gap always share a session, so sessions
    follow from each bucket's first and last time; per user, one row per bucket and
    page is ordered. Views are rows with point_type exactly 'screen', clicks all other
    non-NULL ones. Entry and exit page are those of the first and last view, by
    event_time, topic, partition and offset. Columns: user_id, session_start,
    session_end, n_events, n_views, n_clicks, n_pages, entry_page, exit_page.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("event_time")
    view = F.when(F.col("point_type") == F.lit(SCREEN), F.struct("event_time", "topic", "partition", "offset"))
    buckets = events.groupBy("user_id", F.floor(at / F.lit(gap)).alias("bucket"), "category").agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(route_column() == SCREEN).alias("n_views"),
        F.count_if(route_column() == EVENT).alias("n_clicks"),
        F.min(view).alias("first_view"),
        F.max(view).alias("last_view"),
    )
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    before = F.max("last").over(by_time.rangeBetween(Window.unboundedPreceding, -1))
    begins = F.min("first").over(by_time.rangeBetween(0, 0))
    marked = buckets.withColumn("opens", F.when(before.isNull() | (begins - before >= gap), F.col("bucket")))
    session = F.max("opens").over(by_time.rangeBetween(Window.unboundedPreceding, 0))
    sessions = marked.withColumn("session", session).groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_events", "n_views", "n_clicks")],
        F.countDistinct(F.when(F.col("n_views") > 0, F.col("category"))).alias("n_pages"),
        F.min_by("category", "first_view").alias("entry_page"),
        F.max_by("category", "last_view").alias("exit_page"),
    )
    return sessions.drop("session")


def click_attribution(events: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each click with the same user's latest exposure of the same page up to then.

    Exposures within the click's time bucket come from an ordered window over that
    bucket; earlier ones from the last exposure of each bucket before it, one row per
    user, page and bucket. A click without an exposure, or without a page, stays with
    NULLs. ``events`` is read twice; pass a stored table. Columns: topic, partition,
    offset, user_id, page, title, clicked_at, exposed_at, lag_ms.
    """
    rows = events.select(
        "topic", "partition", "offset", "user_id", F.col("category").alias("page"), "title", "event_time",
        route_column().alias("route"),
        F.floor(F.unix_micros("event_time") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    ).where(F.col("route").isNotNull())
    exposure = F.when((F.col("route") == SCREEN) & F.col("page").isNotNull(), F.col("event_time"))

    keys = ["user_id", "page", "bucket"]
    earlier = Window.partitionBy("user_id", "page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.where(F.col("page").isNotNull()).groupBy(*keys).agg(F.max(exposure).alias("last"))
    carried = last.select(*keys, F.max("last").over(earlier).alias("carried")).where(F.col("carried").isNotNull())

    up_to_now = Window.partitionBy(*keys).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    clicks = rows.withColumn("near", F.max(exposure).over(up_to_now)).where(F.col("route") == EVENT)
    found = clicks.join(carried, keys, "left").withColumn("exposed_at", F.coalesce("near", "carried"))
    lag = F.floor((F.unix_micros("event_time") - F.unix_micros("exposed_at")) / F.lit(1000))
    return found.select(
        "topic", "partition", "offset", "user_id", "page", "title", F.col("event_time").alias("clicked_at"),
        "exposed_at", lag.cast("bigint").alias("lag_ms"),
    )


__all__ = ["visitor_sessions", "click_attribution"]
