"""Row filters and routing over landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import has_visible_char

SCREEN = "screen"
EVENT = "event"


def drop_anonymous(events: DataFrame, user: str = "user_id") -> DataFrame:
    """Drop rows whose user id is NULL, empty or only white space.

    Kept ids are not trimmed; a lone no-break space counts as visible.
    """
    return events.filter(has_visible_char(F.col(user)))


def route_column(point_type: str = "point_type"):
    """'screen' for exactly 'screen', 'event' for any other non-NULL value, else NULL."""
    pt = F.col(point_type)
    return F.when(pt == F.lit(SCREEN), F.lit(SCREEN)).when(pt.isNotNull(), F.lit(EVENT))


def route_events(events: DataFrame, point_type: str = "point_type") -> DataFrame:
    """Label each event as a page exposure ('screen') or a click ('event')."""
    return events.withColumn("route", route_column(point_type))


def select_route(events: DataFrame, route: str, point_type: str = "point_type") -> DataFrame:
    """Rows of one branch. Filters on point_type directly so Parquet scans can
    push the predicate down; NULL point types fall in neither branch."""
    pt = F.col(point_type)
    if route == SCREEN:
        return events.filter(pt == F.lit(SCREEN))
    return events.filter(pt.isNotNull() & (pt != F.lit(SCREEN)))


def write_routes(labelled: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write labelled rows to a folder split by route; NULL routes go nowhere."""
    (
        labelled.filter(F.col("route").isNotNull())
        .write.mode(mode)
        .partitionBy("route")
        .parquet(path)
    )
