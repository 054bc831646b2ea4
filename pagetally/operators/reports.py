"""Report labelling and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.time import format_in_zone, shift_hours


def local_window_bounds(
    result: DataFrame,
    offset_hours: int = 8,
    start: str = "window_start",
    end: str | None = "window_end",
    start_label: str = "win_start",
    end_label: str = "win_end",
) -> DataFrame:
    """Add window bounds moved by ``offset_hours`` as labels; membership stays UTC."""
    out = result.withColumn(start_label, shift_hours(F.col(start), offset_hours))
    if end is not None:
        out = out.withColumn(end_label, shift_hours(F.col(end), offset_hours))
    return out


def render_report(leaderboard: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """One text line per window listing each page, the window end and the count.

    Each item reads PageViewCount{pageName='P', windowEnd=T, count=N} with T the
    window end in ``zone`` as yyyy-MM-dd HH:mm:ss and 'null' for a NULL page;
    items keep the list order and are joined by ', ' inside brackets.
    Columns: window_end, line.
    """
    end_text = format_in_zone(F.col("window_end"), zone)
    items = F.transform(
        "pages",
        lambda p: F.format_string(
            "PageViewCount{pageName='%s', windowEnd=%s, count=%d}",
            F.coalesce(p["page"], F.lit("null")),
            end_text,
            p["count"],
        ),
    )
    return leaderboard.select(
        "window_end", F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")).alias("line")
    )
