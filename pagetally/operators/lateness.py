"""Event-time disorder audits: which rows a zero-delay stream would drop.

A row is late when its window end is at or before the greatest event time of
the rows before it (lower offset) in its log partition: a zero-delay
watermark has already closed its window. That needs a running maximum in
offset order per log partition. A log partition can be arbitrarily large, so
the scan is split into offset chunks of bounded size:

1. the maximum event time of every (partition, chunk) is one grouped
   aggregate;
2. the exclusive running maximum over those chunk maxima gives each chunk
   the maximum of everything before it (one row per chunk, so the window
   over it is small: rows / chunk_size);
3. inside a chunk, a window ordered by offset adds the rows before it in the
   same chunk.

No task ever holds more than one chunk, however hot a partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK_OFFSETS = 1 << 20


def previous_max_event_time(
    events: DataFrame, chunk_offsets: int = DEFAULT_CHUNK_OFFSETS, time_col: str = "event_time"
) -> DataFrame:
    """Adds ``prev_max``: the greatest event time among lower offsets of the
    same (topic, partition); NULL for a partition's first row."""
    chunked = events.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)))
    chunk_max = chunked.groupBy("topic", "partition", "_chunk").agg(F.max(time_col).alias("_cmax"))
    before = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = chunk_max.select(
        "topic", "partition", "_chunk", F.max("_cmax").over(before).alias("_carry")
    )
    in_chunk = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        chunked.withColumn("_inner", F.max(time_col).over(in_chunk))
        .join(carry, ["topic", "partition", "_chunk"])
        .withColumn("prev_max", F.greatest("_inner", "_carry"))
        .drop("_chunk", "_inner", "_carry")
    )


def late_events(
    events: DataFrame, size: str = "5 seconds", chunk_offsets: int = DEFAULT_CHUNK_OFFSETS
) -> DataFrame:
    """Label every event on time or late in arrival (offset) order.

    Columns: topic, partition, offset, event_time, window_end, late.
    """
    return _audit(events, size, chunk_offsets).select(
        "topic", "partition", "offset", "event_time", "window_end", "late"
    )


def _audit(events: DataFrame, size: str, chunk_offsets: int) -> DataFrame:
    base = events.select(
        "topic", "partition", "offset", "event_time", F.window("event_time", size).end.alias("window_end")
    )
    with_prev = previous_max_event_time(base, chunk_offsets)
    return with_prev.withColumn(
        "late", F.coalesce(F.col("window_end") <= F.col("prev_max"), F.lit(False))
    )


def late_rows_by_partition(
    events: DataFrame, size: str = "5 seconds", chunk_offsets: int = DEFAULT_CHUNK_OFFSETS
) -> DataFrame:
    """Per log partition: rows, late rows and the largest lag behind earlier rows.

    max_lag_ms is the greatest (prev_max - event_time) in milliseconds, 0 when
    no row is behind an earlier one. Columns: topic, partition, n_rows,
    n_late, max_lag_ms.
    """
    audited = _audit(events, size, chunk_offsets)
    lag_ms = F.expr("(unix_micros(prev_max) - unix_micros(event_time)) div 1000")
    return audited.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("late")).alias("n_late"),
        F.coalesce(F.max(F.greatest(lag_ms, F.lit(0))), F.lit(0)).cast("bigint").alias("max_lag_ms"),
    )
