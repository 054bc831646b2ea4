"""Event time, tumbling windows and result sinks shared by batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetally.functions.time import millis_to_timestamp
from pagetally.streaming.runner import start


def with_event_time(events: DataFrame, ms_col: str = "request_time", delay: str | None = "0 seconds") -> DataFrame:
    """Add ``event_time`` from epoch milliseconds and, on streams, a watermark.

    The default zero delay assumes event times ascend: a row whose window
    the watermark has already closed is dropped by later stateful operators.
    """
    out = events.withColumn("event_time", millis_to_timestamp(F.col(ms_col)))
    if delay is not None and out.isStreaming:
        out = out.withWatermark("event_time", delay)
    return out


def tumbling_window(events: DataFrame, time_col: str, size: str, keys: list, aggs: list[Column]) -> DataFrame:
    """Group by an epoch-aligned tumbling window on ``time_col`` and keys.

    Columns: keys..., window_start, window_end, aggregates. On a stream with a
    watermark, append mode writes each window once after it closes.
    """
    agg = events.groupBy(F.window(time_col, size).alias("_w"), *keys).agg(*aggs)
    n_keys = len(keys)
    names = [c for c in agg.columns if c != "_w"]
    return agg.select(
        *names[:n_keys],
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *names[n_keys:],
    )


def tumbling_event_window(events: DataFrame, size: str, keys: list, aggs: list[Column]) -> DataFrame:
    """Keyed tumbling windows on event time."""
    return tumbling_window(events, "event_time", size, keys, aggs)


def tumbling_arrival_window(events: DataFrame, size: str, keys: list, aggs: list[Column]) -> DataFrame:
    """Keyed tumbling windows on arrival (processing) time; the payload's time is ignored."""
    return tumbling_window(events, "arrival_time", size, keys, aggs)


def write_results(
    result: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    checkpoint: str | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Write finished rows: a stream to console, memory or files; a batch to files."""
    if not result.isStreaming:
        result.write.mode("append").format(fmt).save(path)
        return None
    writer = result.writeStream.format(fmt).outputMode(output_mode)
    if path is not None:
        writer = writer.option("path", path)
    if query_name is not None:
        writer = writer.queryName(query_name)
    return start(writer, checkpoint, trigger)
