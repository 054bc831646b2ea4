"""Sinks that publish results: events back to a log, page counts to an index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.time import iso_utc_millis
from pagetally.schemas import EVENT_FIELDS
from pagetally.sources.tables import path_exists, path_uri


def publish_events(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Events as log records: key NULL, value a JSON object of every non-NULL
    field as a JSON string, in field order (request_time as decimal text).

    Columns: key (binary), value (string). Landing the output again gives
    back the same field values.
    """
    fields = fields or EVENT_FIELDS
    body = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]))
    return events.select(F.lit(None).cast("binary").alias("key"), body.alias("value"))


def write_log_records(records: DataFrame, path: str | None = None, kafka_options: dict | None = None) -> None:
    """Write (key, value) records to a Kafka topic, or to Parquet files when no
    Kafka options are given; one record per event."""
    if kafka_options:
        records.selectExpr("key", "CAST(value AS BINARY) AS value").write.format("kafka").options(
            **kafka_options
        ).save()
    else:
        records.write.mode("append").parquet(path)


def page_count_documents(counts: DataFrame) -> DataFrame:
    """Page counts as index documents with ids stable across runs.

    doc_id is the SHA-256 of the JSON of (page, window end in ms), so it
    differs between documents (a NULL page and the text 'null' differ) and is
    the same on every run. Columns: doc_id, page, window_end, count.
    """
    key = F.to_json(F.struct(F.col("page").alias("page"), F.unix_millis("window_end").alias("window_end")))
    return counts.select(
        F.sha2(key, 256).alias("doc_id"), "page", "window_end", F.col("pv").cast("bigint").alias("count")
    )


def exported_documents(spark: SparkSession, path: str) -> DataFrame:
    """The newest exported request of each document: doc_id, run, value."""
    start = '{"index":'
    files = spark.read.option("basePath", path).schema("value string, run bigint").option("lineSep", start).text(f"{path}/run=*")
    requests = files.where("value <> ''").select(F.concat(F.lit(start), F.rtrim(F.translate("value", "\r", ""), F.lit("\n"))).alias("value"), "run")
    named = requests.select(F.get_json_object(F.substring_index("value", "\n", 1), "$.index._id").alias("doc_id"), "run", "value")
    return named.groupBy("doc_id").agg(F.max_by(F.struct("run", "value"), "run").alias("r")).select("doc_id", "r.*")


def export_documents(documents: DataFrame, path: str, index: str = "page_counts", max_actions: int = 1) -> None:
    """Write documents as newline-delimited bulk-index requests.

    Every document becomes an 'index' action with its id plus its source. Each file
    holds at most ``max_actions`` documents, one bulk request per file. An export to
    a folder that holds earlier ones adds a folder ``run=<n>`` with the documents that
    are new or differ, so the newest request of an id is always its current document
    (``exported_documents``), and a repeated export adds nothing.
    """
    spark = documents.sparkSession
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index"))
    )
    source = F.to_json(
        F.struct(
            "page",
            iso_utc_millis(F.col("window_end")).alias("window_end"),
            "count",
        ),
        {"timeZone": "UTC"},
    )
    requests = documents.select("doc_id", F.concat_ws("\n", action, source).alias("value"))
    run = 0
    if path_exists(spark, path):
        earlier = exported_documents(spark, path)
        run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
        requests = requests.join(earlier.select("doc_id", "value"), ["doc_id", "value"], "left_anti")
    # A task that runs again gets the same requests in the same order, so it replaces its own files.
    dealt = requests.repartition("doc_id").sortWithinPartitions("doc_id", "value").select(F.col("value").cast("binary"))
    write = partial(_write_requests, f"{path_uri(spark, path)}/run={run}", max_actions)
    dealt.mapInArrow(write, "value binary").write.format("noop").mode("overwrite").save()


def _write_requests(folder: str, max_actions: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one task's requests as files of at most ``max_actions``; yields nothing.

    Spark's text writer takes milliseconds for every file it opens and moves, which is
    most of an export with a file per document.
    """
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    requests = (value for batch in batches for value in batch.column(0).to_pylist())
    for k, first in enumerate(requests):
        name = f"{root}/part-{TaskContext.get().partitionId():05d}-{k:08d}.txt"
        with system.open_output_stream(name, compression=None) as file:
            for request in chain([first], islice(requests, max_actions - 1)):
                file.write(request + b"\n")
    yield from ()
