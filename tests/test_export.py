import glob
import json
import os

from pyspark.sql import functions as F

from pagetally.operators import export
from pagetally.operators.clean import route_events, write_routes
from pagetally.plans import ingest, traffic


def read_docs(path):
    docs = []
    for f in glob.glob(os.path.join(path, "run=*", "part-*")):
        lines = open(f, encoding="utf-8").read().splitlines()
        assert len(lines) % 2 == 0 and len(lines) // 2 <= 3
        for action, source in zip(lines[0::2], lines[1::2]):
            docs.append((json.loads(action)["index"]["_id"], json.loads(source)))
    return docs


def test_bulk_files_and_rerun_replaces(spark, tables, scratch):
    out = os.path.join(scratch, "docs")
    first = traffic.export_page_counts(spark, tables, out, max_actions=3)
    ids = [r.doc_id for r in first.collect()]
    assert len(ids) == len(set(ids))
    docs = read_docs(out)
    traffic.export_page_counts(spark, tables, out, max_actions=3)
    assert sorted(d[0] for d in read_docs(out)) == sorted(d[0] for d in docs) == sorted(ids)
    assert all(d[1]["window_end"].endswith("Z") for d in docs)
    pv = {(r.page, r.window_end): r.pv for r in traffic.page_pv(spark, tables).collect()}
    assert sorted(r["count"] for r in first.collect()) == sorted(pv.values())


def test_an_export_writes_its_bulk_requests_and_no_other_files(spark, scratch):
    documents = spark.range(50).selectExpr("cast(id as string) doc_id", "'a b' page", "timestamp_seconds(id) window_end", "id count")
    out = os.path.join(scratch, "a folder")
    export.export_documents(documents, out)
    assert len(os.listdir(os.path.join(out, "run=0"))) == 50
    export.export_documents(documents.withColumn("count", F.expr("if(count < 3, -1L, count)")), out)
    assert len(os.listdir(os.path.join(out, "run=1"))) == 3
    assert export.exported_documents(spark, out).count() == 50


def test_routes_written_split(spark, tables, scratch):
    events = ingest.land_app_log(spark, tables)
    out = os.path.join(scratch, "routes")
    write_routes(route_events(events), out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "route=*"))) == ["route=event", "route=screen"]
    written = spark.read.parquet(out).count()
    assert written == events.filter("point_type IS NOT NULL").count()


def test_written_log_records_land_again(spark, tables, scratch):
    from pagetally.operators.ingest import ingest_json_events
    from pagetally.schemas import EVENT_FIELDS

    events = ingest.land_app_log(spark, tables)
    path = os.path.join(scratch, "published")
    export.write_log_records(export.publish_events(events), path)
    records = spark.read.parquet(path).select(
        "key",
        F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    relanded = ingest_json_events(records).select(*EVENT_FIELDS)
    assert relanded.count() == events.count()
