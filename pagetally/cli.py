"""Command-line entry points for the jobs.

Every job takes its source, sink and checkpoint locations and its parameters
as arguments, for example::

    python -m pagetally.cli land --source s3://logs/app_events \\
        --events s3://lake/app_events --quarantine s3://lake/app_rejects \\
        --checkpoint s3://lake/_checkpoints/land_app --format json

``--once`` processes what is available and stops (``availableNow``);
otherwise the query runs with a processing-time trigger until stopped.
Kafka is used when ``--kafka-bootstrap`` is given; the source is then the
topic name.
"""

from __future__ import annotations

import argparse
import json
import sys

from pagetally.session import build_session


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def _kafka(args) -> dict | None:
    if not args.kafka_bootstrap:
        return None
    opts = {"kafka.bootstrap.servers": args.kafka_bootstrap, "subscribe": args.source}
    if args.starting_offsets:
        opts["startingOffsets"] = args.starting_offsets
    if args.starting_timestamp:
        opts["startingTimestamp"] = args.starting_timestamp
    return opts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagetally")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    def common(p, sink=True):
        p.add_argument("--source", required=True)
        if sink:
            p.add_argument("--sink", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true")
        p.add_argument("--every", default="10 seconds")

    def reported(p):
        p.add_argument("--report-seconds", type=int, default=3600, help="closed windows are reported at full steps of this")

    p = sub.add_parser("land", help="land a JSON or positional log; events and rejects")
    p.add_argument("--source", required=True)
    p.add_argument("--events", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--format", choices=["json", "positional"], default="json")
    p.add_argument("--kafka-bootstrap", default=None)
    p.add_argument("--starting-offsets", default=None, help="Kafka startingOffsets JSON or earliest/latest")
    p.add_argument("--starting-timestamp", default=None)
    p.add_argument("--once", action="store_true")
    p.add_argument("--every", default="10 seconds")

    p = sub.add_parser("leaderboard", help="page leaderboard per window over landed events")
    common(p)
    reported(p)
    p.add_argument("--format", choices=["json", "positional"], default="positional")
    p.add_argument("--size", default="5 seconds")
    p.add_argument("--metric", choices=["uv", "pv"], default="uv")

    p = sub.add_parser("page-counts", help="PV/UV per page and closed window")
    common(p)
    reported(p)
    p.add_argument("--size", default="5 seconds")

    p = sub.add_parser("target-count", help="rows matching point type and action per page and window")
    common(p)
    reported(p)
    p.add_argument("--size", default="5 seconds")
    p.add_argument("--offset-hours", type=int, default=8)
    p.add_argument("--point-type", default="screen")
    p.add_argument("--action", default="recharge")

    p = sub.add_parser("keyword-intercept", help="intercept messages against the keyword history")
    common(p)
    p.add_argument("--updates", required=True, help="durable keyword update table (Parquet)")
    p.add_argument("--initial", default="java")

    p = sub.add_parser("publish-features", help="publish feature writes to the expiring hash")
    common(p)
    p.add_argument("--ttl-seconds", type=int, default=600)

    p = sub.add_parser("feature-lifetimes", help="lifetimes of feature keys from streamed writes")
    common(p)
    p.add_argument("--ttl-seconds", type=int, default=600)

    p = sub.add_parser("registered-queries", help="land a JSON log, then run stored, unexpired queries")
    p.add_argument("--source", required=True, help="archived JSON log (Parquet)")
    p.add_argument("--registry", required=True, help="registry change log (Parquet)")
    p.add_argument("--sink", required=True)
    p.add_argument("--as-of-ms", type=int, required=True)

    p = sub.add_parser("spec-reports", help="run the declared reports over a JSON log")
    p.add_argument("--source", required=True, help="JSON log (Parquet archive, or topic with --kafka-bootstrap)")
    p.add_argument("--specs", required=True, help="query spec table (Parquet)")
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", default=None, help="with --stream: one checkpoint folder per spec below it")
    p.add_argument("--stream", action="store_true", help="run every spec as its own streaming query")
    p.add_argument("--kafka-bootstrap", default=None)
    p.add_argument("--starting-offsets", default=None)
    p.add_argument("--starting-timestamp", default=None)
    p.add_argument("--once", action="store_true")
    p.add_argument("--every", default="10 seconds")

    p = sub.add_parser("export-page-counts", help="bulk-index documents of page counts")
    p.add_argument("--source", required=True, help="archived JSON log (Parquet)")
    p.add_argument("--sink", required=True)
    p.add_argument("--max-actions", type=int, default=1)

    p = sub.add_parser("sessions", help="sessions of known users over landed JSON events")
    p.add_argument("--source", required=True, help="folder of landed events")
    p.add_argument("--sink", required=True)
    p.add_argument("--gap-seconds", type=int, default=1800)

    p = sub.add_parser("continuous-sql", help="one SQL statement over the landed events of known users, kept up to date")
    common(p)
    p.add_argument("--sql", default=None, help="statement over the table identified_events")

    p = sub.add_parser("controlled-reports", help="start reports from messages on a control topic")
    common(p)
    p.add_argument("--control", required=True, help="folder of control messages, as log records in Parquet")
    p.add_argument("--kafka-bootstrap", default=None)
    p.add_argument("--starting-offsets", default=None)
    p.add_argument("--starting-timestamp", default=None)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    from pagetally.streaming import jobs, landing, reports

    queries = []
    if args.job == "land":
        queries.append(
            landing.land_log_stream(
                spark, args.source, args.events, args.quarantine, args.checkpoint, args.format,
                _trigger(args), _kafka(args),
            )
        )
    elif args.job == "leaderboard":
        queries.append(jobs.leaderboard_job(spark, args.source, args.sink, args.checkpoint, args.format,
                                            args.size, args.metric, _trigger(args), every=args.report_seconds))
    elif args.job == "page-counts":
        queries.append(jobs.closed_page_counts_job(spark, args.source, args.sink, args.checkpoint, args.size,
                                                   _trigger(args), every=args.report_seconds))
    elif args.job == "target-count":
        queries.append(jobs.target_action_job(spark, args.source, args.sink, args.checkpoint, args.size,
                                              args.offset_hours, args.point_type, args.action,
                                              _trigger(args), every=args.report_seconds))
    elif args.job == "keyword-intercept":
        queries.extend(jobs.keyword_intercept_job(spark, args.source, args.updates, args.sink, args.checkpoint,
                                                  args.initial, _trigger(args)))
    elif args.job == "publish-features":
        queries.append(jobs.feature_publish_job(spark, args.source, args.sink, args.checkpoint, args.ttl_seconds,
                                                _trigger(args)))
    elif args.job == "feature-lifetimes":
        queries.append(jobs.feature_lifetimes_job(spark, args.source, args.sink, args.checkpoint, args.ttl_seconds,
                                                  _trigger(args)))
    elif args.job == "registered-queries":
        from pagetally.operators import registry
        from pagetally.operators.ingest import ingest_json_events
        from pagetally.sources.logs import read_log

        landed_path = f"{args.sink.rstrip('/')}/landed_events"
        ingest_json_events(read_log(spark, args.source)).write.parquet(landed_path)
        compacted = registry.registry_compact(registry.read_registry(spark, args.registry))
        _, report = registry.run_registered_queries(spark, landed_path, compacted, args.as_of_ms, f"{args.sink}/queries")
        print(json.dumps(report.__dict__))
    elif args.job == "spec-reports":
        from pagetally.operators import specs
        from pagetally.schemas import QUERY_SPECS_SCHEMA
        from pagetally.sources.logs import read_log

        spec_list = specs.load_specs(spark.read.schema(QUERY_SPECS_SCHEMA).parquet(args.specs))
        if args.stream:
            started, failed = jobs.spec_report_streams(
                spark, args.source, spec_list, args.sink, args.checkpoint, _trigger(args), _kafka(args)
            )
            print(json.dumps({"started": len(started), "failed": failed}))
            queries.extend(started)
        else:
            declared = f"{args.sink.rstrip('/')}/_declared"
            specs.declare_shared_table(read_log(spark, args.source), spec_list).write.parquet(declared)
            _, report = specs.run_query_specs(spark, declared, spec_list, args.sink)
            print(json.dumps(report.__dict__))
    elif args.job == "export-page-counts":
        from pagetally.operators import export, traffic
        from pagetally.operators.ingest import ingest_json_events
        from pagetally.sources.logs import read_log

        events = ingest_json_events(read_log(spark, args.source), ["category", "point_type", "event_time"])
        export.export_documents(export.page_count_documents(traffic.page_pv(events)), args.sink,
                                max_actions=args.max_actions)
    elif args.job == "sessions":
        from pagetally.operators.clean import drop_anonymous
        from pagetally.operators.journeys import visitor_sessions

        events = spark.read.schema(jobs.landed_schema("json")).parquet(f"{args.source.rstrip('/')}/batch_id=*")
        visitor_sessions(drop_anonymous(events), args.gap_seconds).write.parquet(args.sink)
    elif args.job == "continuous-sql":
        queries.append(reports.continuous_sql_job(spark, args.source, args.sink, args.checkpoint,
                                                  args.sql or reports.NEXT_PAGES_SQL, _trigger(args)))
    elif args.job == "controlled-reports":
        queries.append(reports.controlled_reports_job(spark, args.source, args.control, args.sink, args.checkpoint,
                                                      _trigger(args), _kafka(args)))
    for q in queries:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
