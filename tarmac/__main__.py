"""Command line: ``python -m tarmac <command> ...``.

Commands: ``report``, ``train``, ``ingest``, ``publish``, ``score-table``,
``score``, ``monitor``.
A topic is given as ``kafka://host:port[,host:port]/topic`` or as a folder path
(a file topic).
"""

from __future__ import annotations

import argparse
import sys

from tarmac.operators.model import load_model
from tarmac.plans import ingest, messaging, modeling, reports, streams
from tarmac.session import build_session
from tarmac.sources.topics import FileTopic, KafkaTopic, Topic
from tarmac.streaming import route_counts, scoring

REPORT_MODULES = (reports, modeling, messaging, streams)


def parse_topic(spec: str) -> Topic:
    if spec.startswith("kafka://"):
        servers, _, name = spec[len("kafka://"):].partition("/")
        return KafkaTopic(servers, name)
    return FileTopic(spec)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run a named report over a folder of tables")
    r.add_argument("name")
    r.add_argument("root")
    r.add_argument("--out", help="write the result as Parquet here instead of printing it")

    t = sub.add_parser("train", help="train, save and evaluate the status model")
    t.add_argument("root", nargs="?", help="folder of the flight table; not needed with --url")
    t.add_argument("--url", help="JDBC URL of a database that holds the flight table")
    t.add_argument("--table", default="flight")
    t.add_argument("--property", action="append", default=[], help="JDBC property as name=value")
    t.add_argument("--model", help="folder to keep the model in")
    t.add_argument("--late-positive", action="store_true", help="positive delays mean late")

    i = sub.add_parser("ingest", help="load CSV drop files into a JDBC or Parquet table")
    i.add_argument("--root", required=True)
    i.add_argument("--url", help="JDBC URL; without it --table is a Parquet folder")
    i.add_argument("--table", required=True)
    i.add_argument("--name", default=ingest.DROP_FILE_NAME)
    i.add_argument("--property", action="append", default=[], help="JDBC property as name=value")
    i.add_argument("--connections", type=int, help="database connections at a time, at most")

    pb = sub.add_parser("publish", help="publish the flight table's schedules to a topic")
    pb.add_argument("root", help="folder of the flight table, or of drop files with --files")
    pb.add_argument("--topic", required=True)
    pb.add_argument("--files", action="store_true", help="publish straight from the CSV drop files under root")

    st = sub.add_parser("score-table", help="score every complete row of the flight table")
    st.add_argument("root")
    st.add_argument("--out", required=True, help="new folder for predictions/ and rejects/")

    s = sub.add_parser("score", help="score flight messages as they arrive")
    s.add_argument("root", help="folder of the flight table the model was trained on")
    s.add_argument("--model", help="a saved pipeline folder to use instead of the table's current model")
    s.add_argument("--source", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--rejects", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")

    m = sub.add_parser("monitor", help="running per-route counts of predictions")
    m.add_argument("--source", required=True)
    m.add_argument("--sink", required=True)
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--continuous", action="store_true")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"tarmac-{args.command}")
    trigger = {"processing_time": "10 seconds"} if getattr(args, "continuous", False) else {}
    properties = dict(p.split("=", 1) for p in getattr(args, "property", []))
    if args.command == "report":
        df = find_report(args.name)(spark, args.root)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "train":
        if args.url:
            ingest.train_from_database(spark, args.url, args.table, properties, args.model).show(truncate=False)
        elif args.late_positive:
            modeling.train_delay_model_late_positive(spark, args.root).show(truncate=False)
        else:
            modeling.train_delay_model(spark, args.root).show(truncate=False)
    elif args.command == "ingest":
        if args.url:
            ingest.ingest(spark, args.root, args.url, args.table, args.name, properties, max_connections=args.connections)
        else:
            ingest.ingest_to_parquet(spark, args.root, args.table, args.name)
    elif args.command == "publish":
        if args.files:
            ingest.publish_flight_files(spark, args.root, parse_topic(args.topic))
        else:
            messaging.publish(reports.flights(spark, args.root), parse_topic(args.topic))
    elif args.command == "score-table":
        modeling.score_flight_table(spark, args.root, output=args.out)
    elif args.command == "score":
        model = (load_model(args.model) if args.model
                 else modeling.obtain_status_model(spark, args.root))
        scoring.start_stream_scoring(spark, model, parse_topic(args.source), parse_topic(args.sink),
                                     args.rejects, args.checkpoint, **trigger).awaitTermination()
    elif args.command == "monitor":
        route_counts.start_route_monitor(spark, parse_topic(args.source), parse_topic(args.sink),
                                         args.checkpoint, **trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
