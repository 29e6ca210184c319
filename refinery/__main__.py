"""Command line: `python -m refinery <command> ...` (for spark-submit too)."""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from refinery.plans.refresh import Paths, rebuild_gold, run_if_admitted, run_sales
from refinery.streaming.arrivals import ARRIVAL_SCHEMA, refresh_on_arrival
from refinery.streaming.common import file_stream, run_available


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="refinery")
    sub = parser.add_subparsers(dest="command", required=True)
    refreshes = {
        "refresh": "raw files -> silver -> gold",
        "validated-load": "record verdicts of arrival events, then refresh if one is admitted",
        "stream-refresh": "refresh whenever an admitted arrival event lands",
    }
    for name, text in refreshes.items():
        r = sub.add_parser(name, help=text)
        for option in ("--input", "--silver", "--gold", "--catalog"):
            r.add_argument(option, required=True)
        r.add_argument("--as-of", default=None)
        if name != "refresh":
            r.add_argument("--events", required=True, help="folder of Parquet files with event_id, received_at and payload")
            r.add_argument("--bucket", required=True)
        if name == "validated-load":
            r.add_argument("--verdicts", required=True)
        if name == "stream-refresh":
            r.add_argument("--checkpoint", required=True)
            r.add_argument("--once", action="store_true", help="stop when all waiting events are done")
    g = sub.add_parser("rebuild-gold", help="stored silver -> clustered gold")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    g.add_argument("--as-of", default=None)
    g.add_argument("--target-bytes", type=int, default=134_217_728)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"refinery-{args.command}").getOrCreate()
    if args.command == "rebuild-gold":
        files = rebuild_gold(spark, args.silver, args.gold, args.as_of, target_bytes=args.target_bytes)
        print(json.dumps({"gold_files": files}))
        return
    paths = Paths(args.input, args.silver, args.gold, args.catalog)
    if args.command == "refresh":
        print(json.dumps(run_sales(spark, paths, args.as_of).as_row()))
    elif args.command == "validated-load":
        report, _ = run_if_admitted(spark, spark.read.parquet(args.events), paths, args.bucket, args.verdicts, as_of=args.as_of)
        print(json.dumps(report.as_row()))
    else:
        events = file_stream(spark, args.events, ARRIVAL_SCHEMA)
        run_available(refresh_on_arrival(events, paths, args.checkpoint, args.bucket, as_of=args.as_of, available_now=args.once))


if __name__ == "__main__":
    main()
