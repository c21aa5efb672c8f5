"""Command line: run one job over a data folder and store or show its result.

    python -m tillsight list
    python -m tillsight run revenue_by_category --data /data/sales --out /data/reports/revenue
    python -m tillsight run top_customers --data /data/sales --show 5
    python -m tillsight ingest --csv /data/landing/sales.csv --out /data/sales/clean
    python -m tillsight stream daily_revenue --landing /data/landing --out /data/live/daily \
        --checkpoint /data/checkpoints/daily

``--data`` is a folder with one Parquet table per name (txns.parquet,
export_lines.parquet, shoppers.parquet, products.parquet). Jobs that store
tables of their own need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillsight.plans import ingest, nightly, reports, tables, upsert
from tillsight.streaming import jobs as streaming

STREAMS = {
    "sales_ingest": streaming.start_sales_ingest,
    "daily_revenue": streaming.start_daily_revenue,
    "payment_mode_usage": streaming.start_payment_mode_usage,
    "hourly_revenue": streaming.start_hourly_revenue,
    "reexport_removal": streaming.start_reexport_removal,
}


def jobs() -> dict:
    found = {}
    for module in (reports, tables, ingest, upsert, nightly):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    ingest_files = sub.add_parser("ingest", help="clean CSV files into a Parquet table and print the row counts")
    ingest_files.add_argument("--csv", required=True)
    ingest_files.add_argument("--out", required=True)
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return
    spark = SparkSession.builder.appName(f"tillsight-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "ingest":
        _, audit = ingest.ingest_sales_csv(spark, args.csv, args.out)
        for name, count in ingest.audit_counts(audit).items():
            print(name, count)
        return
    if args.command == "stream":
        source = streaming.sale_stream(spark, args.landing)
        query = STREAMS[args.job](source, args.out, args.checkpoint, once=not args.continuous)
        streaming.run_to_end(query)
        return
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
