"""Command line: run the layer jobs on an existing Spark installation.

    python -m partnerlake land    --inbox DIR --root DIR
    python -m partnerlake silver  --root DIR
    python -m partnerlake gold    --root DIR
    python -m partnerlake refresh --inbox DIR --root DIR
    python -m partnerlake stream  --inbox DIR --root DIR [--poll "1 minute"]

`--root` holds the layers (`bronze/`, `silver/`, `gold/`, `serving/`) and,
for the stream, its checkpoint. Use spark-submit (or a configured session) to
point the jobs at a cluster; `--local N` starts a local session instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from partnerlake.functions.text import UTF8
from partnerlake.plans.bronze import bronze_job
from partnerlake.plans.gold import gold_from_silver
from partnerlake.plans.refresh import Workspace, full_refresh
from partnerlake.plans.silver import ReadOptions, bronze_view, silver_companies, silver_partners
from partnerlake.session import apply_recommended_conf, local_session, qualified_path
from partnerlake.sources.inbox import list_inbox_folder
from partnerlake.streaming.inbox_stream import start_inbox_landing


def _session(local: int | None) -> SparkSession:
    if local:
        return local_session(cores=local, shuffle_partitions=local)
    spark = SparkSession.builder.appName("partnerlake").getOrCreate()
    apply_recommended_conf(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="partnerlake")
    parser.add_argument("command", choices=["land", "silver", "gold", "refresh", "stream"])
    parser.add_argument("--root", required=True, help="folder of the layers")
    parser.add_argument("--inbox", help="folder of the zipped deliveries")
    parser.add_argument("--local", type=int, help="run on a local session with this many cores")
    parser.add_argument("--poll", help="stream trigger interval; without it the stream lands what is there and stops")
    parser.add_argument("--charset", default=UTF8, help="charset of the snapshots, such as ISO-8859-1")
    args = parser.parse_args(argv)
    options = ReadOptions(charset=args.charset)
    spark = _session(args.local)
    ws = Workspace.under(args.root.rstrip("/"))
    if args.command in ("land", "refresh", "stream") and not args.inbox:
        parser.error("--inbox is required for this command")
    if args.command == "land":
        report = bronze_job(spark, list_inbox_folder(spark, args.inbox), qualified_path(spark, args.inbox), ws.bronze)
        report.show(truncate=False)
    elif args.command == "silver":
        view = bronze_view(spark, ws.bronze)
        silver_companies(spark, view, ws.silver, ws.serving, options=options)
        silver_partners(spark, view, ws.silver, ws.serving, options=options)
    elif args.command == "gold":
        gold_from_silver(spark, ws.silver, ws.gold, ws.serving)
    elif args.command == "refresh":
        inbox = qualified_path(spark, args.inbox)
        gold = full_refresh(spark, list_inbox_folder(spark, args.inbox), inbox, ws, options=options)
        print(f"gold_empresas: {gold.count()} rows")
    else:
        query = start_inbox_landing(
            spark,
            args.inbox,
            ws.bronze,
            f"{args.root.rstrip('/')}/checkpoints/inbox",
            available_now=args.poll is None,
            processing_time=args.poll,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
