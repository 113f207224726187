"""Command line for the refresh jobs.

    python -m edusignal refresh --raw RAW_ROOT --layers LAYER_ROOT [--stage all|silver|gold]
                                [--raw-format parquet|csv] [--single-line] [--gold GOLD_ROOT]
    python -m edusignal silver --raw RAW_ROOT --layers LAYER_ROOT [--dataset all|leads|learning|sales]
                               [--format parquet|csv]
    python -m edusignal export --raw RAW_ROOT --export EXPORT_ROOT

Submit it with ``spark-submit`` (or run it where ``pyspark`` can start a session);
the session's own settings (master, ``spark.checkpoint.dir`` ...) are used as given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from edusignal.plans import refresh
from edusignal.plans.refresh import OUTPUT_FORMATS, STAGES


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="edusignal", description="Refresh the Silver and Gold layers.")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("refresh", help="Silver for all datasets, then Gold")
    full.add_argument("--raw", help="folder of the raw tables; not needed for --stage gold")
    full.add_argument("--raw-format", choices=("parquet", "csv"), default="parquet")
    full.add_argument("--single-line", action="store_true", help="CSV values hold no line breaks, so files can be split")
    full.add_argument("--layers", required=True)
    full.add_argument("--gold", help="folder of the Gold table, if not that of the Silver tables")
    full.add_argument("--stage", choices=STAGES, default="all")
    silver = sub.add_parser("silver", help="one or all Silver tables")
    silver.add_argument("--raw", required=True)
    silver.add_argument("--layers", required=True)
    silver.add_argument("--dataset", choices=("all", "leads", "learning", "sales"), default="all")
    silver.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    export = sub.add_parser("export", help="header-CSV export of the Silver tables")
    export.add_argument("--raw", required=True)
    export.add_argument("--export", required=True)
    args = parser.parse_args(argv)
    if args.command == "refresh" and args.stage != "gold" and not args.raw:
        parser.error("--raw is required unless --stage is gold")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"edusignal-{args.command}").getOrCreate()
    if args.command == "refresh":
        report = refresh.full_refresh(spark, args.raw, args.layers, args.stage, args.raw_format, not args.single_line,
                                      args.gold)
    elif args.command == "silver":
        report = refresh.silver_layer_refresh(spark, args.raw, args.layers, args.dataset, args.format)
    else:
        report = refresh.silver_csv_export(spark, args.raw, args.export)
    for row in report.collect():
        print(f"{row[0]}: {row[1]} rows")


if __name__ == "__main__":
    main()
