"""Command line: run one job over a data folder and print its first rows.

    python -m marketlens sector_trends /data/market
    zip -r marketlens.zip marketlens
    spark-submit --py-files marketlens.zip marketlens/__main__.py stock_statistics /data/market

``reports_from_csv`` takes the folder of price files, --companies and --output instead.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings
(master, output folder, checkpoint folder) come from spark-submit or
spark-defaults as usual.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    companies, daily, histories, ingest, prices, quality, screening, sectors, shared,
)
from marketlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that runs with a session and a data folder alone."""
    found: dict[str, Job] = {}
    for module in (prices, daily, histories, sectors, companies, ingest, quality, screening, shared):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    for name in ("price_ingest_stream", "one_price_per_day_stream", "stock_statistics_stream",
                 "annual_summary_stream", "sector_trends_stream"):
        found[name] = getattr(streaming, name)
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    names = sorted([*registry, "reports_from_csv"])
    parser.add_argument("job", choices=names, metavar="JOB", help="one of: " + ", ".join(names))
    parser.add_argument("data_dir", help="folder holding quotes.parquet, listings.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--companies", help="folder of company CSV files (reports_from_csv)")
    parser.add_argument("--output", help="folder for the reports (reports_from_csv)")
    args = parser.parse_args(argv)
    from_csv = args.job == "reports_from_csv"
    if from_csv and not (args.companies and args.output):
        parser.error("reports_from_csv needs --companies and --output")
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    if from_csv:
        result = ingest.reports_from_csv(spark, args.data_dir, args.companies, args.output)
    else:
        result = registry[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
