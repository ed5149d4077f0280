"""Command-line entry for scheduled runs, for ``spark-submit`` or ``python -m``.

    python -m pricelens.plans run --tables <folder> --out <root> [--skip-analysis]
    python -m pricelens.plans reanalyse --out <root>

``run`` loads the listing table of ``--tables``, cleans, validates, matches
and (unless skipped) analyses it, writing every layer under a new run id
below ``--out``. ``reanalyse`` recomputes all metrics from the newest
stored layers below ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pricelens.plans import runs
from pricelens.sources.crawl_files import load_raw_listings
from pricelens.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelens.plans", description="Retail price analytics runs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="load, clean, validate, match and analyse")
    run.add_argument("--tables", required=True, help="folder holding listings.parquet")
    run.add_argument("--out", required=True, help="root folder for the run's layers")
    run.add_argument("--skip-analysis", action="store_true", help="stop after matching")
    again = sub.add_parser("reanalyse", help="recompute metrics from the newest stored layers")
    again.add_argument("--out", required=True, help="root folder holding the stored layers")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("pricelens").getOrCreate()
    if args.command == "run":
        raw = load_raw_listings(read_table(spark, args.tables, "listings"))
        written = runs.full_price_run(raw, args.out, skip_analysis=args.skip_analysis)
    else:
        written = runs.reanalyse_latest(spark, args.out)
    for row in written.collect():
        print(f"{row.table_name}\t{row.rows}")


if __name__ == "__main__":
    main()
