"""Run the full refresh from the command line.

    python -m chillgrid --tables /data/tables --out /data/published
    spark-submit --py-files chillgrid.zip chillgrid/__main__.py --landing /data/landing --out /data/published

``--tables`` reads a folder with one Parquet dataset per table, ``--landing`` a
landing zone; both audit the event files first and load only readable ones. The run summary is
printed when the job ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chillgrid.plans import jobs
from chillgrid.session import pin_utc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chillgrid", description="Full refresh of the chillgrid tables")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with one Parquet dataset per input table")
    source.add_argument("--landing", help="landing zone root with raw/, reference/ and _manifest/")
    parser.add_argument("--out", required=True, help="folder that receives the published tables")
    args = parser.parse_args(argv)
    # A batch run needs no live web UI; the event log serves inspection afterwards.
    spark = SparkSession.builder.appName("chillgrid-full-refresh").config("spark.ui.enabled", "false").getOrCreate()
    pin_utc(spark)
    if args.tables:
        summary = jobs.run_from_tables(spark, args.tables, args.out)
    else:
        summary = jobs.run_from_landing_zone(spark, args.landing, args.out)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
