"""Command line: run one job or the end-to-end refresh.

    spark-submit --py-files ledgerspark.zip -m ledgerspark list
    python -m ledgerspark run fct_revenue /data/landed --out /data/out/fct_revenue
    python -m ledgerspark refresh /data/landed /data/warehouse --profile history

``run`` writes the job's result as Parquet (or shows the first rows without
``--out``); ``refresh`` lands the saved pages of ``<data_dir>`` and rebuilds
every layer under ``<warehouse>``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerspark.plans import jobs, refresh
from ledgerspark.plans.specs import PROFILES

_HELPERS = {"read_landed", "silver", "gold", "stored_gold", "stored_table", "stored_silver", "gold_run"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job over landed tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    ref = sub.add_parser("refresh", help="ingest, clean, gate and build Gold")
    ref.add_argument("data_dir", help="folder with api_pages.parquet and feed_config.parquet")
    ref.add_argument("warehouse", help="shared folder for the stored tables")
    ref.add_argument("--profile", choices=PROFILES, default="parity")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"ledgerspark-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    counts = refresh.full_refresh(
        spark, args.warehouse, jobs.read_landed(spark, args.data_dir, "api_pages"),
        jobs.read_landed(spark, args.data_dir, "feed_config"), profile=args.profile,
    )
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
