"""Run one job from the command line.

    python -m kibble JOB --tables FOLDER [--out PATH] [--show N]

JOB is the name of a job function in ``kibble.jobs``, ``kibble.streaming.jobs`` or
``kibble.models`` (for example ``build_dataset_from_tables`` or ``dedup_order_export``).
The result is written as Parquet to ``--out`` or, without it, its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kibble.jobs import analytics, builds, catalog, cities, customers, orders
from kibble.models import anomalies, category_model, payment_model
from kibble.streaming import jobs as streams

MODULES = (catalog, cities, customers, orders, analytics, builds, streams, category_model, payment_model,
           anomalies)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kibble", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kibble {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
