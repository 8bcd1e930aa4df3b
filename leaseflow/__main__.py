"""Run one query over a folder of tables and write or show its result.

    spark-submit --py-files leaseflow.zip leaseflow/__main__.py payment_queries:late_payment_rate /data/portfolio --out /data/out/late_rate
    python -m leaseflow exposure_queries:risk_scoring_job /data/portfolio --show 20

The query is ``module:function`` inside ``leaseflow.plans`` (or ``streaming.queries:...``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module_name, _, function_name = name.partition(":")
    if not function_name:
        raise SystemExit("give the query as module:function, e.g. payment_queries:late_payment_rate")
    package = "leaseflow" if module_name.startswith("streaming.") else "leaseflow.plans"
    return getattr(importlib.import_module(f"{package}.{module_name}"), function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leaseflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module:function, e.g. payment_queries:late_payment_rate")
    parser.add_argument("folder", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"leaseflow {args.query}").getOrCreate()
    result = resolve(args.query)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
