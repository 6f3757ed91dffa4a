"""Run one job from the command line.

    spark-submit --py-files webhealth.zip webhealth/__main__.py \
        health:dead_communities /data/crawl --out /results/dead --format parquet

``JOB`` is ``module:function`` below ``webhealth.plans`` (or
``streaming.jobs:...``); the function takes ``(spark, data_dir)``.  Without
``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.partition(":")
    if not name:
        raise SystemExit(f"job must look like module:function, got {job!r}")
    package = "webhealth." + (module if module.startswith("streaming") else f"plans.{module}")
    return getattr(importlib.import_module(package), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="webhealth", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function, e.g. health:dead_communities")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"webhealth {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
