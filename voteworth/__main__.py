"""Run one analysis from the command line.

    python -m voteworth <analysis> <table folder> [--out <folder>] [--format parquet|csv|json]
    spark-submit voteworth/__main__.py <analysis> <table folder> --out <folder>

Without ``--out`` the first rows are printed. ``--output`` names the folder where a job
that writes tables or reports puts them; a further run replaces them. The analyses are the public
functions of ``voteworth.plans.runs``; ``python -m voteworth --list`` names
them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from voteworth.plans import runs
from voteworth.sources.versions import exists


def analyses() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voteworth", description="Run one review analysis on Spark.")
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding reviews.parquet, product_meta.parquet, ...")
    parser.add_argument("--out", help="write the result to this new folder instead of printing it")
    parser.add_argument("--output", help="folder for the tables and reports of a job that writes them")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    known = analyses()
    if args.list:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.analysis not in known or not args.folder:
        parser.error("give an analysis name (see --list) and a table folder")
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(known[args.analysis]).parameters:
        parser.error(f"{args.analysis} writes no tables or reports; use --out for its result")
    spark = SparkSession.builder.appName(f"voteworth {args.analysis}").getOrCreate()
    if args.out and exists(spark, args.out):
        parser.error(f"{args.out} already exists; results are never written over existing files")
    result = known[args.analysis](spark, args.folder, **options)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
