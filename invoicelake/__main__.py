"""Run one job from the command line.

    python -m invoicelake JOB TABLES_DIR [--show N] [--out PATH]
    python -m invoicelake ingest LANDING --database NAME --location PATH
    python -m invoicelake top --database NAME --location PATH
    python -m invoicelake --list

``ingest`` records a landing folder into lasting stores, which it creates if
need be, and ``top`` answers from them, in the same session or a later one.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from invoicelake import jobs
from invoicelake.plans.ingest import ingest_files
from invoicelake.plans.most_bought import most_bought_product
from invoicelake.sources.stores import InvoiceStores

STORE_COMMANDS = ("ingest", "top")


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "new_stores"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m invoicelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--database", help="catalog namespace of lasting stores")
    parser.add_argument("--location", help="folder of lasting stores, shared by all executors")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    lasting = args.job in STORE_COMMANDS
    if lasting and not (args.database and args.location and (args.tables_dir or args.job == "top")):
        parser.error(f"{args.job} needs --database and --location" + ", and a landing folder" * (args.job == "ingest"))
    if not lasting and (args.job not in job_names() or not args.tables_dir):
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"invoicelake-{args.job}").getOrCreate()
    if lasting:
        stores = InvoiceStores(spark, args.database, args.location).create()
        result = ingest_files(spark, args.tables_dir, stores) if args.job == "ingest" else most_bought_product(
            stores.items(), stores.products())
    else:
        result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
