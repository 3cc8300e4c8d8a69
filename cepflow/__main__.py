"""Command line: run the main jobs on the active (or a new) Spark session.

    python -m cepflow postal-table  --tables DIR --output DIR [--mode compat] [--parts]
    python -m cepflow archives      --archives DIR --output DIR [--mode compat] [--parts]
    python -m cepflow extracts      --tables DIR --output DIR [--parts]

``postal-table`` reads the three record tables (Parquet) in ``--tables``;
``archives`` reads the release ZIPs stored under ``--archives``; ``extracts``
reads the ``extract_files`` table in ``--tables``.  With spark-submit the
session's own settings apply; run on its own, a local session is built.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layouts import POSTAL_COLUMNS
from .plans import archives, extracts
from .plans.postal import build_postal_table
from .session import local_session
from .sources import storage, tables
from .sources.sink import write_delimited


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or local_session()


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run one job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m cepflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("postal-table", help="record tables to one ';'-separated postal table")
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--mode", choices=["clean", "compat"], default="clean")
    p.add_argument("--parts", action="store_true", help="write parts in parallel")
    a = sub.add_parser("archives", help="stored release ZIPs to one table per archive")
    a.add_argument("--archives", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--mode", choices=["clean", "compat"], default="clean")
    a.add_argument("--parts", action="store_true", help="write parts in parallel")
    e = sub.add_parser("extracts", help="stored extract files to one table per extract")
    e.add_argument("--tables", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--parts", action="store_true", help="write parts in parallel")
    args = parser.parse_args(argv)

    spark = _session()
    if args.job == "postal-table":
        postal = build_postal_table(tables.streets(spark, args.tables),
                                    tables.neighbourhoods(spark, args.tables),
                                    tables.localities(spark, args.tables), mode=args.mode)
        write_delimited(postal, args.output, columns=POSTAL_COLUMNS, single_file=not args.parts)
        return 0
    if args.job == "archives":
        stored = archives.stored_package_files(storage.list_stored_files(spark, args.archives, glob="*.zip"))
        run = archives.write_archive_tables(stored, args.output, mode=args.mode, single_file=not args.parts)
        return _report(run.problems, "archive", "status", f"{args.output}/problems")
    run = extracts.write_extract_postal_tables(spark, args.tables, args.output,
                                               single_file=not args.parts)
    run.problems.withColumn("status", F.lit("incomplete")).write.mode("overwrite").parquet(f"{args.output}/problems")
    return _report(spark.read.parquet(f"{args.output}/problems"), "extract", "status", f"{args.output}/problems")


def _report(problems: DataFrame, name: str, status: str, folder: str, shown: int = 20) -> int:
    """Print how many releases were skipped and the first of them; the exit status."""
    skipped = problems.count()
    for row in problems.orderBy(name).limit(shown).collect():
        print(f"skipped {row[name]}: {row[status]}", file=sys.stderr)
    if skipped > shown:
        print(f"{skipped} skipped in all; see {folder}", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
