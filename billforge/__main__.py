"""Command line: close a month, run the scheduled monthly job, validate the institution list.

    spark-submit --py-files billforge.zip billforge/__main__.py run-month --tables DIR --month 2025-06 --root DIR --run-id ID
    python -m billforge close-month --tables DIR --month 2025-06 --root DIR
    python -m billforge validate-institutions --tables DIR

The tables folder holds one Parquet table per billing input. The root is a
folder on the cluster's shared filesystem that keeps closed months, ledger
versions, reports and statements.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from billforge.functions.months import normalize_month


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="billforge")
    sub = ap.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run-month", help="close the month, write reports and statements, publish ledgers")
    close = sub.add_parser("close-month", help="close the month and write its lines and new ledger versions")
    for p in (run, close):
        p.add_argument("--tables", required=True)
        p.add_argument("--files", help="folder with usage, registry, aliases and ledgers as exported files")
        p.add_argument("--month", required=True)
        p.add_argument("--root", required=True)
        p.add_argument("--run-id", help="names the close's outputs; by default the command and the month")
        p.add_argument("--rate", action="append", default=[], metavar="NAME=VALUE", help="use this value for a named rate")
    val = sub.add_parser("validate-institutions", help="fail on any institution list error")
    val.add_argument("--tables", required=True)
    args = ap.parse_args(argv)
    if args.cmd != "validate-institutions" and args.run_id is None:
        args.run_id = f"{args.cmd.split('-')[0]}-{normalize_month(args.month)}"

    spark = SparkSession.builder.appName(f"billforge {args.cmd}").getOrCreate()
    from billforge.operators import checks
    from billforge.plans.close import close_month, opening_tables
    from billforge.plans.run import run_billing_month, run_warnings
    from billforge.plans.store import Workspace
    from billforge.sources.exports import load_exports
    from billforge.sources.tables import load_tables

    files = getattr(args, "files", None)
    tables = load_exports(spark, files, args.tables, args.month) if files else load_tables(spark, args.tables)
    if args.cmd == "validate-institutions":
        problems = checks.validate_institution_list(tables.institutions)
        rows = problems.collect()
        for r in rows:
            print("\t".join("" if v is None else str(v) for v in r))
        return 1 if rows else 0
    rates = dict(given.split("=", 1) for given in args.rate)
    ws = Workspace(spark, args.root)
    if args.cmd == "run-month":
        done = run_billing_month(tables, args.month, args.root, args.run_id, rate_overrides=rates, ledger_files=bool(files))
        for r in done.collect():
            print(f"{r['artifact']}\t{r['rows']}")
        warnings = run_warnings(ws, args.run_id)
    else:
        closed = close_month(opening_tables(tables, ws, args.month)[0], args.month, ws, args.run_id, rate_overrides=rates)
        print(f"closed {closed.month}: {closed.lines.count()} lines")
        warnings = closed.warnings
    for name, found in warnings.items():
        for r in found.toLocalIterator():
            print(f"warning: {name}: {r.asDict()}", file=sys.stderr)
    for month in ws.ledgers().outdated():
        print(f"warning: {month} was closed from ledgers that were replaced since; replay from it", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())
