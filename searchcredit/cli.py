"""Command line: ``searchcredit report INPUT [--output-dir DIR]``.

Writes ``[YYYY-MM-DD]_SearchKeywordPerformance.tab`` into the output folder
(default: the current folder) and exits non-zero on any failure, such as a
missing input, a file without a required column or a missing output folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

log = logging.getLogger("searchcredit")


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="searchcredit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="write the keyword revenue report of hit files")
    report.add_argument("input", help="hit file or folder of hit files (local path or URI)")
    report.add_argument("--output-dir", default=".", help="existing folder for the report file")
    report.add_argument("--run-date", type=dt.date.fromisoformat, default=None, help="date in the file name")
    report.add_argument("--registry", default=None, help="parquet engine registry (se_domain, query_param)")
    report.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")
    args = parse_args(argv)
    from searchcredit.plans.report_job import run_report_job
    from searchcredit.session import build_session

    spark = build_session("searchcredit-report", master=args.master)
    try:
        registry = spark.read.parquet(args.registry) if args.registry else None
        path, report = run_report_job(spark, args.input, args.output_dir, args.run_date, registry)
    except Exception as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    rows = spark.read.options(sep="\t", header="true").csv(path.replace("[", "\\[").replace("]", "\\]")).count()
    log.info("wrote %d report rows to %s", rows, path)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
