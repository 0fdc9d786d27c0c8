"""Command line: run a ready-made job over a folder of tables and export its result.

    python -m cohortlab list
    python -m cohortlab run monthly_composition --tables /data/warehouse --out /data/reports --format csv json
    python -m cohortlab run find_ids --tables /data/warehouse --show 20

``run`` writes the result under ``<out>/<job>_<yyyyMMdd_HHmmss>.<format>``
(folders of part files) and prints what it wrote; ``--show`` prints the
first rows instead of (or as well as) writing.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans import activity_reports, event_reports, export_jobs, log_jobs, model_jobs
from cohortlab.sinks.files import export_result

Job = Callable[[SparkSession, str], DataFrame]


def _jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (activity_reports, event_reports, model_jobs, log_jobs, export_jobs):
        for name in dir(module):
            obj = getattr(module, name)
            if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == module.__name__:
                code = getattr(obj, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs[name] = obj
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="folder to write the result under")
    run.add_argument("--format", nargs="+", default=["csv"], help="csv, tsv, txt or json")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"cohortlab-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    if args.out:
        for record in export_result(result, args.out, args.job, args.format):
            print(f"{record.format}\t{record.status}\t{record.rows}\t{record.path or ''}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
