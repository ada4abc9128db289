"""Run a named job from the command line.

    python -m tidemark list
    python -m tidemark run users_cumulated_backfill /data/feeds --out /warehouse/users_cumulated
    python -m tidemark run user_activity_bitmask /data/feeds --show 20

Jobs that write a table take ``--out`` (the table folder); the others can
write their result with ``--save`` as Parquet.  The session comes from
``spark-submit`` / ``spark-defaults.conf`` when run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding the feeds as <name>.parquet")
    run.add_argument("--out", help="table folder for jobs that write one")
    run.add_argument("--save", help="write the returned rows as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {}
    if args.out:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no table; use --save")
        kwargs["out_dir"] = args.out
    result = job(spark, args.tables, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
