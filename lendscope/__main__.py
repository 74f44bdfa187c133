"""Command line: run one job or the nightly refresh.

    python -m lendscope list
    python -m lendscope run collections_queue --source /data/lending --out /warehouse/queue
    python -m lendscope refresh --source /data/lending --run-dir /warehouse/runs/2025-03-31
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from lendscope.plans import jobs

    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its output as Parquet")
    run.add_argument("name")
    run.add_argument("--source", required=True, help="folder holding the raw tables")
    run.add_argument("--out", required=True, help="where to write the output")
    refresh = sub.add_parser("refresh", help="rebuild everything and run the checks")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--run-dir", required=True)
    refresh.add_argument("--snapshot-date", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"lendscope-{args.command}").getOrCreate()
    if args.command == "run":
        from lendscope.plans import jobs

        df = getattr(jobs, f"{args.name}_job")(spark, args.source)
        df.write.mode("overwrite").parquet(args.out)
        return 0
    from lendscope.plans.refresh import nightly_refresh

    counts = nightly_refresh(spark, args.source, args.run_dir, args.snapshot_date)
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
