"""Command line: run one job over a folder of raw tables, or rebuild all marts.

    python -m marketlens list
    python -m marketlens run fct_revenue --source /data/raw --output /data/out/fct_revenue
    python -m marketlens build --source /data/raw --target /warehouse/marts

``run`` writes the job's result as Parquet to ``--output`` (replacing it),
or shows the first rows without one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketlens import jobs

_HELPERS = {"lineage", "raw_tables", "output_folder", "use_utc"}


def job_names() -> list[str]:
    """Names of the runnable jobs: public functions of ``marketlens.jobs``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="where to write the result as Parquet")
    build = commands.add_parser("build", help="rebuild all fifteen marts")
    build.add_argument("--source", required=True)
    build.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"marketlens-{args.command}").getOrCreate()
    if args.command == "build":
        jobs.build_all_marts(spark, args.source, args.target).show(truncate=False)
        return 0
    result = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
