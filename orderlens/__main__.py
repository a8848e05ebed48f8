"""Run one job from the command line.

    python -m orderlens region_on_time /data/landing            # print the result
    python -m orderlens fact_sales /data/landing --out /data/out  # write it as Parquet
    python -m orderlens --list                                    # list the jobs

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
``spark.checkpoint.dir`` and other settings come from ``spark-submit`` or the
Spark defaults file.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from orderlens import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description="Run an orderlens job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("give a job name and the folder of landed tables")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlens {args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
