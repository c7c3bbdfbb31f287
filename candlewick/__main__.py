"""Run one job from the command line and write its result.

    python -m candlewick trend_signals --data /path/to/tables --out /path/to/result [--format parquet]

Jobs are the ``(spark, data_dir)`` functions of ``candlewick.plans``; ``--list`` prints them. Cluster
settings (master, ``spark.checkpoint.dir``, connector jars) come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans import price_jobs, screen_jobs, stream_jobs, topic_jobs

MODULES = (price_jobs, topic_jobs, screen_jobs, stream_jobs)


def jobs() -> dict:
    """Public functions of the plan modules that run with just (spark, data_dir) and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = (all(p.default is not inspect.Parameter.empty for p in params[2:])
                        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m candlewick", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    spark = SparkSession.builder.appName(f"candlewick-{args.job}").getOrCreate()
    available[args.job](spark, args.data).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
