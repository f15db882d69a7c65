"""Run one job from the command line.

    python -m orderlake JOB TABLES_DIR [--output PATH] [--show N]

JOB is a job name from ``orderlake.plans.jobs`` or ``orderlake.streaming.jobs``
(for example ``refresh_from_landing``); TABLES_DIR holds the input tables as
Parquet. The result is written to PATH as Parquet, or its first N rows are
printed. Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlake.plans import jobs
from orderlake.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m orderlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
