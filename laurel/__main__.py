"""Command line: run one job over a folder of parquet tables.

    python -m laurel list
    python -m laurel run merit_ranking /data/college --output /data/out/ranking
    python -m laurel run award_count /data/college --show 20

Without --output the result is shown. --master sets a local master (for example local[8]); on a cluster,
submit with spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from laurel import jobs


def job_names() -> list[str]:
    """Public functions of laurel.jobs that take (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="laurel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as parquet (the folder must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    run.add_argument("--master", help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    builder = SparkSession.builder.appName(f"laurel {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
