"""Command line: run one job over a folder of stored tables and write its result.

    python -m wardstat <job> <data_dir> <output_dir> [--format parquet|csv|noop] [--keep <folder>]

`<job>` is any public function of `wardstat.jobs` (for example `survey_results_fact`,
`data_quality_report` or `daily_drop_refresh`). `--keep` names the lasting folder of the tables
that a job publishes; later runs with the same folder replace them or go on from them. The session is taken from the
environment (`spark-submit` settings or a local session).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardstat import jobs


def job_names() -> list[str]:
    """Public jobs: functions of `wardstat.jobs` taking (spark, data_dir)."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardstat", description="Run a wardstat job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding survey_landing.parquet and the other stored tables")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    parser.add_argument("--keep", help="lasting folder for the tables that the job publishes")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.keep and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} publishes no tables")
    # Batch runs need no web UI.
    spark = (
        SparkSession.builder.appName(f"wardstat-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = job(spark, args.data_dir, **({"output": args.keep} if args.keep else {}))
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "noop":
        writer.format("noop").save()
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
