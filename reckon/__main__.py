"""Command line: run a test plan, lint it, or run one ready-made job.

    spark-submit --py-files reckon.zip -m reckon run-plan --tables DIR --work DIR [--batch-id ID]
    python -m reckon lint-plan --tables DIR
    python -m reckon job locations.location_reconcile --tables DIR --output DIR [--format parquet]

Outputs go to new folders (an existing output path is an error); the plan
run writes its verdicts and CSV summary under --work.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from pyspark.sql import SparkSession

from reckon.jobs import plan as plan_jobs
from reckon.sources.writers import write_dataset


def _job(name: str):
    module_name, _, function = name.rpartition(".")
    if not module_name:
        raise SystemExit("name a job as module.function, e.g. locations.location_reconcile")
    module = importlib.import_module(f"reckon.jobs.{module_name}")
    return getattr(module, function)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reckon", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-plan", help="run every enabled test case of the folder's plan")
    run.add_argument("--tables", required=True)
    run.add_argument("--work", required=True)
    run.add_argument("--batch-id", default=None)
    run.add_argument(
        "--connections", default=None,
        help="JSON file mapping connection profile names to JDBC options (never printed)",
    )
    lint = sub.add_parser("lint-plan", help="report what is wrong with each plan row")
    lint.add_argument("--tables", required=True)
    job = sub.add_parser("job", help="run one ready-made job and write its result")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reckon {args.command}").getOrCreate()
    if args.command == "run-plan":
        batch = args.batch_id or plan_jobs.new_batch_id()
        connections = None
        if args.connections:
            with open(args.connections, encoding="utf-8") as handle:
                connections = json.load(handle)
        verdicts = plan_jobs.run_plan(spark, args.tables, batch, args.work, connections=connections)
        failed = verdicts.filter("status = 'fail'").count()
        print(f"batch {batch}: {verdicts.count()} verdicts, {failed} failed; written under {args.work}")
        return 1 if failed else 0
    if args.command == "lint-plan":
        rows = plan_jobs.plan_lint(spark, args.tables).filter("problem IS NOT NULL").collect()
        for r in rows:
            print(f"{r.test_case_id}\t{'enabled' if r.enabled else 'disabled'}\t{r.problem}")
        return 1 if any(r.enabled for r in rows) else 0
    result = _job(args.name)(spark, args.tables)
    write_dataset(result, args.format, args.output)
    print(f"{args.name}: written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
