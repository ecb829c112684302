"""Run one job over a folder of tables and write its result as Parquet.

Usage::

    spark-submit --py-files countersign.zip -m countersign delivery_plans.reconcile /data/audit /data/out/reconcile
    python -m countersign log_plans.client_activity /data/audit /tmp/activity --master local[8]

The job is named as ``<plans module>.<function>``; every function in
``countersign.plans`` takes ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import importlib

from countersign.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="countersign", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. delivery_plans.reconcile")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; taken from spark-submit when omitted")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"countersign.plans.{module_name}"), function_name)
    spark = build_session(args.master, f"countersign {args.job}")
    job(spark, args.folder).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
