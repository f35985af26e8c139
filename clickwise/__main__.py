"""Run one job from the command line and store its result.

    python -m clickwise warehouse.category_performance /data/shop /out/category_performance
    python -m clickwise lake.hourly_warehouse_load /data/shop /out/facts --master local[8]

The job name is ``<plans module>.<function>``; the result is written as
Parquet (or CSV) to the output folder. Set ``--checkpoint-dir`` to the shared
folder for job tables when the cluster configuration does not name one.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("warehouse", "messages", "features", "lake", "model", "changes", "telemetry")


def resolve(job: str):
    module_name, _, function = job.partition(".")
    if module_name not in PLAN_MODULES or not function:
        raise SystemExit(f"job must be <module>.<function> with module in {PLAN_MODULES}")
    module = importlib.import_module(f"clickwise.plans.{module_name}")
    fn = getattr(module, function, None)
    if fn is None or function.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown job {job}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, e.g. warehouse.category_performance")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for job tables, if the session names none")
    args = parser.parse_args(argv)

    from clickwise.session import build_session

    job = resolve(args.job)
    spark = build_session(app_name=f"clickwise {args.job}", master=args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.base_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
