"""Run one job from the command line and write its result as Parquet.

    python -m tabwright listings.top_hosts /data/tables /data/out/top_hosts

The job is named as ``<module>.<function>`` inside ``tabwright.plans``; it receives the folder
holding ``<table>.parquet`` files. Spark settings come from the usual ``spark-submit`` or
``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or function.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    try:
        plans = importlib.import_module(f"tabwright.plans.{module}")
    except ModuleNotFoundError:
        raise SystemExit(f"no module {module!r} in tabwright.plans") from None
    job = getattr(plans, function, None)
    if not callable(job):
        raise SystemExit(f"no job {name!r} in tabwright.plans")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabwright", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, for example listings.top_hosts")
    parser.add_argument("base_dir", help="folder with the <table>.parquet inputs")
    parser.add_argument("out", help="folder to write the result to, as Parquet")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tabwright {args.job}").getOrCreate()
    job(spark, args.base_dir).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
