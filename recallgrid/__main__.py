"""Run one job from the command line and write its result.

    python -m recallgrid hazard_by_type /data/recall --out /data/out/hazard --format parquet
    python -m recallgrid etl_run /data/recall --store /data/store

Jobs are the functions of ``recallgrid.plans.jobs``; ``--store`` is passed
to jobs that write to a store.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recallgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result (default: show it)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--store", help="store folder for jobs that write")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.store and "store_root" in inspect.signature(fn).parameters:
        kwargs["store_root"] = args.store
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
