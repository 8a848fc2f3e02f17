"""Run one job from the command line.

    python -m quotelake JOB FOLDER [--target PATH] [--out PATH] [--show N] [--master URL]

JOB is any job of ``quotelake.plans`` (for example ``land_bronze`` or
``load_scd2_runs``); FOLDER holds the quote tables.  The result is written
as Parquet to ``--out`` when given, else its first rows are printed.
Landing and load jobs build on what earlier runs left in ``--target``.
``python -m quotelake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quotelake.plans import bronze, dimensions, ingest, publishing, run, schedule, streams
from quotelake.session import build_session

_MODULES = [ingest, bronze, dimensions, publishing, run, streams]


def jobs() -> dict:
    """Every public job function ``(spark, folder)`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelake", description="Run one quote-lake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--target")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder; known jobs: {', '.join(sorted(registry))}")
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no target")
    spark = build_session(master=args.master, app_name=f"quotelake-{args.job}")
    result = registry[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
