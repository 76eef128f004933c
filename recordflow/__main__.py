"""Run one job from the command line (also usable as a ``spark-submit`` script).

    python -m recordflow JOB DATA_DIR [--out FOLDER] [--show N]

JOB is one of the names printed by ``python -m recordflow --list``. Jobs that
write files write under ``--out`` (or under ``spark.checkpoint.dir``); the
returned table is written as Parquet to ``--result`` when given, and the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from recordflow.plans import archives, blocks, enrich, logfiles, models, users, visits
from recordflow.session import build_session

MODULES = (enrich, visits, users, logfiles, archives, models, blocks)
# Functions of (spark, data_dir) that only load inputs for the jobs.
INPUT_LOADERS = {"listed_files", "mixed_lines", "stored_records"}


def jobs() -> dict:
    """Every public job function of (spark, data_dir, ...) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in INPUT_LOADERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="output folder for jobs that write files")
    parser.add_argument("--result", help="write the returned table here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    fn = registry[args.job]
    spark = build_session()
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
