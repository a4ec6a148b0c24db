"""Command line: run one job over a folder of provider tables and store its result.

    python -m courtside JOB FOLDER OUTPUT [--master local[8]] [--format parquet|csv|show]

``JOB`` is any job of :mod:`courtside.plans.jobs` or :mod:`courtside.streaming.jobs`
(``python -m courtside --list`` prints them).  The result is written with
overwrite, so a rerun replaces it.
"""

from __future__ import annotations

import argparse
import inspect

from courtside.plans import jobs
from courtside.session import build_session
from courtside.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Public job functions taking (spark, folder), by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtside", description="Run a courtside job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder with season_totals, season_advanced, cluster_labels")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.folder or (args.format != "show" and not args.output):
        parser.error("folder and output are required")
    spark = build_session(master=args.master)
    result = known[args.job](spark, args.folder)
    if args.format == "show":
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
