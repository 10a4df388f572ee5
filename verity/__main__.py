"""Run one job from the command line.

    python -m verity <job> (--source DIR | --database NAME) [--param name=value ...] [--output PATH] [--show N]
    python -m verity --list

``<job>`` is any job of ``verity.jobs`` (for example ``extended_daily_run``,
``backfill_daily_runs`` or ``volume_drop``). Parameters are passed to the job
as keyword arguments. With ``--output`` the result is written as Parquet (the
path must not exist yet); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from verity.jobs import checks, config, drift, gates, history, items, suites, targets, volume

MODULES = [checks, config, suites, history, volume, items, gates, targets, drift]


def available_jobs() -> dict:
    """Every function of the job modules taking ``(spark, source_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def parse_params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        try:
            params[key] = float(value) if "." in value else int(value)
        except ValueError:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m verity", description="Run one verity job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--source", help="folder holding <table>.parquet per table")
    parser.add_argument("--database", help="read tables of the session's catalogs instead; this database holds the control tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:30s} {doc}")
        return 0
    if args.job not in jobs or not (args.source or args.database):
        parser.error("give a known job and --source or --database")

    from verity.session import build_session
    from verity.sources.tables import SessionCatalog

    spark = build_session(app_name=f"verity-{args.job}", master=args.master)
    source = SessionCatalog(spark, args.database) if args.database else args.source
    result = jobs[args.job](spark, source, **parse_params(args.param))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
