"""Run a job over a folder of tables from the command line.

    python -m riskframe list
    python -m riskframe run <job> <folder> [--output PATH] [--show N] [--master URL]

``run`` writes the job's result as Parquet to ``--output`` when given (the path
must not exist), otherwise prints the first ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect

from riskframe.plans import application_reports, borrower_reports, decision_reports, model_renewal, model_reports
from riskframe.session import build_session

_MODULES = (borrower_reports, model_reports, model_renewal, application_reports, decision_reports)


def available_jobs() -> dict:
    """Public functions of the plans modules that need only (spark, folder)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'python -m riskframe list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
