"""Run one forum job from the command line.

    python -m threadfold list
    python -m threadfold most_liked_questions /exports/forum/2027-01-09 --show 10
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/forum \\
        --py-files threadfold.zip threadfold/__main__.py \\
        question_like_counts hdfs:///exports/forum/2027-01-09 \\
        --out hdfs:///reports/like_counts/2027-01-09

Every job reads the export folder it is given and returns a table; ``--out``
writes it as Parquet to a new folder (an existing folder is an error, never
overwritten), ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadfold.plans import jobs, nightly, streams, writes
from threadfold.session import build_session


def available_jobs() -> dict:
    """Every job of the form ``job(spark, root) -> DataFrame``, by name."""
    found = {}
    for module in (jobs, writes, streams, nightly):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(func).parameters) == ["spark", "root"]:
                found[name] = func
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadfold", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("root", nargs="?", help="export folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, func in registry.items():
            summary = (inspect.getdoc(func) or "").split("\n")[0]
            print(f"{name}\t{summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; run 'list' to see the jobs")
    if not args.root:
        parser.error("the export folder is required")

    spark = build_session(master=args.master, app_name=f"threadfold {args.job}")
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
