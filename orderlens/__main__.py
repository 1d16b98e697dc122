"""Command line: run one job over a folder of tables and show or write its result.

    python -m orderlens list
    python -m orderlens monthly_revenue /data/marketplace
    python -m orderlens rfm_segments /data/marketplace --out /data/reports/rfm_segments
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session
from orderlens.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an order analytics job.")
    parser.add_argument("job", help="job name, or 'list' to print them")
    parser.add_argument("root", nargs="?", help="folder holding the seven tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show (default 50)")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.job == "list":
        print("\n".join(names))
        return 0
    if args.job not in names or not args.root:
        parser.error(f"unknown job {args.job!r} or missing folder; run 'list' for the jobs")
    spark = build_session(f"orderlens-{args.job}", master=args.master)
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        root, _, name = args.out.rstrip("/").rpartition("/")
        write_table(df, root or ".", name)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
