"""Command line: ``python -m rill list`` or ``python -m rill run JOB ROOT [--out FOLDER] [--show N]``.

``ROOT`` is the folder holding the stored feeds.  ``--out`` writes the job's
result as Parquet to a folder that must not exist yet; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import sys

from rill.jobs import registry
from rill.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the stored feeds")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--master", default=None, help="Spark master; without it the submitted one, or local[*]")
    args = parser.parse_args(argv)
    jobs = registry()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m rill list'")
    spark = build_session(args.master, f"rill-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
