"""Run a named job and write its result.

    python -m tidewell list
    python -m tidewell run <job> <tables_dir> <output_dir> [--format parquet|csv|json]
"""

from __future__ import annotations

import argparse
import sys

from tidewell.plans.jobs import JOBS
from tidewell.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewell")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("output_dir")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = local_session(cores=args.cores)
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
