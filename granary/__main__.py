"""Command line: ``python -m granary run JOB --tables DIR --out DIR`` or ``python -m granary list``."""

from __future__ import annotations

import argparse
import json

from granary.jobs import JOBS
from granary.session import cluster_session, ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="granary")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="folder for the job's output (must be new)")
    run.add_argument("--cores", type=int, default=8, help="local cores when no cluster master is set")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job, such as servers=host:9092")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:22s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = cluster_session(local_cores=args.cores)
    ensure_checkpoint_dir(spark, f"{args.out}/_checkpoints")
    print(json.dumps(JOBS[args.job](spark, args.tables, args.out, **dict(s.split("=", 1) for s in args.set)), default=str))


if __name__ == "__main__":
    main()
