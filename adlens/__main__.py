"""Command line: run one job over a folder of Parquet tables.

    python -m adlens list
    python -m adlens run area_kpis /data/tables --out /data/reports/area_kpis --master local[8]

Jobs that keep intermediate tables use the session's shared checkpoint
folder (``spark.checkpoint.dir``); pass ``--conf spark.checkpoint.dir=...``
on a cluster.
"""

from __future__ import annotations

import argparse

from adlens.plans.catalog import JOBS
from adlens.session import build_session, sizing_conf


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result to this new Parquet folder (else show a sample)")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    run.add_argument("--input-gb", type=float, default=None,
                     help="approximate input size; sizes scan splits and shuffle partitions")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    conf = sizing_conf(int(args.input_gb * (1 << 30))) if args.input_gb else {}
    conf.update(dict(item.split("=", 1) for item in args.conf))
    spark = build_session(args.master, app_name=f"adlens-{args.job}", **conf)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
