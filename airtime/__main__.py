"""Command line: run the daily job or any named query over a data folder.

    python -m airtime list
    python -m airtime query NAME --data DIR [--show N] [--out DIR]
    python -m airtime daily --data DIR [--severe-limit N] [--master local[8]]

``daily`` runs the whole day (processing, overlaps, dimension load and gate)
and exits with status 1 when a gate check fails, after the outputs are written.
"""

from __future__ import annotations

import argparse
import sys

from airtime.operators.quality import QualityCheckFailed


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="airtime")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    q.add_argument("--master")
    d = sub.add_parser("daily")
    d.add_argument("--data", required=True)
    d.add_argument("--out")
    d.add_argument("--severe-limit", type=float, default=1.0)
    d.add_argument("--master")
    args = parser.parse_args(argv)

    from airtime.plans.catalog import QUERIES
    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from airtime.session import build_session
    spark = build_session(master=args.master)
    if args.command == "query":
        df = QUERIES[args.name](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    from airtime.plans.daily import daily_quality_run
    try:
        verdicts = daily_quality_run(spark, args.data, args.severe_limit, args.out, enforce=True)
        verdicts.show(truncate=False)
    except QualityCheckFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
