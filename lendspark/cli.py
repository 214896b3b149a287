"""Command line for the loads.

    python -m lendspark.cli refresh --source DIR [--as-of DAY] --daily T --agency T --advisor T
    python -m lendspark.cli backfill-daily --source DIR --first DAY --last DAY --daily T
    python -m lendspark.cli backfill-portfolio --source DIR --first P --last P --agency T --advisor T
    python -m lendspark.cli catch-up --source DIR --daily T --audit A [--as-of DAY]
    python -m lendspark.cli resume-daily --source DIR --first DAY --last DAY --daily T --progress F

`refresh` and `catch-up` take today unless told a day.  Every command exits with status 1
when a load fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from lendspark.plans import catch_up, loads
from lendspark.session import build_session, checkpoint_root
from lendspark.sources import Sources


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lendspark")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name, help_text, *args):
        c = sub.add_parser(name, help=help_text)
        c.add_argument("--source", required=True, help="folder with <table>.parquet per source")
        c.add_argument("--audit", default=None, help="audit table folder")
        for a in args:
            c.add_argument(f"--{a}", required=a not in ("period", "as-of"))
        return c

    command("refresh", "daily load, then agency and advisor monthly loads",
            "as-of", "period", "daily", "agency", "advisor")
    command("backfill-daily", "replace every day of a range in the daily table",
            "first", "last", "daily")
    command("backfill-portfolio", "replace every period of a range in both portfolio tables",
            "first", "last", "agency", "advisor")
    command("catch-up", "load today and every earlier day that failed or received loans since",
            "as-of", "daily")
    command("resume-daily", "load a day range one day at a time, resumably",
            "first", "last", "daily", "progress")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "catch-up" and not args.audit:
        parser.error("catch-up needs --audit: it shows which days are due")
    spark = build_session()
    checkpoint_root(spark)
    src = Sources.from_parquet(spark, args.source)
    if args.command == "catch-up":
        days = catch_up.catch_up_daily_disbursements(
            spark, src, args.daily, args.audit, args.as_of or dt.date.today()).orderBy("business_date").collect()
        for d in days:
            print("\t".join("" if v is None else str(v) for v in d))
        return 1 if any(d["status"] == "failed" for d in days) else 0
    if args.command == "refresh":
        results = loads.refresh_results(
            spark, src, {"daily": args.daily, "agency": args.agency, "advisor": args.advisor},
            args.as_of or dt.date.today(), args.period, audit_path=args.audit)
    elif args.command == "backfill-daily":
        _, results = loads.backfill_daily_disbursements(spark, src, args.daily, args.first, args.last,
                                                  audit_path=args.audit)
    elif args.command == "backfill-portfolio":
        _, results = loads.backfill_portfolio_periods(spark, src, args.agency, args.advisor,
                                                      args.first, args.last, audit_path=args.audit)
    else:
        results = loads.resume_daily_backfill(spark, src, args.daily, args.progress, args.first, args.last,
                                              audit_path=args.audit)
    for r in results:
        print(f"{r.target}\t{r.slice_value}\t{r.status}\t{r.row_count}\t{r.amount_total}\t{r.error or ''}")
    return 1 if any(r.failed for r in results) else 0


if __name__ == "__main__":
    sys.exit(main())
