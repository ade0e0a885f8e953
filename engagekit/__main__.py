"""Command line: ``python -m engagekit <command> ...`` (run under spark-submit on a cluster).

Commands:
  persona   score every roster HCP and write the persona table as Parquet and CSV
  report    run one batch report by name and write it as Parquet or CSV
  backfill  write monthly persona history, one partition per month end
  ingest    run the landed-file ingest stream until no new files remain
  route     validate and route a folder of landed lines once (batch)
"""

from __future__ import annotations

import argparse
import datetime

from pyspark.sql import SparkSession

from engagekit.config import SWAPPED_RULES, PersonaConfig
from engagekit.plans import jobs
from engagekit.plans.backfill import backfill_monthly
from engagekit.plans.persona import run_personas
from engagekit.session import input_bytes, suggested_shuffle_partitions
from engagekit.sources import files
from engagekit.sources.tables import Feeds, load_feeds


def _feeds(spark: SparkSession, args) -> Feeds:
    if args.tables:
        return load_feeds(spark, args.tables)
    return Feeds(files.read_roster(spark, args.roster), files.read_sales(spark, args.sales),
                 files.read_emails(spark, args.emails), files.read_calls(spark, args.calls),
                 files.read_kol_events(spark, args.kol))


def _inputs(p: argparse.ArgumentParser) -> None:
    p.add_argument("--tables", help="folder of Parquet tables named after the feeds")
    for name in ("roster", "sales", "emails", "calls", "kol"):
        p.add_argument(f"--{name}", help=f"{name} CSV file(s) or folder, declared schema")
    p.add_argument("--size-shuffles", action="store_true",
                   help="set spark.sql.shuffle.partitions from the input size (about 128 MB each)")


def _size_shuffles(spark: SparkSession, args) -> None:
    paths = [args.tables] if args.tables else [getattr(args, n) for n in ("roster", "sales", "emails",
                                                                          "calls", "kol")]
    total = input_bytes(spark, [p for p in paths if p])
    spark.conf.set("spark.sql.shuffle.partitions", str(suggested_shuffle_partitions(total)))


def _date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text if len(text) > 7 else text + "-01")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="engagekit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("persona", help="build the persona table")
    _inputs(p)
    p.add_argument("--parquet-out", required=True)
    p.add_argument("--csv-out", required=True)
    p.add_argument("--as-of", type=_date, help="pin the as-of date (yyyy-mm-dd)")
    p.add_argument("--cap-at-as-of", action="store_true", help="drop activity after the as-of date")
    p.add_argument("--exact-cuts", action="store_true")
    p.add_argument("--dedup-emails", action="store_true")
    p.add_argument("--swap-rules", action="store_true", help="test Low Engagement Stable before At Risk")

    r = sub.add_parser("report", help="run one batch report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    b = sub.add_parser("backfill", help="monthly persona history")
    _inputs(b)
    b.add_argument("--first", type=_date, required=True, help="first month (yyyy-mm)")
    b.add_argument("--last", type=_date, required=True, help="last month (yyyy-mm)")
    b.add_argument("--out", required=True)

    i = sub.add_parser("ingest", help="ingest landed CSV drops (Parquet rows of file_name, line_no, line)")
    i.add_argument("--landing", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--checkpoint", required=True)

    rt = sub.add_parser("route", help="validate and route landed lines once")
    rt.add_argument("--landing", required=True)
    rt.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    if args.command in ("persona", "backfill") and not args.tables:
        missing = [n for n in ("roster", "sales", "emails", "calls", "kol") if not getattr(args, n)]
        if missing:
            parser.error("give --tables, or all five CSV inputs (missing: "
                         + ", ".join(f"--{n}" for n in missing) + ")")
    spark = SparkSession.builder.appName(f"engagekit-{args.command}").getOrCreate()
    if getattr(args, "size_shuffles", False):
        _size_shuffles(spark, args)

    if args.command == "persona":
        cfg = PersonaConfig(as_of=args.as_of, cap_at_as_of=args.cap_at_as_of, exact_cuts=args.exact_cuts,
                            dedup_emails=args.dedup_emails)
        if args.swap_rules:
            cfg = cfg.with_(rules=SWAPPED_RULES)
        files.publish(run_personas(_feeds(spark, args), cfg).table, args.parquet_out, args.csv_out)
    elif args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.format == "csv":
            files.write_csv(df, args.out)
        else:
            files.write_parquet(df, args.out)
    elif args.command == "backfill":
        backfill_monthly(_feeds(spark, args), args.first, args.last, args.out)
    elif args.command == "ingest":
        from engagekit.sources.schemas import LANDING_SCHEMA
        from engagekit.streaming import landing_ingest
        lines = spark.readStream.schema(LANDING_SCHEMA).parquet(args.landing)
        landing_ingest.start(lines, args.out, args.checkpoint).awaitTermination()
    elif args.command == "route":
        from engagekit.streaming import landing_ingest
        landing_ingest.route_once(spark.read.parquet(args.landing), args.out)


if __name__ == "__main__":
    main()
