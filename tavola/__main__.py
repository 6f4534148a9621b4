"""Command line: run the warehouse stages with spark-submit.

    spark-submit --py-files tavola.zip -m tavola --stage all \\
        --landing hdfs:///feeds/landing --staged hdfs:///feeds/staged \\
        --country-file hdfs:///feeds/country_code.csv --database listings \\
        --stage-one-output hdfs:///feeds/staged-from-feed/run-20250101

Stage 1 converts landing JSON to staged text, stage 2 loads staged text and the
country file into the snapshot table, stage 3 writes the summary (optionally for
one batch and/or one country name, and under its own keywords, user id and creation
date). Stage ingest streams new landing files straight into the snapshot table.
A stage run by itself needs only its own paths. Every stage appends to the run log.
"""

from __future__ import annotations

import argparse
import shlex
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tavola.plans.stages import run_stages
from tavola.sources.tables import create_database
from tavola.streaming.table_ingest import ingest_landing

#: The paths that each stage reads or writes.
PATHS = {
    "1": ["landing", "stage_one_output"],
    "2": ["staged", "country_file"],
    "3": [],
    "all": ["landing", "stage_one_output", "staged", "country_file"],
    "ingest": ["landing", "checkpoint", "archive"],
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tavola", description=__doc__.split("\n\n")[0])
    p.add_argument("--stage", choices=list(PATHS), default="all")
    p.add_argument("--landing", help="folder of landing *.json feed files (stages 1, all, ingest)")
    p.add_argument("--staged", help="folder of staged *.csv files (stages 2, all)")
    p.add_argument("--country-file", help="comma-separated country code file (stages 2, all)")
    p.add_argument("--database", required=True, help="database holding the warehouse tables")
    p.add_argument("--database-location", default=None, help="location for the database if it is created")
    p.add_argument("--stage-one-output", help="new folder for stage one's staged text (stages 1, all)")
    p.add_argument("--load-stage-one", action="store_true", help="stage 2 also loads an earlier stage one output")
    p.add_argument("--checkpoint", help="folder where the ingest keeps its progress")
    p.add_argument("--archive", help="folder to which ingested landing files are moved")
    p.add_argument("--run-ts", default=None, help="first batch stamp as yyyyMMdd_HHmmss (UTC); default: now")
    p.add_argument("--file-date", default=None, help="summarise this batch only")
    p.add_argument("--country", default=None, help="summarise this country name only")
    p.add_argument("--keywords", default=None, help="comma-separated texts that mark Indian cuisines")
    p.add_argument("--user-id", type=int, default=None, help="user id written to every summary row")
    p.add_argument("--create-datetime", default=None, help="creation date written to every summary row, as text")
    args = p.parse_args(argv)
    needed = PATHS[args.stage] + (["stage_one_output"] if args.load_stage_one else [])
    missing = [f"--{name.replace('_', '-')}" for name in needed if not getattr(args, name)]
    if missing:
        p.error(f"stage {args.stage} needs {', '.join(missing)}")
    return args


def summary_settings(args: argparse.Namespace) -> dict:
    """The summary's own settings, as far as they were given."""
    given = {
        "keywords": args.keywords.split(",") if args.keywords is not None else None,
        "user_id": args.user_id,
        "create_datetime": args.create_datetime,
    }
    return {name: value for name, value in given.items() if value is not None}


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("tavola-stages").getOrCreate()
    create_database(spark, args.database, args.database_location)
    if args.stage == "ingest":
        ingest_landing(spark, args.landing, args.database, args.checkpoint, args.archive)
        return
    run_ts = (
        datetime.strptime(args.run_ts, "%Y%m%d_%H%M%S").replace(tzinfo=timezone.utc)
        if args.run_ts
        else datetime.now(timezone.utc).replace(microsecond=0)
    )
    run_stages(
        spark,
        args.stage,
        args.landing,
        args.staged,
        args.country_file,
        args.database,
        args.stage_one_output,
        run_ts,
        file_date=args.file_date,
        country=args.country,
        load_stage_one=args.load_stage_one,
        command=shlex.join(["tavola", *(sys.argv[1:] if argv is None else argv)]),
        **summary_settings(args),
    )


if __name__ == "__main__":
    main()
