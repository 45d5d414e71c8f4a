"""Command-line interface. See `python -m checklake --help`."""

from __future__ import annotations

import argparse
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from checklake.functions.batch_keys import batch_key, delivery_key
from checklake.jobs import JOB_GROUPS, JOBS
from checklake.lake import BY_BATCH, BY_DELIVERY, BY_TRIGGER, Lake
from checklake.plans.backlog import describe_state, list_pending_deliveries
from checklake.plans.daily import StageFailed, run_daily_load
from checklake.plans.landing import land_raw_files
from checklake.plans.loading import BatchRejected, backfill, load_batch
from checklake.plans.migration import TableChange, migrate_silver
from checklake.plans.previews import preview_bronze, preview_serving
from checklake.plans.publishing import PublishFailed, publish_batch, publish_history
from checklake.plans.steps import query_silver
from checklake.quality.raw_files import validate_raw_folder
from checklake.schemas import DATED_TABLES, SILVER_TABLES
from checklake.session import build_session
from checklake.sources.jdbc import get_serving_settings
from checklake.sources.ledger import SILVER
from checklake.streaming.ingest import read_unreadable_files, watch_bronze, watch_raw

log = logging.getLogger("checklake")

LAYOUTS = {
    "by-batch": BY_BATCH,
    "by-delivery": BY_DELIVERY,
    "plain": None,
    "by-trigger": BY_TRIGGER,
}

_EXPECTED_FAILURES = (StageFailed, BatchRejected, PublishFailed, LookupError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it stopped, or passed over a rejected batch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command is None:
        _print_jobs()
        return 0
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    try:
        return args.command(spark, args) or 0
    except _EXPECTED_FAILURES as exc:
        log.error("%s", exc)
        return 1


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    partition = LAYOUTS[args.layout]
    serving_options = get_serving_settings(spark)
    tables = DATED_TABLES if partition == BY_TRIGGER else SILVER_TABLES
    url = serving_options.pop("url", None)
    lake_args = (args.lake, args.name, partition, tables, url, serving_options)
    return Lake(
        spark, *lake_args, trust_folder_times=getattr(args, "trust_folder_times", False)
    )


def _daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(run_daily_load(_build_lake(spark, args), args.raw, args.date))


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    print(land_raw_files(_build_lake(spark, args), args.raw, args.date, args.replace))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(load_batch(_build_lake(spark, args), batch_key(args.date)))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    results = backfill(_build_lake(spark, args), args.first, args.last, args.resume)
    print(*results, sep="\n")
    return int(not all(result.loaded for result in results))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    if lake.silver.partition is None:
        publish_history(lake)
        return
    key = batch_key(args.date)
    if lake.silver.partition == BY_DELIVERY:
        for landing_no in sorted(lake.progress.marked(key, SILVER)):
            publish_batch(lake, delivery_key(key, landing_no))
    else:
        publish_batch(lake, key)


def _status(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = _build_lake(spark, args)
    pending = list_pending_deliveries(lake)
    print(
        f"Schema version {lake.schema_version}; {len(pending)} deliveries are not in serving"
    )
    for delivery in pending:
        print(f"{delivery.name}  {describe_state(lake, delivery)}")
    return int(bool(pending))


def _migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    changes: dict[str, TableChange] = defaultdict(TableChange)
    try:
        for change_type in ("retyped", "added", "renamed"):
            for spec in getattr(args, change_type):
                qualified_name, value = spec.split("=")
                table, column = qualified_name.split(".")
                parsed_value = (
                    value if change_type == "renamed" else DataType.fromDDL(value)
                )
                getattr(changes[table], change_type)[column] = parsed_value
        lake = migrate_silver(_build_lake(spark, args), changes)
    except ValueError as exc:
        log.error("Nothing was migrated: %s", exc)
        return 1
    lake.declare_serving()
    print(f"Schema version {lake.schema_version}")
    return 0


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    lake.declare_serving()
    preview_serving(lake.serving, args.table).show(truncate=False)


def _preview_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    preview_bronze(_build_lake(spark, args).bronze, batch_key(args.date)).show(
        truncate=False
    )


def _unreadable(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    is_streaming = lake.silver.partition == BY_TRIGGER
    _write_or_show(
        read_unreadable_files(lake) if is_streaming else lake.ledger.unreadable(), args
    )


def _check_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(validate_raw_folder(spark, args.folder), args)


def _watch_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    watch_raw(lake, every=args.every, archive=args.archive).awaitTermination()


def _watch_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    watch_bronze(_build_lake(spark, args), every=args.every).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(JOBS[args.job](spark, args.data), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(query_silver(spark, args.data, args.statement), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _print_jobs() -> None:
    for group, jobs in JOB_GROUPS.items():
        print(f"\n{group}")
        for job in jobs:
            print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="checklake", description=main.__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, help_text: str, layout: str | None = "by-batch"
    ):
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(command=handler)
        if layout:
            sub.add_argument("--lake", required=True, help="root folder of the lake")
            sub.add_argument(
                "--name", default="erp", help="first part of its database names"
            )
            sub.add_argument("--layout", choices=LAYOUTS, default=layout)
        return sub

    daily = add_command(
        "daily-load", _daily_load, "land a day; load and publish all open ones"
    )
    land = add_command("land", _land, "land new raw files as a Bronze snapshot")
    for sub in (daily, land):
        sub.add_argument("--raw", help="folder of JSON files; default: <lake>/raw")
        sub.add_argument(
            "--trust-folder-times",
            action="store_true",
            help="list old daily folders only if their time changed; misses files written over",
        )
    land.add_argument(
        "--replace", action="store_true", help="make the snapshot anew from --raw"
    )
    load = add_command("load", _load, "load one snapshot into Silver")
    publish = add_command(
        "publish", _publish, "publish one day or, from plain tables, all of Silver"
    )
    preview = add_command(
        "preview-bronze", _preview_bronze, "show the first documents of a day"
    )
    for sub in (daily, land, load, publish, preview):
        sub.add_argument(
            "--date", type=date.fromisoformat, help="batch date; default: today"
        )

    backfill_cmd = add_command(
        "backfill", _backfill, "load the snapshots of a period into Silver"
    )
    backfill_cmd.add_argument("--first", type=date.fromisoformat, default=date.min)
    backfill_cmd.add_argument("--last", type=date.fromisoformat, default=date.max)
    backfill_cmd.add_argument(
        "--resume", action="store_true", help="pass over what is loaded already"
    )
    add_command("preview", _preview, "show ten rows of a serving table").add_argument(
        "table"
    )

    add_command(
        "status",
        _status,
        "list the deliveries that are unloaded, unpublished or rejected",
    )
    migrate = add_command(
        "migrate", _migrate, "change the Silver and serving tables without loss"
    )
    for flag, change_type, placeholder in (
        ("--retype", "retyped", "TYPE"),
        ("--add", "added", "TYPE"),
        ("--fill-from", "renamed", "FIELD"),
    ):
        metavar = f"TABLE.COLUMN={placeholder}"
        migrate.add_argument(
            flag, dest=change_type, action="append", default=[], metavar=metavar
        )

    raw = add_command("watch-raw", _watch_raw, "stream Raw into Bronze", "by-trigger")
    raw.add_argument("--archive", help="folder to move landed files to")
    bronze = add_command(
        "watch-bronze", _watch_bronze, "stream Bronze into Silver", "by-trigger"
    )
    for sub in (raw, bronze):
        sub.add_argument(
            "--every", help='keep running, as in "5 minutes"; default: catch up'
        )

    unreadable = add_command(
        "unreadable", _unreadable, "list the raw files that could not be landed"
    )
    check = add_command(
        "check-raw", _check_raw, "test raw files without landing them", layout=None
    )
    check.add_argument("folder")
    run = add_command("run", _run, "run a report, audit or other job", layout=None)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see: checklake jobs")
    sql = add_command(
        "sql", _sql, "query Silver, whose tables are temp_<table>", layout=None
    )
    sql.add_argument("statement")
    for sub in (run, sql):
        sub.add_argument("--data", required=True, help="a lake, or an export of one")
    for sub in (unreadable, check, run, sql):
        sub.add_argument(
            "--output", help="new Parquet folder for the result; default: show it"
        )
    add_command("jobs", None, "list what `run` can run", layout=None)
    return parser
