"""Command-line interface with one subcommand per job. Directories may be local paths or any URL Spark supports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliomill.jobs.chain import run_chain
from foliomill.jobs.crawl import crawl
from foliomill.jobs.landing import LandingReport, land
from foliomill.jobs.maintenance import compact, merge_late_rows
from foliomill.jobs.quarantine import quarantine
from foliomill.jobs.refining import append_run, backfill
from foliomill.jobs.repair import repair
from foliomill.jobs.restore import restore_zone
from foliomill.jobs.versions import VersionedZone
from foliomill.plans import get_queries_by_name
from foliomill.quality.audit import audit_days
from foliomill.quality.faults import portfolio_checks, quote_checks
from foliomill.session import build_session
from foliomill.sinks.refined import DEFAULT_TABLE_NAME, RefinedTable
from foliomill.sinks.results import export_results
from foliomill.sources.documents import read_document_files
from foliomill.sources.payloads import DEFAULT_MAX_FIELDS, FEEDS, Feed, discover_feed
from foliomill.sources.raw_zone import read_raw_zone
from foliomill.sources.tables import (
    NOTIFICATIONS_SCHEMA,
    PAYLOADS_SCHEMA,
    read_folder,
    stream_file_names,
    stream_folder,
)
from foliomill.streaming.refining import (
    refine_new_drifting_files,
    refine_new_files,
    run_when_notified,
)

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENTS = {
    "fetches": {"help": "Parquet table of fetched documents"},
    "raw": {"help": "folder of the raw zone"},
    "refined": {"help": "folder of the refined table"},
    "checkpoint": {"help": "folder that records which files are done"},
    "clean": {"help": "folder for the rows without a fault"},
    "rejected": {"help": "folder for the other rows"},
    "target": {"help": "folder to write to"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "ISO time; UTC unless it has an offset",
    },
    "sql": {"help": "text of the query"},
    "query": {
        "choices": sorted(get_queries_by_name()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "--feed": {
        "choices": sorted(FEEDS),
        "default": "portfolio",
        "help": "kind of data (default: %(default)s)",
    },
    "--all-fields": {
        "action": "store_true",
        "help": "land every field of the results, not only the feed's",
    },
    "--max-fields": {
        "type": int,
        "default": DEFAULT_MAX_FIELDS,
        "help": "refuse more fields (default: %(default)s)",
    },
    "--keep-versions": {
        "action": "store_true",
        "help": "add a refetched file as a new version, and replace nothing",
    },
    "--arrived-at": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the landing (default: now)",
    },
    "--json-files": {
        "action": "store_true",
        "help": "the fetches are files named <index>_<anything>.json",
    },
    "--table": {
        "default": DEFAULT_TABLE_NAME,
        "help": "name in the catalogue (default: %(default)s)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--no-asset-folders": {"action": "store_true", "help": "partition by day only"},
    "--drifting": {
        "action": "store_true",
        "help": "the raw files disagree on column types",
    },
    "--weight": {"help": "weight column, instead of the one found by name"},
    "--quantity": {"help": "quantity column, instead of the one found by name"},
    "--numbers-as-text": {
        "action": "store_true",
        "help": "put numeric columns through the text rules too",
    },
    "--schema": {"help": "columns of the raw files as DDL (default: each file's own)"},
    "--max-files": {
        "type": int,
        "default": 100_000,
        "help": "files in one run of a backlog (default: %(default)s)",
    },
    "--notifications": {
        "help": "folder of storage notifications; run only if a new one announces a raw file"
    },
    "--first-day": {"type": date.fromisoformat, "help": "first day to include"},
    "--last-day": {"type": date.fromisoformat, "help": "last day to include"},
    "--refined": {"help": "folder of a refined table to publish first"},
    "--name": {"help": "name of the answer (default: a digest of the query)"},
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land fetched documents in the raw zone."""
    if args.keep_versions:
        _print_landing_report(
            VersionedZone(spark, args.raw).land(
                *_load_payloads_and_feed(spark, args), args.arrived_at
            )
        )
    else:
        _print_landing_report(
            land(*_load_payloads_and_feed(spark, args), args.raw, args.arrived_at)
        )


def _refine(spark: SparkSession, args: Namespace) -> None:
    """Refine a whole raw folder as one run and append it to the refined table."""
    append_run(
        args.raw,
        RefinedTable(
            spark, args.refined, args.table, by_asset=not args.no_asset_folders
        ),
        args.run_time,
        drifting=args.drifting,
        weight=args.weight,
        quantity=args.quantity,
        numbers_as_text=args.numbers_as_text,
    )


def _refine_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refine raw files that have not been processed yet."""
    if args.schema:
        job = refine_new_files
        stream_df = stream_folder(spark, args.raw, args.schema, args.max_files)
    else:
        job = refine_new_drifting_files
        stream_df = stream_file_names(spark, args.raw, args.max_files)
    run_job = partial(
        job, stream_df, _open_refined_table(spark, args), f"{args.checkpoint}/files"
    )
    if args.notifications is None:
        run_job()
    else:
        notifications_df = stream_folder(
            spark, args.notifications, NOTIFICATIONS_SCHEMA
        )
        run_when_notified(notifications_df, run_job, f"{args.checkpoint}/notifications")


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Land fetched documents, then refine and publish the affected date partitions."""
    _print_landing_report(
        run_chain(
            *_load_payloads_and_feed(spark, args),
            args.raw,
            _open_refined_table(spark, args),
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill date partitions of the refined table, simulating one end-of-day run for each."""
    backfill(
        read_raw_zone(spark, args.raw),
        _open_refined_table(spark, args),
        args.first_day,
        args.last_day,
    )


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving raw rows into a backfilled table."""
    merge_late_rows(
        read_raw_zone(spark, args.raw), _open_refined_table(spark, args)
    ).groupBy("merge_action").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each day's runs into one row per asset."""
    print(
        f"compacted {len(compact(_open_refined_table(spark, args), args.first_day, args.last_day))} days"
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List the partitions of a daily refined table that do not match the raw zone."""
    audit_df = audit_days(
        read_raw_zone(spark, args.raw), _open_refined_table(spark, args).folder.read()
    )
    _print_full_report(audit_df.where("verdict <> 'ok'"))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Rebuild daily refined partitions that do not match the raw zone, and clear those with no raw data."""
    report = repair(
        read_raw_zone(spark, args.raw),
        _open_refined_table(spark, args),
        args.first_day,
        args.last_day,
    )
    print("rebuilt:", *report.rebuilt, "\nremoved:", *report.removed)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw rows into clean and rejected ones."""
    checks = quote_checks() if args.feed == "quote" else portfolio_checks()
    quarantine(read_raw_zone(spark, args.raw), checks, args.clean, args.rejected)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a point-in-time snapshot of a versioned raw zone."""
    zone = VersionedZone(spark, args.raw)
    raw_df = (
        zone.as_of(args.moment)
        if zone.versions.partitions()
        else read_raw_zone(spark, args.raw)
    )
    restore_zone(raw_df, args.moment, args.target)


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Profile the columns of a raw folder and save their merged schema."""
    _print_full_report(crawl(spark, args.raw, args.target))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query and export the result as CSV."""
    if args.refined is not None:
        _open_refined_table(spark, args).publish()
    export_results(spark, args.sql, args.target, name=args.name).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on a folder of tables."""
    result_df = get_queries_by_name()[args.query](spark, args.data_dir)
    if args.output is None:
        result_df.show()
    else:
        result_df.write.parquet(args.output)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "land": (
        _land,
        "fetches raw --feed --all-fields --max-fields --json-files --keep-versions --arrived-at",
    ),
    "refine": (
        _refine,
        "raw refined --table --run-time --no-asset-folders --drifting --weight --quantity --numbers-as-text",
    ),
    "refine-new": (
        _refine_new,
        "raw refined checkpoint --table --schema --max-files --notifications",
    ),
    "chain": (
        _chain,
        "fetches raw refined --table --feed --all-fields --max-fields --json-files",
    ),
    "backfill": (_backfill, "raw refined --table --first-day --last-day"),
    "merge-late": (_merge_late, "raw refined --table"),
    "compact": (_compact, "refined --table --first-day --last-day"),
    "audit": (_audit, "raw refined --table"),
    "repair": (_repair, "raw refined --table --first-day --last-day"),
    "quarantine": (_quarantine, "raw clean rejected --feed"),
    "restore": (_restore, "raw moment target"),
    "crawl": (_crawl, "raw target"),
    "sql": (_sql, "sql target --refined --table --name"),
    "query": (_query, "query data_dir --output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace's ``run`` attribute is the selected command's handler."""
    parser = ArgumentParser(
        prog="foliomill", description="Land, refine and analyse daily index portfolios."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler marks the run as failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foliomill").setLevel(logging.INFO)
    args.run(build_session(), args)


def _load_payloads_and_feed(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Feed]:
    if args.json_files:
        payloads_df = read_document_files(spark, args.fetches)
    else:
        payloads_df = read_folder(spark, args.fetches, PAYLOADS_SCHEMA)
    return payloads_df, (
        discover_feed(payloads_df, args.feed, args.max_fields)
        if args.all_fields
        else FEEDS[args.feed]
    )


def _open_refined_table(spark: SparkSession, args: Namespace) -> RefinedTable:
    return RefinedTable(spark, args.refined, args.table)


def _print_full_report(report_df: DataFrame) -> None:
    """Print a report that has one row per day or per column."""
    print(report_df.orderBy(report_df.columns[0]).toPandas().to_string(index=False))


def _print_landing_report(report: LandingReport) -> None:
    print(
        f"landed {report.row_count} rows of {len(report.schema)} columns; {report.failed_count} fetches failed"
    )
    if report.failed_count:
        report.failed.groupBy("outcome").count().show()
