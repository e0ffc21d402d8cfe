"""Command-line interface with one subcommand per job."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.rules import Rules, standard_rules
from vigilake.plans.audit import audit_zones
from vigilake.plans.compaction import ROWS_PER_FILE, compact
from vigilake.plans.ingest import ingest_folder, dry_run_ingest
from vigilake.plans.publishing import (
    SAVED_REPORTS,
    ReportBook,
    ingest_and_publish,
    register_typed_view,
    count_result_rows,
)
from vigilake.plans.release import release_corrected, release_repaired
from vigilake.plans.revisions import reroute, roll_back
from vigilake.plans.triggered import (
    handle_notifications,
    ingest_notified,
    rerun_unfinished,
    list_stored_objects,
)
from vigilake.plans.worklists import export_worklists
from vigilake.queries.registry import discover_queries
from vigilake.schema import SEVERITIES
from vigilake.session import build_session
from vigilake.sources.catalog import DEFAULT_DATABASE, PROCESSED_TABLE, Catalog
from vigilake.sources.deliveries import BYTES_PER_BATCH, from_folder
from vigilake.sources.tables import read_as
from vigilake.sources.zones import Zones
from vigilake.streaming.ingest import watch_notifications, watch_folder

Arguments = argparse.Namespace

# Exit code for an ingest that wrote all readable data but rejected at least one file.
EXIT_UNREADABLE_FILES = 3

_MAX_DISPLAY_ROWS = 200

_OPTIONS = {
    "--input": {"required": True, "help": "a CSV file, a folder of them, or a glob"},
    "--processed": {"required": True, "help": "the folder of the processed zone"},
    "--quarantine": {"required": True, "help": "the folder of the quarantine zone"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "the database of the two tables (default: %(default)s)",
    },
    "--results": {
        "required": True,
        "help": "the folder under which each report or list is stored",
    },
    "--run-id": {
        "help": "a name for the run; starting it again under that name finishes it and doubles nothing"
    },
    "--approve": {
        "action": "append",
        "default": [],
        "metavar": "COLUMN",
        "help": "a further column to keep",
    },
    "--allow-severity": {
        "action": "append",
        "default": [],
        "metavar": "NAME",
        "help": "a further valid severity",
    },
    "--traceable": {
        "action": "store_true",
        "help": "store each record's file_id, so that it can be rolled back",
    },
    "--checkpoint": {
        "required": True,
        "help": "the shared folder in which progress is saved",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, the job ends when it has caught up"
    },
    "--bytes-per-batch": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "roughly (default: %(default)s)",
    },
    "--storage": {"help": "the root under which uploads lie as BUCKET/KEY"},
    "--uploads": {
        "help": "instead of --storage, a Parquet table of uploads with their texts"
    },
    "--events": {"required": True, "help": "a Parquet table of notifications"},
    "--runs": {"required": True, "help": "a Parquet table with the log of ingest runs"},
    "--corrections": {"required": True, "help": "a Parquet table of corrections"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the size to aim at (default: %(default)s)",
    },
    "--data": {
        "required": True,
        "help": "the folder with the tables that the query reads",
    },
    "--output": {
        "help": f"a new folder for the whole result; without it, up to {_MAX_DISPLAY_ROWS} rows are printed"
    },
    "--format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "of --output (default: %(default)s)",
    },
    "report": {
        "choices": tuple(SAVED_REPORTS),
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "file_id": {
        "type": int,
        "nargs": "+",
        "help": "a delivery that was ingested as --traceable",
    },
    "statement": {"help": "a statement in Spark SQL"},
}
_ZONE_FLAGS = ("--processed", "--quarantine")
_CATALOG_FLAGS = (*_ZONE_FLAGS, "--database")
_INGEST_FLAGS = ("--approve", "--allow-severity", "--traceable")
_OUTPUT_FLAGS = ("--output", "--format")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vigilake").setLevel(logging.INFO)
    return args.command(spark or build_session(), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vigilake", description="Validate, store and report on adverse-event records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], int | None],
        *options: str | tuple,
    ) -> None:
        """Register a subcommand. A tuple of options becomes a required, mutually exclusive group."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            is_exclusive = isinstance(option, tuple)
            container = (
                subparser.add_mutually_exclusive_group(required=True)
                if is_exclusive
                else subparser
            )
            for flag in option if is_exclusive else [option]:
                container.add_argument(flag, **_OPTIONS[flag])

    add_command("check", _check, "--input", *_OUTPUT_FLAGS)
    add_command(
        "ingest", _ingest, "--input", *_CATALOG_FLAGS, "--run-id", *_INGEST_FLAGS
    )
    add_command(
        "run", _run, "--input", *_CATALOG_FLAGS, "--results", "--run-id", *_INGEST_FLAGS
    )
    add_command(
        "watch",
        _watch,
        "--input",
        *_CATALOG_FLAGS,
        "--checkpoint",
        "--interval",
        "--bytes-per-batch",
        *_INGEST_FLAGS,
    )
    add_command(
        "notified",
        _notified,
        "--events",
        ("--storage", "--uploads"),
        *_CATALOG_FLAGS,
        *_INGEST_FLAGS,
    )
    add_command(
        "listen",
        _listen,
        "--events",
        ("--storage",),
        *_CATALOG_FLAGS,
        "--checkpoint",
        "--interval",
        *_INGEST_FLAGS,
    )
    add_command(
        "rerun",
        _rerun,
        "--runs",
        ("--storage", "--uploads"),
        *_CATALOG_FLAGS,
        *_INGEST_FLAGS,
        *_OUTPUT_FLAGS,
    )
    add_command("refresh", _refresh, *_CATALOG_FLAGS)
    add_command("report", _report, "report", *_ZONE_FLAGS, *_OUTPUT_FLAGS)
    add_command("publish", _publish, *_ZONE_FLAGS, "--results")
    add_command("sql", _sql, "statement", *_CATALOG_FLAGS, *_OUTPUT_FLAGS)
    add_command("worklists", _worklists, "--corrections", *_ZONE_FLAGS, "--results")
    add_command(
        "release", _release, "--corrections", *_CATALOG_FLAGS, "--allow-severity"
    )
    add_command("repair", _repair, *_CATALOG_FLAGS, "--allow-severity")
    add_command(
        "reroute", _reroute, *_CATALOG_FLAGS, "--allow-severity", *_OUTPUT_FLAGS
    )
    add_command("rollback", _rollback, "file_id", *_CATALOG_FLAGS, *_OUTPUT_FLAGS)
    add_command(
        "audit", _audit, "--input", *_ZONE_FLAGS, "--allow-severity", *_OUTPUT_FLAGS
    )
    add_command("compact", _compact, *_CATALOG_FLAGS, "--rows-per-file", *_OUTPUT_FLAGS)
    add_command("query", _query, "query", "--data", *_OUTPUT_FLAGS)
    return parser


def _check(spark: SparkSession, args: Arguments) -> None:
    """Show what an ingest would make of each file, and store nothing."""
    _output_result(dry_run_ingest(from_folder(spark, args.input)).drop("header"), args)


def _ingest(spark: SparkSession, args: Arguments) -> int:
    """Validate files, append their records to the zones, and refresh the catalog."""
    options = {"run_id": args.run_id, **_build_ingest_options(args)}
    run = ingest_folder(spark, args.input, args.processed, args.quarantine, **options)
    _catalog(spark, args).refresh(args.approve)
    return EXIT_UNREADABLE_FILES if run.counts.rejected_files else 0


def _run(spark: SparkSession, args: Arguments) -> int:
    """Do what ingest does, and then publish the saved reports."""
    paths = (args.input, args.processed, args.quarantine, args.results)
    run, results = ingest_and_publish(
        spark, *paths, args.database, run_id=args.run_id, **_build_ingest_options(args)
    )
    count_result_rows(results).show(truncate=False)
    return EXIT_UNREADABLE_FILES if run.counts.rejected_files else 0


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest each new or rewritten file of a folder exactly once."""
    options = {"bytes_per_batch": args.bytes_per_batch, **_build_ingest_options(args)}
    stream_args = (args.checkpoint, args.interval)
    watch_folder(
        args.input, _catalog(spark, args), *stream_args, **options
    ).awaitTermination()


def _notified(spark: SparkSession, args: Arguments) -> None:
    """Act on each notification of a table that has not been handled before."""
    events_df = read_as(spark, args.events, "trigger_events")
    catalog = _catalog(spark, args)
    if args.storage:
        handle_notifications(
            events_df, args.storage, catalog, **_build_ingest_options(args)
        )
    else:
        ingest_notified(
            events_df,
            read_as(spark, args.uploads, "raw_files"),
            catalog,
            **_build_ingest_options(args),
        )


def _listen(spark: SparkSession, args: Arguments) -> None:
    """Act on notifications as they arrive in a folder."""
    stream_args = (args.events, args.storage, _catalog(spark, args), args.checkpoint)
    watch_notifications(
        *stream_args, args.interval, **_build_ingest_options(args)
    ).awaitTermination()


def _rerun(spark: SparkSession, args: Arguments) -> None:
    """Ingest the uploads whose run failed or never began."""
    storage = args.storage
    catalog = _catalog(spark, args)
    uploads_df = (
        list_stored_objects(spark, storage)
        if storage
        else read_as(spark, args.uploads, "raw_files")
    )
    runs_df = read_as(spark, args.runs, "job_runs")
    outcomes_df = rerun_unfinished(
        uploads_df, runs_df, catalog.zones, **_build_ingest_options(args)
    )
    catalog.refresh()
    _output_result(outcomes_df, args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Register the zones as tables, with every partition and column that their files have."""
    catalog = _catalog(spark, args)
    catalog.refresh()
    catalog.merge_new_columns()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run one saved report."""
    _output_result(ReportBook.of_zones(_zones(spark, args)).run(args.report), args)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Store the results of all saved reports."""
    count_result_rows(
        ReportBook.of_zones(_zones(spark, args)).publish(args.results)
    ).show(truncate=False)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the two tables, the typed view and the saved reports."""
    catalog = _catalog(spark, args)
    if not catalog.exists():
        _refresh(spark, args)
    ReportBook.of_catalog(catalog).register_views()
    register_typed_view(catalog.read(PROCESSED_TABLE))
    spark.catalog.setCurrentDatabase(catalog.database)
    _output_result(spark.sql(_unquote_date_units(args.statement)), args)


def _unquote_date_units(statement: str) -> str:
    """Unquote the unit in `DATE_DIFF('day', a, b)`. Saved queries often quote it, which Spark rejects."""
    return re.sub(r"(?i)\b(date_diff\s*\(\s*)'([a-z]+)'(?=\s*,)", r"\1\2", statement)


def _worklists(spark: SparkSession, args: Arguments) -> None:
    """Write each study's uncorrected quarantined records as CSV."""
    corrections_df = read_as(spark, args.corrections, "quarantine_corrections")
    export_worklists(
        _zones(spark, args).quarantine.read(), corrections_df, args.results
    )


def _release(spark: SparkSession, args: Arguments) -> None:
    """Move the quarantined records that corrections make valid into the processed zone."""
    catalog = _catalog(spark, args)
    release_corrected(
        catalog.zones,
        read_as(spark, args.corrections, "quarantine_corrections"),
        _build_rules(args),
    )
    catalog.refresh()


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Release the quarantined records that only have faults of padding, case or date layout."""
    catalog = _catalog(spark, args)
    release_repaired(catalog.zones, _build_rules(args))
    catalog.refresh()


def _reroute(spark: SparkSession, args: Arguments) -> None:
    """Check all stored records by the present rules, and move each to the zone where it belongs."""
    catalog = _catalog(spark, args)
    changes_df = reroute(catalog.zones, _build_rules(args))
    catalog.refresh()
    _output_result(changes_df, args)


def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Take the records of some deliveries out of both zones."""
    catalog = _catalog(spark, args)
    removed_df = roll_back(
        catalog.zones, spark.createDataFrame(args.file_id, "bigint").toDF("file_id")
    )
    catalog.refresh()
    _output_result(removed_df, args)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """List the records of which the zones hold fewer or more copies than the files have."""
    deliveries = from_folder(spark, args.input)
    _output_result(
        audit_zones(deliveries, _zones(spark, args), _build_rules(args)).differences,
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the small files of the processed zone into few."""
    catalog = _catalog(spark, args)
    summary_df = compact(catalog.zones, args.rows_per_file)
    catalog.refresh()
    _output_result(summary_df, args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries on a data folder."""
    _output_result(discover_queries()[args.query](spark, args.data), args)


def _build_rules(args: Arguments) -> Rules:
    return standard_rules((*SEVERITIES, *args.allow_severity))


def _build_ingest_options(args: Arguments) -> dict:
    return {
        "rules": _build_rules(args),
        "approved_columns": args.approve,
        "traceable": args.traceable,
    }


def _zones(spark: SparkSession, args: Arguments) -> Zones:
    return Zones(spark, args.processed, args.quarantine)


def _catalog(spark: SparkSession, args: Arguments) -> Catalog:
    return Catalog(_zones(spark, args), args.database)


def _output_result(df: DataFrame, args: Arguments) -> None:
    if args.output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif args.format == "csv":
        # Preserve leading and trailing whitespace, which is often the data quality issue being reported.
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(args.output, header=True, escape='"', **whitespace_options)
    else:
        df.write.parquet(args.output)
