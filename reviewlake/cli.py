"""Command-line interface for running lakehouse jobs and dataset queries."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from reviewlake import queries, schemas
from reviewlake.cleaning.audits import summarize_staging
from reviewlake.cleaning.reconciling import reconcile
from reviewlake.learning.local_classifier import load_model_labeller
from reviewlake.plans.adopt import adopt_database, adopt_staged
from reviewlake.plans.catch_up import catch_up
from reviewlake.plans.lakehouse import Lakehouse, create_scratch_lakehouse
from reviewlake.plans.process import process_all
from reviewlake.plans.relabel import relabel
from reviewlake.plans.repair import repair
from reviewlake.plans.run import ALL_STEPS, INCREMENTAL, MODES, STEPS, PipelineRun
from reviewlake.plans.sync import compact
from reviewlake.sentiment import labellers
from reviewlake.sentiment.classifier import label_store
from reviewlake.sentiment.hosted import HostedLabeller
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits
from reviewlake.sentiment.prompts import INSTRUCTION
from reviewlake.session import session_builder, unique_name
from reviewlake.sources.database import StagingDatabase
from reviewlake.sources.inventory import list_files, summarize_zones
from reviewlake.sources.jdbc import Database
from reviewlake.sources.published import with_safe_partitions
from reviewlake.sources.run_folders import import_run_folders
from reviewlake.sources.staging import RETENTION_DAYS
from reviewlake.streaming.core import read_raw_stream
from reviewlake.streaming.intake import start_refresh_stream
from reviewlake.warehouse.serving import ServedWarehouse

# Read database credentials from the environment to keep them out of process listings.
JDBC_ENV_VARS = {"user": "REVIEWLAKE_JDBC_USER", "password": "REVIEWLAKE_JDBC_PASSWORD"}

EXIT_ASSERTIONS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewlake").setLevel(logging.INFO)
    return args.command(args) or 0


def _run(args: Namespace) -> int:
    """Run the collect, process and model steps, or a single step."""
    lake = _create_lakehouse(args)
    payloads = args.payloads and lake.spark.read.schema(schemas.PAYLOADS).parquet(
        args.payloads
    )
    run = PipelineRun(
        lake, args.mode, payloads, _create_labeller(lake, args), args.day, args.name
    )
    return 0 if run.execute(args.step) else EXIT_ASSERTIONS_FAILED


def _catch_up(args: Namespace) -> None:
    """Load all pending arrival dates, oldest first."""
    lake = _create_lakehouse(args)
    _write_or_show(
        catch_up(lake, _create_labeller(lake, args)).orderBy(
            "arrival_date", "platform"
        ),
        args,
    )


def _watch(args: Namespace) -> None:
    """Ingest raw files as they arrive and refresh the models."""
    lake = _create_lakehouse(args)
    raw = read_raw_stream(lake.spark, lake.raw.root)
    start_refresh_stream(
        lake, raw, _create_labeller(lake, args), args.every
    ).awaitTermination()


def _relabel(args: Namespace) -> None:
    """Retry labelling the reviews that were loaded as neutral."""
    lake = _create_lakehouse(args)
    print(f"{relabel(lake, _create_labeller(lake, args))} reviews relabelled")


def _import_uploads(args: Namespace) -> None:
    """Copy the run folders of stand-alone collectors into the raw zone."""
    import_run_folders(_create_lakehouse(args).raw, args.uploads, args.day)


def _adopt(args: Namespace) -> None:
    """Bootstrap the lake and the staging table from a Parquet table or the staging database."""
    lake = _create_lakehouse(args)
    if args.staged:
        adopt_staged(lake, lake.spark.read.schema(schemas.STAGED).parquet(args.staged))
    elif lake.database:
        adopt_database(lake, lake.database)
    else:
        raise SystemExit("adopt needs a Parquet table or --jdbc-url")


def _repair(args: Namespace) -> int:
    """Repair or quarantine the rows that fail the assertions, and rebuild the models."""
    return 0 if repair(_create_lakehouse(args)) else EXIT_ASSERTIONS_FAILED


def _compare(args: Namespace) -> None:
    """Dry-run a backfill and list the reviews it would add, remove or change."""
    lake = _create_lakehouse(args)
    scratch_lake = create_scratch_lakehouse(lake.spark)
    process_all(scratch_lake, lake.raw.read(), _create_labeller(lake, args))
    _write_or_show(reconcile(scratch_lake.staging.read(), lake.staging.read()), args)


def _serve(args: Namespace) -> None:
    """Replace the dimension, fact and mart tables in a database with the latest build."""
    lake = _create_lakehouse(args)
    lake.warehouse.publish(lake.staging.locations())
    ServedWarehouse(lake.warehouse, _create_database(args.url)).publish()


def _archive(args: Namespace) -> None:
    """Archive staged rows ingested before the retention window."""
    _create_lakehouse(args).staging.archive_old(args.day, args.keep_days)


def _compact(args: Namespace) -> None:
    """Compact the accumulated loads in the lake and in hot staging."""
    compact(_create_lakehouse(args))


def _export(args: Namespace) -> None:
    """Export the lake to a new folder, in any format that the session has a connector for."""
    processed = _create_lakehouse(args).processed
    writer = with_safe_partitions(processed.read()).write.partitionBy(
        *processed.partition_by
    )
    writer.format(args.format).save(args.target)


def _status(args: Namespace) -> None:
    """Show the staged row counts, the stored files and the latest runs."""
    lake = _create_lakehouse(args)
    for report in (
        summarize_staging(lake.staging.read()).orderBy("breakdown", "category"),
        summarize_zones(list_files(lake.spark, lake.root)).orderBy("is_total", "zone"),
        lake.run_log.read().orderBy("ended_at", ascending=False),
    ):
        report.show(truncate=False)


def _sql(args: Namespace) -> None:
    """Run a SQL query on the published models."""
    lake = _create_lakehouse(args)
    lake.warehouse.publish(lake.staging.locations())
    _write_or_show(lake.spark.sql(args.text), args)


def _query(args: Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(queries.by_name()[args.name](_get_session(), args.data), args)


def _list(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in queries.by_name().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _create_database(url: str) -> Database:
    credentials = {
        key: value
        for key, env_var in JDBC_ENV_VARS.items()
        if (value := os.getenv(env_var))
    }
    return Database(_get_session(), url, credentials)


def _create_lakehouse(args: Namespace) -> Lakehouse:
    quarantine_path = f"{args.root}/quarantine_database"
    staging_db = args.jdbc_url and StagingDatabase(
        _create_database(args.jdbc_url), quarantine_path, args.jdbc_table
    )
    publish_args = args.publish_as, args.table_format
    return Lakehouse(_get_session(), args.root, args.prefix, staging_db, *publish_args)


def _create_labeller(lake: Lakehouse, args: Namespace) -> labellers.Labeller:
    limits = CallLimits(pause=args.pause, calls_per_day=args.calls_per_day)
    if args.model:
        call_log_path = f"{lake.root}/label_calls"
        return HostedLabeller(
            lake.spark, call_log_path, args.model, limits, args.instruction
        )
    if args.classifier:
        store = label_store(lake.spark, f"{lake.root}/labels")
        return labellers.classifier_labeller(args.classifier, store, limits)
    if args.saved_model:
        return load_model_labeller(args.saved_model)
    if args.lexicon:
        terms = lake.spark.read.schema(schemas.SENTIMENT_LEXICON).parquet(args.lexicon)
        return labellers.lexicon_labeller(terms)
    return labellers.all_neutral


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", required=True, help="the lakehouse folder, any Hadoop URI"
    )
    lake_parser.add_argument(
        "--prefix", default="", help="put before the catalog namespaces"
    )

    staging_parser = ArgumentParser(add_help=False, parents=[lake_parser])
    staging_parser.add_argument(
        "--jdbc-url", help="also stage the reviews in this database"
    )
    staging_parser.add_argument("--jdbc-table", default="staging.reviews")
    staging_parser.add_argument(
        "--publish-as", help="also keep the lake readable under this table name"
    )
    staging_parser.add_argument(
        "--table-format", default="parquet", help="that table's format"
    )

    load_parser = ArgumentParser(add_help=False, parents=[staging_parser])
    labeller_group = load_parser.add_mutually_exclusive_group()
    labeller_group.add_argument(
        "--lexicon", help="label with this Parquet table of terms and kinds"
    )
    labeller_group.add_argument(
        "--saved-model", help="label with the local classifier saved here"
    )
    labeller_group.add_argument(
        "--classifier", type=resolve_name, help="module:function, texts to labels"
    )
    labeller_group.add_argument(
        "--model", type=resolve_name, help="module:function, prompt to answer"
    )
    load_parser.add_argument(
        "--instruction", default=INSTRUCTION, help="what a prompt starts with"
    )
    load_parser.add_argument(
        "--pause",
        type=_parse_seconds,
        default=HOSTED_LIMITS.pause,
        help="seconds per call",
    )
    load_parser.add_argument(
        "--calls-per-day", type=int, default=HOSTED_LIMITS.calls_per_day
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise"
    )

    parser = ArgumentParser(prog="reviewlake", description=__doc__)
    parser.set_defaults(jdbc_url=None, publish_as=None, table_format=None)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *parents: ArgumentParser) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    day_kwargs = {"type": date.fromisoformat, "default": datetime.now(UTC).date()}
    run_parser = add_command("run", _run, load_parser)
    run_parser.add_argument("--step", choices=[*STEPS, ALL_STEPS], default=ALL_STEPS)
    run_parser.add_argument("--mode", choices=MODES, default=INCREMENTAL)
    run_parser.add_argument(
        "--payloads", help="Parquet table of captured responses, to collect"
    )
    run_parser.add_argument(
        "--day", help="the arrival day to process (default: today, UTC)", **day_kwargs
    )
    run_parser.add_argument(
        "--name", default=unique_name(), help="repeat it to resume a failed run"
    )
    add_command("catch-up", _catch_up, load_parser, output_parser)
    watch_parser = add_command("watch", _watch, load_parser)
    watch_parser.add_argument(
        "--every",
        type=_parse_seconds,
        help="seconds between polls (default: poll once)",
    )
    add_command("relabel", _relabel, load_parser)
    uploads_parser = add_command("import-uploads", _import_uploads, lake_parser)
    uploads_parser.add_argument(
        "uploads", help="the folder that holds <platform>/<yyyyMMdd_HHmmss>"
    )
    uploads_parser.add_argument(
        "--day", type=date.fromisoformat, help="import only this day"
    )
    adopt_parser = add_command("adopt", _adopt, staging_parser)
    adopt_parser.add_argument(
        "staged", nargs="?", help="Parquet table of staged reviews with lineage"
    )
    add_command("repair", _repair, staging_parser)
    add_command("compare", _compare, load_parser, output_parser)
    add_command("publish-database", _serve, lake_parser).add_argument(
        "url", help="the JDBC address"
    )
    archive_parser = add_command("archive", _archive, lake_parser)
    archive_parser.add_argument(
        "--day", help="the last day to count from (default: today, UTC)", **day_kwargs
    )
    archive_parser.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    add_command("compact", _compact, staging_parser)
    export_parser = add_command("export", _export, lake_parser)
    export_parser.add_argument("target")
    export_parser.add_argument(
        "--format", default="parquet", help="for example orc, json or delta"
    )
    add_command("status", _status, lake_parser)
    add_command("sql", _sql, lake_parser, output_parser).add_argument("text")
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=queries.by_name(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    add_command("list", _list)
    return parser
