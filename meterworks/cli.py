"""Command-line interface for the full ETL pipeline, individual stages, incremental loads and built-in jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.catalog import jobs
from meterworks.errors import MeterworksError, MissingInputError
from meterworks.operators.trips import valid_trips
from meterworks.plans.etl import run_etl
from meterworks.plans.feed_stages import (
    clean_ingested,
    run_ingest_stage,
    is_ingest_output,
)
from meterworks.plans.feed_sync import FeedSync
from meterworks.plans.increments import IncrementalStar
from meterworks.plans.ingest import LANDED, create_url_table, download_extract
from meterworks.plans.load import Target, load_stage
from meterworks.plans.stages import run_clean_stage, run_transform_stage
from meterworks.rules import DEFAULT_ROW_BOUNDS, TRIAL_ROWS, RowCountBounds, TripRules
from meterworks.scratch import scratch_scope
from meterworks.session import build_session
from meterworks.sinks.database import Database
from meterworks.sinks.files import TableFolder, replace_table
from meterworks.sources.fetching import DEFAULT_POLICY, FetchPolicy, http_transport
from meterworks.sources.stage_csv import read_raw_csv, read_stage_csv
from meterworks.sources.tables import read_parquet
from meterworks.streaming.loads import load_exports
from meterworks.streaming.runner import run_available_now, read_export_stream

_TARGET_HELP = "a folder, or a JDBC URL with credentials in METERWORKS_DB_USER and METERWORKS_DB_PASSWORD"
_FILES_HELP = "a Parquet table of exports to download, with file_id and url"
_FETCH_OPTIONS = (
    "attempts",
    "retry_wait_seconds",
    "connect_timeout_seconds",
    "read_timeout_seconds",
    "user_agent",
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meterworks").setLevel(logging.INFO)
    spark = build_session()
    try:
        with nullcontext() if arguments.keep_working_files else scratch_scope(spark):
            arguments.action(spark, arguments)
    except MeterworksError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report = run_etl(
        spark,
        arguments.folder or arguments.url,
        _build_target(spark, arguments.target),
        rules=_rules(arguments),
        gate=_gate(arguments),
        policy=_build_fetch_policy(arguments),
        row_cap=arguments.row_cap,
        refusals=arguments.refusals,
        strict=arguments.strict,
    )
    if not report.refused_files.isEmpty():
        report.refused_files.show(truncate=False)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    policy = replace(_build_fetch_policy(arguments), row_cap=arguments.row_cap)
    status_df = run_ingest_stage(
        _load_file_list(spark, arguments),
        arguments.output,
        policy,
        _gate(arguments),
        http_transport,
    )
    status_df.orderBy(F.col("status") == LANDED, "file_id").drop(
        "error", "http_status"
    ).show(truncate=False)
    if status_df.where(F.col("status") == LANDED).isEmpty():
        raise MissingInputError("no file was accepted")


def _extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    extract_df = download_extract(
        spark,
        arguments.url,
        arguments.output,
        arguments.limit,
        _build_fetch_policy(arguments),
    )
    print(f"saved {extract_df.count()} rows")


def _clean(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if is_ingest_output(spark, arguments.input):
        clean_ingested(spark, arguments.input, arguments.output, _rules(arguments))
    else:
        run_clean_stage(
            read_raw_csv(spark, arguments.input), arguments.output, _rules(arguments)
        )


def _transform(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_transform_stage(
        read_stage_csv(spark, arguments.input), arguments.output, _rules(arguments)
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_stage(spark, arguments.input, _build_target(spark, arguments.target))


def _append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    trips_df = valid_trips(read_parquet(spark, arguments.input), _rules(arguments))
    IncrementalStar(spark, arguments.star).add(arguments.delivery, trips_df)


def _load_pending_exports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_available_now(
        load_exports(
            read_export_stream(spark, arguments.landing),
            arguments.output,
            _rules(arguments),
            _gate(arguments),
        )
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feed_sync = FeedSync(spark, arguments.folder, _rules(arguments), _gate(arguments))
    feed_sync.run(
        read_parquet(spark, arguments.files),
        _build_fetch_policy(arguments),
        http_transport,
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = jobs()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        print(
            f"stored {replace_table(result_df, arguments.output)} rows in {arguments.output}"
        )
    else:
        result_df.show()


def _build_target(spark: SparkSession, target: str) -> Target:
    if target.startswith("jdbc:"):
        return Database(
            spark,
            target,
            os.environ.get("METERWORKS_DB_USER"),
            os.environ.get("METERWORKS_DB_PASSWORD"),
        )
    return TableFolder(spark, target)


def _rules(arguments: argparse.Namespace) -> TripRules:
    return TripRules(
        **{field.name: getattr(arguments, field.name) for field in fields(TripRules)}
    )


def _gate(arguments: argparse.Namespace) -> RowCountBounds:
    return RowCountBounds(arguments.min_rows, arguments.max_rows)


def _build_fetch_policy(arguments: argparse.Namespace) -> FetchPolicy:
    headers = {
        name.strip(): value.strip()
        for name, _, value in (line.partition(":") for line in arguments.header)
    }
    return FetchPolicy(
        headers=headers, **{name: getattr(arguments, name) for name in _FETCH_OPTIONS}
    )


def _load_file_list(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return (
        read_parquet(spark, arguments.files)
        if arguments.files
        else create_url_table(spark, arguments.url)
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--keep-working-files",
        action="store_true",
        help="leave them under spark.checkpoint.dir",
    )
    rules_parser = argparse.ArgumentParser(add_help=False)
    for field in fields(TripRules):
        option = f"--{field.name.replace('_', '-')}"
        rules_parser.add_argument(
            option,
            type=field.type,
            default=field.default,
            metavar="N",
            help="default %(default)s",
        )
    bounds_parser = argparse.ArgumentParser(add_help=False)
    bounds_parser.add_argument(
        "--min-rows",
        type=int,
        default=DEFAULT_ROW_BOUNDS.min_rows,
        metavar="N",
        help="default %(default)s",
    )
    bounds_parser.add_argument(
        "--max-rows", type=int, metavar="N", help="refuse exports with more rows"
    )
    fetch_parser = argparse.ArgumentParser(add_help=False)
    for name in _FETCH_OPTIONS:
        default = getattr(DEFAULT_POLICY, name)
        fetch_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help="default %(default)s",
        )
    fetch_parser.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="'NAME: VALUE'",
        help="may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="meterworks", description="Turn cab meter records into a star schema."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, rules_parser, bounds_parser, fetch_parser],
        help="take CSV exports to a published star",
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="a folder of CSV exports")
    source_group.add_argument(
        "--url", action="append", help="an export to download; may be repeated"
    )
    run_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    run_parser.add_argument(
        "--refusals", help="a folder for the table of refused files"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="publish nothing if any file is refused"
    )
    run_parser.add_argument(
        "--row-cap",
        type=int,
        metavar="N",
        help="keep only the first N rows of each export",
    )
    run_parser.set_defaults(action=_run)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[common_parser, bounds_parser, fetch_parser],
        help="download, check and land exports",
    )
    source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", help=_FILES_HELP)
    source_group.add_argument(
        "--url", action="append", help="an export to download; may be repeated"
    )
    ingest_parser.add_argument("output", help="the folder to hand to the clean command")
    ingest_parser.add_argument(
        "--row-cap", type=int, metavar="N", help="stop each download after N rows"
    )
    ingest_parser.set_defaults(action=_ingest)

    extract_parser = subparsers.add_parser(
        "extract",
        parents=[common_parser, fetch_parser],
        help="save the first rows of a CSV API",
    )
    extract_parser.add_argument("url")
    extract_parser.add_argument("output")
    extract_parser.add_argument(
        "--limit", type=int, default=TRIAL_ROWS, metavar="N", help="default %(default)s"
    )
    extract_parser.set_defaults(action=_extract)

    for name, action, description in (
        ("clean", _clean, "drop incomplete and out-of-range records"),
        ("transform", _transform, "add the features and drop implausible trips"),
    ):
        stage_parser = subparsers.add_parser(
            name,
            parents=[common_parser, rules_parser],
            help=f"{description}, from CSV to CSV",
        )
        stage_parser.add_argument("input")
        stage_parser.add_argument("output")
        stage_parser.set_defaults(action=action)

    load_parser = subparsers.add_parser(
        "load", parents=[common_parser], help="publish the star of transformed CSV"
    )
    load_parser.add_argument("input")
    load_parser.add_argument("target", help=_TARGET_HELP)
    load_parser.set_defaults(action=_load)

    append_parser = subparsers.add_parser(
        "append",
        parents=[common_parser, rules_parser],
        help="add a Parquet delivery to a growing star",
    )
    append_parser.add_argument("input")
    append_parser.add_argument("star")
    append_parser.add_argument(
        "--delivery",
        type=int,
        required=True,
        metavar="N",
        help="a number is loaded only once",
    )
    append_parser.set_defaults(action=_append)

    catch_up_parser = subparsers.add_parser(
        "catch-up",
        parents=[common_parser, rules_parser, bounds_parser],
        help="load the newly landed exports",
    )
    catch_up_parser.add_argument("landing")
    catch_up_parser.add_argument("output")
    catch_up_parser.set_defaults(action=_load_pending_exports)

    sync_parser = subparsers.add_parser(
        "sync",
        parents=[common_parser, rules_parser, bounds_parser, fetch_parser],
        help="load the exports not fetched yet",
    )
    sync_parser.add_argument("files", help=_FILES_HELP)
    sync_parser.add_argument(
        "folder", help="where the star and the record of files are kept"
    )
    sync_parser.set_defaults(action=_sync)

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run a ready-made job on a data folder"
    )
    job_parser.add_argument("name", choices=jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--output",
        help="store the result here as Parquet instead of showing its first rows",
    )
    job_parser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser
