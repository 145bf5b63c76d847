"""End-to-end ETL pipeline from CSV exports to a published star schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.counting import RowCounter
from meterworks.errors import MissingInputError, RejectedFilesError
from meterworks.operators.star import FACT_MEASURES, FACT_TABLE, build_star
from meterworks.operators.trips import prevent_filter_pushdown, valid_trips
from meterworks.plans.ingest import (
    LANDED,
    land_exports,
    create_url_table,
    restore_exports,
)
from meterworks.plans.load import Target, publish_star, read_star
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    TRIAL_ROWS,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import CORE, PAYMENT, PICKUP
from meterworks.scratch import new_scratch_path, stash
from meterworks.sinks.files import TableFolder, replace_table
from meterworks.sources.exports import ExportFolder, rejection_reason
from meterworks.sources.fetching import (
    DEFAULT_POLICY,
    FetchPolicy,
    Transport,
    http_transport,
)

log = logging.getLogger(__name__)

_SOURCE_ORDER = ("file_id", "block", "sequence")


@dataclass(frozen=True)
class RunReport:
    """Row counts for the accepted files. ``refused_files`` has ``file_id``, ``path`` and ``reason`` columns."""

    rows_read: int
    removed_by_cleaning: int
    removed_as_anomalies: int
    rows_loaded: dict[str, int]
    refused_files: DataFrame


def run_etl(
    spark: SparkSession,
    source: str | Sequence[str],
    target: str | Target,
    *,
    rules: TripRules = DEFAULT_RULES,
    gate: RowCountBounds = DEFAULT_ROW_BOUNDS,
    row_cap: int | None = None,
    refusals: str | None = None,
    strict: bool = False,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport = http_transport,
) -> RunReport:
    """Validate, clean, transform and load exports from a folder or a list of URLs.

    ``row_cap`` limits each export to its first rows. A file is accepted if it has all core columns and
    meets the row count bounds in ``gate``. Rejected files are listed in a table at ``refusals``, which
    defaults to a scratch path. The target (a folder or database) is written only if at least one file
    is accepted; ``strict`` requires all files to be accepted.
    """
    folder, failed_downloads_df = source, None
    if not isinstance(source, str):
        folder = new_scratch_path(spark, "landing")
        failed_downloads_df = _download_to_landing(
            spark, source, folder, replace(policy, row_cap=row_cap), gate, transport
        )

    exports = ExportFolder.open(spark, folder, row_cap)
    reason = rejection_reason(gate)
    rejected_df = exports.files.select(
        "file_id", "path", reason.alias("reason")
    ).dropna(subset="reason")
    rejected_df = rejected_df.union(
        exports.blank_files().withColumn("reason", F.lit("too_few_rows"))
    )
    rejected_path = refusals or new_scratch_path(spark, "refused-files")
    rejected_count = replace_table(
        (
            rejected_df
            if failed_downloads_df is None
            else rejected_df.union(failed_downloads_df)
        ),
        rejected_path,
    )
    rejected_df = spark.read.schema(rejected_df.schema).parquet(rejected_path)
    log.info("%d files were refused; %s has the reasons", rejected_count, rejected_path)
    rows_read = exports.files.where(reason.isNull()).agg(F.sum("data_rows")).first()[0]
    if rows_read is None:
        raise MissingInputError(
            f"no file was accepted; refused: {_count_by_reason(rejected_df)}"
        )
    if strict and rejected_count:
        raise RejectedFilesError(
            f"not every file was accepted; refused: {_count_by_reason(rejected_df)}"
        )

    trips_df, clean_count = _materialize_valid_trips(
        exports.placed_records(of_files=reason.isNull()), rules
    )
    star = build_star(trips_df, _SOURCE_ORDER)
    loaded_counts = publish_star(
        star, TableFolder(spark, target) if isinstance(target, str) else target
    )
    removed_counts = (rows_read - clean_count, clean_count - loaded_counts[FACT_TABLE])
    log.info(
        "read %d rows; cleaning removed %d and the anomaly filter %d",
        rows_read,
        *removed_counts,
    )
    return RunReport(rows_read, *removed_counts, loaded_counts, rejected_df)


def _materialize_valid_trips(
    lines_df: DataFrame, rules: TripRules
) -> tuple[DataFrame, int]:
    """Parse the lines, count clean rows and materialize valid trips in one pass. Cleaning drops header rows."""
    records_df = prevent_filter_pushdown(
        lines_df.select(*_SOURCE_ORDER, "record.*"), CORE
    )
    cleaned_df = records_df.where(F.col(PICKUP).isNotNull() & rules.ranges_ok())
    counter = RowCounter(cleaned_df)
    trips = stash(
        valid_trips(counter.frame, rules).select(
            *_SOURCE_ORDER, PICKUP, PAYMENT, *FACT_MEASURES
        )
    )
    return trips.frame, counter.result(recount=cleaned_df.count)


def _count_by_reason(rejected_df: DataFrame) -> dict[str, int]:
    return dict(rejected_df.groupBy("reason").count().collect())


def _download_to_landing(
    spark: SparkSession,
    urls: Sequence[str],
    folder: str,
    policy: FetchPolicy,
    gate: RowCountBounds,
    transport: Transport,
) -> DataFrame:
    """Download the URLs to the landing folder and return the failed or rejected ones with their status."""
    files_df = create_url_table(spark, urls)
    failed_df = land_exports(files_df, folder, policy, gate, transport).where(
        F.col("status") != LANDED
    )
    return failed_df.join(files_df, "file_id").select("file_id", "url", "status")


def trip_etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a star schema and return the facts joined to their dimension attributes."""
    target = TableFolder(spark, new_scratch_path(spark, "star"))
    run_etl(spark, restore_exports(spark, data_dir), target)
    return read_star(target).resolve()


def trial_etl_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a feed by loading only the first 1,000 rows of each export into a star schema."""
    target = TableFolder(spark, new_scratch_path(spark, "trial-star"))
    run_etl(spark, restore_exports(spark, data_dir), target, row_cap=TRIAL_ROWS)
    return read_star(target).resolve()
