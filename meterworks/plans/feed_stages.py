"""Process remote exports in four separate stages, each reading only the previous stage's persisted output.

The ingest output folder contains the landed ``exports``, a ``files`` manifest with each export's status, path and
row count, and an ``attempts`` log. From the clean stage onward, every row includes its ``file_id`` and ``row_no``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import IntegrityError, MissingInputError
from meterworks.operators.star import FACT_TABLE
from meterworks.plans.ingest import LANDED, land_download, write_attempt_log
from meterworks.plans.load import Target, load_stage
from meterworks.plans.stages import StageCounts, run_clean_stage, run_transform_stage
from meterworks.rules import (
    DEFAULT_ROW_BOUNDS,
    DEFAULT_RULES,
    RowCountBounds,
    TripRules,
)
from meterworks.schema import CORE, FARE, column_types
from meterworks.sinks.files import TableFolder
from meterworks.sources.exports import ExportFolder
from meterworks.sources.fetching import (
    DEFAULT_POLICY,
    FetchPolicy,
    Transport,
    http_transport,
)
from meterworks.sources.remote import Download
from meterworks.sources.stage_csv import read_stage_csv

log = logging.getLogger(__name__)


def run_ingest_stage(
    files_df: DataFrame,
    output_path: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    row_bounds: RowCountBounds = DEFAULT_ROW_BOUNDS,
    transport: Transport = http_transport,
) -> DataFrame:
    """Download each ``(file_id, url)``, land files with enough rows and all core columns, and return the manifest."""
    spark = files_df.sparkSession
    download = Download(files_df, policy, transport)
    write_attempt_log(download, f"{output_path}/attempts")
    TableFolder(spark, output_path).replace(
        "files",
        land_download(download, f"{output_path}/exports", row_bounds, required=CORE),
    )
    manifest_df = read_ingested_files(spark, output_path)
    log.info(
        "files by status: %s; %s/files lists them",
        dict(manifest_df.groupBy("status").count().collect()),
        output_path,
    )
    return manifest_df


def is_ingest_output(spark: SparkSession, path: str) -> bool:
    return all(
        folders.is_complete(spark, f"{path}/{name}") for name in ("exports", "files")
    )


def read_ingested_files(spark: SparkSession, path: str) -> DataFrame:
    if not is_ingest_output(spark, path):
        raise MissingInputError(f"{path} holds no finished ingest")
    return TableFolder(spark, path).read("files")


def clean_ingested(
    spark: SparkSession,
    ingested_path: str,
    output_path: str,
    rules: TripRules = DEFAULT_RULES,
) -> StageCounts:
    """Clean all landed exports into one CSV table with the union of their columns.

    The stage fails if an export is missing or its row count differs from the count recorded at ingest.
    """
    expected_df = read_ingested_files(spark, ingested_path).where(
        (F.col("status") == LANDED) & (F.col("raw_row_count") > 0)
    )
    exports = ExportFolder.open(spark, f"{ingested_path}/exports")
    actual_df = exports.files.select("file_id", "data_rows")
    if (
        mismatch := expected_df.select("file_id", "raw_row_count")
        .subtract(actual_df)
        .first()
    ):
        raise IntegrityError(
            f"export {mismatch.file_id} no longer has the {mismatch.raw_row_count} rows that it landed with"
        )
    return run_clean_stage(exports.records(exports.column_names()), output_path, rules)


def audit_exports(
    spark: SparkSession,
    ingested_path: str,
    cleaned_path: str,
    transformed_path: str,
    target: Target,
) -> DataFrame:
    """Return each export's status, per-stage row counts, and fare and tip totals from the persisted outputs."""
    trips_df = read_stage_csv(spark, transformed_path)
    tip = F.col("tip_amount") if "tip_amount" in column_types(trips_df) else F.lit(0.0)
    stages = [
        (read_stage_csv(spark, cleaned_path), {"clean_rows": F.count("*")}),
        (trips_df, {"transformed_rows": F.count("*"), "tip_total": F.sum(tip)}),
        (
            target.read(FACT_TABLE),
            {"fact_rows": F.count("*"), "fare_total": F.sum(FARE)},
        ),
    ]
    audit_df = read_ingested_files(spark, ingested_path).withColumnRenamed(
        "raw_row_count", "raw_rows"
    )
    for stage_df, metrics in stages:
        file_metrics_df = stage_df.groupBy("file_id").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        audit_df = audit_df.join(file_metrics_df, "file_id", "left")

    is_loaded = F.col("status") == LANDED
    status = (
        F.when(is_loaded, "loaded")
        .when(F.col("raw_rows").isNull(), "not_fetched")
        .otherwise(F.col("status"))
    )

    def metric_if_loaded(name: str) -> Column:
        return F.when(is_loaded, F.coalesce(name, F.lit(0))).alias(name)

    metric_cols = (
        "raw_rows",
        "clean_rows",
        "transformed_rows",
        "fact_rows",
        "fare_total",
        "tip_total",
    )
    return audit_df.select(
        "file_id", status.alias("status"), *map(metric_if_loaded, metric_cols)
    )


def run_all_stages(
    files_df: DataFrame,
    folder: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    row_bounds: RowCountBounds = DEFAULT_ROW_BOUNDS,
    rules: TripRules = DEFAULT_RULES,
    transport: Transport = http_transport,
) -> DataFrame:
    """Run the four stages in order, each writing to a subfolder of ``folder``, and return the per-export audit."""
    spark = files_df.sparkSession
    ingested_path, cleaned_path, transformed_path = (
        f"{folder}/{name}" for name in ("ingested", "clean", "transformed")
    )
    target = TableFolder(spark, f"{folder}/star")
    run_ingest_stage(files_df, ingested_path, policy, row_bounds, transport)
    clean_ingested(spark, ingested_path, cleaned_path, rules)
    run_transform_stage(read_stage_csv(spark, cleaned_path), transformed_path, rules)
    load_stage(spark, transformed_path, target)
    return audit_exports(spark, ingested_path, cleaned_path, transformed_path, target)
