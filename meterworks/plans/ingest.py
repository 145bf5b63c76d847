"""Export ingestion: download and land files, create trial extracts, and read them back."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.errors import MissingInputError
from meterworks.operators.lookup import join_lookup
from meterworks.operators.running import top_n_per_group
from meterworks.rules import DEFAULT_ROW_BOUNDS, TRIAL_ROWS, RowCountBounds
from meterworks.scratch import SizedFrame, new_scratch_path, stash
from meterworks.sinks.exports import export_name, replace_exports
from meterworks.sinks.files import replace_table, store
from meterworks.sources.exports import ExportFolder, missing_columns, drop_empty_lines
from meterworks.sources.fetching import (
    DEFAULT_POLICY,
    FETCHED,
    HTTP_ERROR,
    FetchPolicy,
    Transport,
    http_transport,
)
from meterworks.sources.remote import REFUSED, Download, with_row_limit
from meterworks.sources.stage_csv import RAW_TYPES, read_stage_csv
from meterworks.sources.tables import read_table

log = logging.getLogger(__name__)

LANDED = "landed"


def create_url_table(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(urls, start=1)), "file_id bigint, url string"
    )


def land_exports(
    files: DataFrame,
    landing_dir: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    bounds: RowCountBounds = DEFAULT_ROW_BOUNDS,
    transport: Transport = http_transport,
) -> DataFrame:
    """Download each ``(file_id, url)`` and overwrite ``landing_dir`` with the exports within the row count bounds.

    Returns the same report as :func:`land_download`. Failures are isolated per file.
    """
    return land_download(Download(files, policy, transport), landing_dir, bounds)


def land_download(
    download: Download, path: str, bounds: RowCountBounds, required: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with one CSV file per fetched export that passes the row count and required column checks.

    Returns one row per file: ``attempts``, ``status``, ``raw_row_count`` (null if it was not fetched), its landed
    ``path``, and the final ``error``, ``http_status`` and ``message`` if the download failed.
    """
    count_check = bounds.verdict(F.col("data_rows"))
    status = (
        F.when(F.col("outcome") == REFUSED, HTTP_ERROR)
        .when(F.col("outcome") != FETCHED, F.col("outcome"))
        .when(count_check != "pass", F.concat(count_check, F.lit("_rows")))
    )
    files = download.files
    lines = download.lines(of_files=status.isNull())
    if required:
        valid_files = download.headers.frame.where(
            F.size(missing_columns(required)) == 0
        )
        valid_files = SizedFrame(
            valid_files.select("file_id", F.lit(True).alias("has_columns")),
            download.headers.rows,
        )
        files = files.join(valid_files.frame, "file_id", "left")
        lines = join_lookup(lines, valid_files, ["file_id"], "left_semi", "line_no")
        status = status.when(F.col("has_columns").isNull(), "missing_columns")
    replace_exports(lines, path)
    return files.select(
        "file_id",
        F.col("attempt").alias("attempts"),
        F.coalesce(status, F.lit(LANDED)).alias("status"),
        F.col("data_rows").alias("raw_row_count"),
        F.when(status.isNull(), F.concat(F.lit(f"{path}/"), export_name())).alias(
            "path"
        ),
        "error",
        "http_status",
        "message",
    )


def write_attempt_log(download: Download, path: str) -> DataFrame:
    """Overwrite ``<path>/log`` with all attempts and return it. Write final errors to ``<path>/failed_files``."""
    failed = download.files.where(F.col("outcome") != FETCHED).drop("data_rows")
    report_path = f"{path}/failed_files"
    log.info(
        "%d downloads failed; %s has their last errors",
        replace_table(failed, report_path),
        report_path,
    )
    return store(download.attempts.drop("data_rows"), f"{path}/log")


def download_extract(
    spark: SparkSession,
    url: str,
    target: str,
    limit: int = TRIAL_ROWS,
    policy: FetchPolicy = DEFAULT_POLICY,
    transport: Transport = http_transport,
) -> DataFrame:
    """Fetch the first ``limit`` rows from a CSV API, write the response to ``target`` and read it back.

    The limit is applied server-side, so no extra rows are transferred. Rows are not cleaned and timestamps stay strings.
    """
    request = spark.range(1).select(
        F.col("id").alias("file_id"), F.lit(with_row_limit(url, limit)).alias("url")
    )
    download = Download(request, policy, transport)
    result = download.files.first()
    if result.outcome != FETCHED:
        raise MissingInputError(
            f"the extract was not fetched; attempt {result.attempt} ended with {result.message}"
        )
    # The row limit bounds the response size, so it is safe to coalesce to a single file.
    sorted_lines = (
        download.lines(of_files=F.lit(True)).coalesce(1).sortWithinPartitions("line_no")
    )
    replace_table(sorted_lines.select("line_text"), target, file_format="text")
    return read_stage_csv(spark, target, RAW_TYPES)


def extract_first_rows(
    lines: DataFrame,
    target: str,
    cap: int = TRIAL_ROWS,
    min_rows: int = DEFAULT_ROW_BOUNDS.min_rows,
) -> DataFrame:
    """Extract and return the first ``cap`` data rows of each export with at least ``min_rows`` rows.

    Overwrites ``<target>/extracts`` with the extracts, including headers, and ``<target>/refused_files``
    with the rejected files and their row counts.
    """
    # Sort empty lines last so they never displace data rows, while files with only empty lines are still reported.
    is_empty = F.col("line_text") == ""
    raw_row_count = F.col("raw_row_count")
    head = top_n_per_group(lines, ["file_id"], [is_empty, "line_no"], cap + 1).frame
    counts = stash(
        head.groupBy("file_id").agg(
            F.greatest(F.count_if(~is_empty) - 1, F.lit(0)).alias("raw_row_count")
        )
    )

    valid_files = SizedFrame(counts.frame.where(raw_row_count >= min_rows), counts.rows)
    accepted = join_lookup(
        drop_empty_lines(head), valid_files, ["file_id"], spread_by="place"
    )
    replace_exports(
        accepted.withColumn("line_no", F.col("place")), f"{target}/extracts"
    )
    report_path = f"{target}/refused_files"
    rejected_count = replace_table(
        counts.frame.where(raw_row_count < min_rows), report_path
    )
    log.info(
        "%d files have under %d rows and are listed in %s",
        rejected_count,
        min_rows,
        report_path,
    )
    row_no = (F.col("place") - 1).cast("bigint").alias("row_no")
    return accepted.where("place > 1").select(
        "file_id", row_no, "line_text", raw_row_count
    )


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files and return the folder path."""
    folder = new_scratch_path(spark, "exports")
    replace_exports(read_table(spark, data_dir, "feed_lines"), folder)
    return folder


def ingest_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first 1,000 data rows of each export for a cheap trial run, rejecting exports under 100 rows."""
    return extract_first_rows(
        read_table(spark, data_dir, "feed_lines"), new_scratch_path(spark, "trial")
    )


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every export's data rows and their positions into one typed DataFrame, regardless of column order."""
    return ExportFolder.open(spark, restore_exports(spark, data_dir)).records()
