"""File-based sinks that write whole tables and count rows during the write."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterworks import folders
from meterworks.counting import RowCounter
from meterworks.errors import OutputConflictError
from meterworks.schema import column
from meterworks.session import using_settings

# Standard CSV: quotes are escaped by doubling, and whitespace around fields is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Multiline CSV files are not splittable, so cap each file at a row count that one task can handle.
_CSV_ROWS_PER_FILE = 1_000_000

# By default, Spark sorts all of a task's rows to write one partition at a time. Concurrent writers keep a file
# open per partition instead, and a task sorts only the rows that remain once it reaches this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Name prefixes of the entries that a completed or interrupted write leaves in its output directory.
_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)


def write_table(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Write a table and return its row count. The success marker is written last."""
    counter = RowCounter(df)
    writer = counter.frame.write.option(MARK_SUCCESS, "true")
    with using_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        writer.save(
            path,
            format=file_format,
            mode=mode,
            partitionBy=list(partition_by) or None,
            **options,
        )
    return counter.result(recount=df.count)


def require_replaceable(df: DataFrame, path: str, also: Sequence[str] = ()) -> None:
    """Raise if ``df`` reads from ``path``, or if ``path`` contains anything other than previous output.

    This prevents a mistyped path from overwriting input data or unrelated files. ``also`` lists
    name prefixes to allow in addition to Spark's own.
    """
    if folders.is_empty(df.sparkSession, path):
        return
    if unexpected_entry := folders.find_unexpected_entry(
        df.sparkSession, path, [*_OUTPUT_PREFIXES, *also]
    ):
        raise OutputConflictError(
            f"{path} holds {unexpected_entry}, which is not part of an earlier output"
        )
    if folders.is_read_from_path(df, path):
        raise OutputConflictError(
            f"{path} holds the input of the table that is to replace it"
        )


def replace_table(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Overwrite the table at ``path`` and return the number of rows written."""
    require_replaceable(df, path, also=[f"{name}=" for name in partition_by[:1]])
    return write_table(
        df,
        path,
        file_format=file_format,
        mode="overwrite",
        partition_by=partition_by,
        partitionOverwriteMode="static",
        **options,
    )


def replace_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV files that include a header. Timestamps keep any fractional seconds."""
    output_cols = [
        (
            column(name).cast("string").alias(name)
            if dtype == "timestamp_ntz"
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    return replace_table(
        df.select(output_cols),
        path,
        file_format="csv",
        lineSep="\n",
        maxRecordsPerFile=str(_CSV_ROWS_PER_FILE),
        **CSV_DIALECT,
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    replace_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class TableFolder:
    """A publish target that stores each table as Parquet in a subdirectory named after the table."""

    spark: SparkSession
    path: str

    def replace(self, table_name: str, df: DataFrame) -> int:
        return replace_table(df, f"{self.path}/{table_name}")

    def read(self, table_name: str) -> DataFrame:
        folders.require_exists(self.spark, f"{self.path}/{table_name}")
        return self.spark.read.parquet(f"{self.path}/{table_name}")
