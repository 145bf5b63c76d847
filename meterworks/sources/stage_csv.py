"""Read CSV files that share one header: the input of the cleaning stage and the output of any stage.

Columns are typed by name, and those without a declared type remain strings. Missing and unparseable values
become null; infinities are preserved. If the files have no source order columns, the
:data:`FILE_ORDER` columns are added, and downstream stages propagate them.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.functions.csv_text import unless_missing
from meterworks.functions.numbers import parse_whole_number
from meterworks.functions.times import parse_time
from meterworks.schema import (
    EXPORT_ORDER,
    KNOWN_TYPES,
    ROW_ID,
    TIMES,
    column,
    column_types,
)
from meterworks.sinks.files import CSV_DIALECT

FILE_ORDER = {"source_file": "string", "source_block": "bigint", "source_row": "bigint"}

# Column types for raw records, whose timestamps remain strings until cleaning.
RAW_TYPES = {**KNOWN_TYPES, **dict.fromkeys(TIMES, "string")}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read meter records, one per line with any line ending. Large files are split across tasks."""
    return _read_csv(spark, path, RAW_TYPES)


def read_stage_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] = KNOWN_TYPES
) -> DataFrame:
    """Read a stage's output. Fields may contain line breaks, so each file is read by a single task."""
    return _read_csv(spark, path, types, multiLine="true", lineSep="\n")


def source_order(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define the source row order of a DataFrame read by this module."""
    columns = set(column_types(df))
    return next(
        (order for order in (EXPORT_ORDER, (ROW_ID,)) if columns.issuperset(order)),
        tuple(FILE_ORDER),
    )


def _read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], **options: str
) -> DataFrame:
    folders.require_exists(spark, path)
    # Disable enforceSchema so that a file with a mismatched header fails instead of being silently misread.
    raw_df = spark.read.options(enforceSchema="false", **CSV_DIALECT, **options).csv(
        path
    )
    types = {**dict.fromkeys(source_order(raw_df), "bigint"), **FILE_ORDER, **types}
    typed_columns = [
        _cast_column(name, types.get(name.lower(), "string")) for name in raw_df.columns
    ]
    if not set(source_order(raw_df)) <= set(column_types(raw_df)):
        sort_keys = (
            F.col("_metadata.file_name"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        )
        typed_columns += [key.alias(name) for key, name in zip(sort_keys, FILE_ORDER)]
    return raw_df.select(typed_columns)


@cache
def _cast_column(name: str, kind: str) -> Column:
    raw_col = column(name)
    if kind == "timestamp_ntz":
        return parse_time(raw_col).alias(name)
    value = (
        parse_whole_number(raw_col)
        if kind in ("bigint", "int")
        else unless_missing(raw_col)
    )
    return value.try_cast(kind).alias(name)
