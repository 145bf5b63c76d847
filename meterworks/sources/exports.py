"""Read CSV exports with differing headers, resolving columns against each file's own header.

Exports come from a folder (:class:`ExportFolder`) or from a table of their lines (:class:`ExportLines`).
In both cases, empty lines are skipped, the first non-empty line of a file is its header, and every later
line is a data row regardless of content. A first pass finds the headers; a lookup join then attaches each
file's column indices to its lines, so a large file is parsed in parallel with one task per block.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks import folders
from meterworks.errors import UnreadableInputError
from meterworks.functions.csv_text import header_names, split_fields, unless_missing
from meterworks.functions.numbers import parse_number, parse_whole_number
from meterworks.functions.times import parse_time
from meterworks.operators.lookup import join_lookup
from meterworks.operators.running import top_n_per_group, with_row_number
from meterworks.rules import DEFAULT_ROW_BOUNDS, RowCountBounds
from meterworks.schema import CORE, EXPORT_ORDER, KNOWN_TYPES
from meterworks.scratch import SizedFrame, stash

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_PARSERS = {
    "timestamp_ntz": parse_time,
    "bigint": parse_whole_number,
    "double": parse_number,
}
_NUMBERED_FILE = r"/file_id=(-?\d+)\.csv\z"
_MAX_COLUMNS = 2_000


@cache
def typed_field(name: str, held_in: str | None = None) -> Column:
    """Parse a string column to its declared type, if any. Missing or unparseable values become null."""
    return _PARSERS.get(KNOWN_TYPES.get(name), unless_missing)(F.col(held_in or name))


def missing_columns(required: Sequence[str] = CORE) -> Column:
    """Return a sorted array of the required columns missing from a file's ``header``."""
    return F.array_except(F.lit(sorted(required)), "header")


def rejection_reason(row_bounds: RowCountBounds = DEFAULT_ROW_BOUNDS) -> Column:
    """Return a file's rejection reason based on its ``header`` and ``data_rows``, or null if it is accepted."""
    row_check = row_bounds.verdict(F.col("data_rows"))
    lacks_columns = F.size(missing_columns()) > 0
    return F.when(row_check != "pass", F.concat(row_check, F.lit("_rows"))).when(
        lacks_columns, "missing_columns"
    )


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_text") != "")


def _layout(names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in ``header``, or -1 if it is absent."""
    return F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in names)
    ).alias("_layout")


def _with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    raw_columns = {
        name: F.get("fields", F.col("_layout")[i]) for i, name in enumerate(names)
    }
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumns(raw_columns)
        .drop("_layout")
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Return the ``header`` names, ``header_line_no`` and ``data_rows`` of each file with a non-empty line."""
    files = (
        drop_empty_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min_by("line_text", "line_no").alias("header"),
            F.min("line_no").alias("header_line_no"),
            (F.count("*") - 1).alias("data_rows"),
        )
    )
    return files.withColumn("header", header_names(F.col("header")))


class ExportLines:
    """Reader for exports stored as a table of ``(file_id, line_no, line_text)``."""

    def __init__(self, lines: DataFrame):
        self._lines = drop_empty_lines(lines)
        self.files, self._file_count = stash(describe_files(lines))

    def data_rows(
        self, names: Sequence[str] = (), file_columns: Sequence[Column] = ()
    ) -> DataFrame:
        """Return each data row with its ``fields``, the ``header_fields`` count and the named columns as strings.

        A column is null if it is not in the header, the line has too few fields or the value is missing.
        ``file_columns`` are additional columns, computed once per row of ``files``.
        """
        layouts = self.files.select(
            "file_id",
            "header_line_no",
            F.size("header").alias("header_fields"),
            _layout(names),
            *file_columns,
        )
        lines = join_lookup(
            self._lines,
            SizedFrame(layouts, self._file_count),
            ["file_id"],
            spread_by="line_no",
        )
        rows = lines.where(F.col("line_no") > F.col("header_line_no")).drop(
            "header_line_no"
        )
        return _with_fields(rows, names).withColumns(
            {name: unless_missing(F.col(name)) for name in names}
        )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file path and block offset."""
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        without_cr.alias("line_text"),
    )


class ExportFolder:
    """Reader for a folder with one CSV file per export.

    ``files`` has one row per export with a non-empty line: ``file_id``, ``path``, ``header`` and ``data_rows``.
    A file named ``file_id=N.csv`` gets ID N; other files are assigned the subsequent IDs in path order.
    """

    def __init__(
        self,
        lines: DataFrame,
        row_cap: int | None = None,
        headers: DataFrame | None = None,
    ):
        """``lines`` must come directly from :func:`with_file_metadata`, still in scan order.

        ``row_cap`` limits the data rows per export before any line is shuffled or split.
        Pass known ``headers`` as ``(file_id, header)`` to skip the first pass.
        In that case only those exports are read, and ``files`` has no ``data_rows`` column.
        """
        self._scan = lines
        self._lines = drop_empty_lines(lines).withColumn(
            "sequence", F.monotonically_increasing_id()
        )
        if row_cap is not None:
            capped_df = top_n_per_group(
                self._lines, ["path"], ["block", "sequence"], row_cap + 1
            ).frame
            self._lines = capped_df.withColumns(
                {"block": F.lit(0), "sequence": F.col("place").cast("bigint")}
            )
        if headers is None:
            files = _describe_paths(self._lines)
        else:
            input_files, _ = folders.list_input_files(lines)
            files = input_files.select(_file_id_from_path(), "path").join(
                headers, "file_id"
            )
        self.files, self._file_count = _with_file_ids(stash(files))

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        row_cap: int | None = None,
        headers: DataFrame | None = None,
    ) -> "ExportFolder":
        folders.require_exists(spark, path)
        return cls(
            with_file_metadata(spark.read.options(**LINE_OPTIONS).text(path)),
            row_cap,
            headers,
        )

    def blank_files(self) -> DataFrame:
        """Return the ``file_id`` (if any) and ``path`` of exports with no header or data."""
        input_files, input_count = folders.list_input_files(self._scan)
        blank_df = input_files.join(self.files, "path", "left_anti").select(
            _file_id_from_path(), "path"
        )
        return blank_df if input_count > self._file_count else blank_df.limit(0)

    def column_names(self) -> list[str]:
        """Return the core columns, followed by all other column names found in any header."""
        name_rows = (
            self.files.select(F.explode("header")).distinct().take(_MAX_COLUMNS + 1)
        )
        if len(name_rows) > _MAX_COLUMNS:
            raise UnreadableInputError(
                f"the headers name over {_MAX_COLUMNS} different columns"
            )
        return [*CORE, *sorted({name for name, in name_rows} - set(CORE))]

    def placed_records(
        self, names: Sequence[str] = CORE, of_files: Column | None = None
    ) -> DataFrame:
        """Parse every line, including headers, into ``file_id``, ``block``, ``sequence`` and a typed ``record`` struct.

        The first three define the source order within one scan. ``of_files`` is a predicate on ``files``; only
        matching files are parsed. Reserved or empty field names are prefixed with ``export_``.
        """
        files = self.files if of_files is None else self.files.where(of_files)
        layouts = SizedFrame(
            files.select("path", "file_id", _layout(names)), self._file_count
        )
        raw_cols = [f"field_{i}" for i in range(len(names))]
        fields_df = _with_fields(
            join_lookup(self._lines, layouts, ["path"], spread_by="sequence"), raw_cols
        )
        typed = (
            typed_field(name, raw_col).alias(_unique_name(name, names))
            for name, raw_col in zip(names, raw_cols)
        )
        return fields_df.select(
            "file_id", "block", "sequence", F.struct(*typed).alias("record")
        )

    def records(
        self, names: Sequence[str] = CORE, of_files: Column | None = None
    ) -> DataFrame:
        """Return data rows with ``file_id``, a 1-based ``row_no`` and typed columns for the lowercase ``names``."""
        # Block boundaries can differ between scans, so materialize this scan before numbering its rows.
        typed_df = stash(self.placed_records(names, of_files)).frame
        block_keys = ["file_id", "block"]
        blocks = typed_df.groupBy(block_keys).agg(
            F.count("*").alias("lines"), F.min("sequence").alias("first")
        )
        first_row_no = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("block")
        ) - F.col("lines")
        offsets = stash(
            blocks.select(*block_keys, (first_row_no - F.col("first")).alias("shift"))
        )
        return (
            join_lookup(typed_df, offsets, block_keys, spread_by="sequence")
            .select(
                "file_id",
                (F.col("sequence") + F.col("shift")).alias("row_no"),
                "record.*",
            )
            .where(F.col("row_no") > 0)
        )


def _unique_name(name: str, names: Sequence[str]) -> str:
    if name in ("", *EXPORT_ORDER):
        while name in names:
            name = f"export_{name}"
    return name


def _file_id_from_path() -> Column:
    return (
        F.regexp_extract("path", _NUMBERED_FILE, 1).try_cast("bigint").alias("file_id")
    )


def _describe_paths(lines: DataFrame) -> DataFrame:
    first_line = F.min_by("line_text", F.struct("block", "sequence"))
    files = lines.groupBy("path").agg(
        first_line.alias("header"), (F.count("*") - 1).alias("data_rows")
    )
    return files.select(
        _file_id_from_path(),
        "path",
        header_names(F.col("header")).alias("header"),
        "data_rows",
    )


def _with_file_ids(files: SizedFrame) -> SizedFrame:
    has_id = F.col("file_id").isNotNull()
    max_id, missing_id_count = files.frame.agg(
        F.max("file_id"), F.count_if(~has_id)
    ).first()
    if not missing_id_count:
        return files
    numbered_df = with_row_number(
        SizedFrame(files.frame.where(~has_id), missing_id_count), ["path"], "rank"
    )
    numbered_df = numbered_df.withColumn("file_id", F.col("rank") + (max_id or 0)).drop(
        "rank"
    )
    return stash(files.frame.where(has_id).unionByName(numbered_df))
