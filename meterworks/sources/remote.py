"""Download CSV exports on the executors.

The first request for a file also returns its size. If the source supports range requests, the rest of a large
file is fetched in parallel splits. All splits share the file's retry budget: each is requested once, and failed
splits are retried only while the file's total failure count is below the attempt limit.
"""

import time
from collections.abc import Iterator
from dataclasses import replace
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterworks.operators.lookup import join_lookup, get_shuffle_partitions
from meterworks.operators.running import with_window_columns, position, running_sum
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.exports import describe_files
from meterworks.sources.fetching import (
    EVENT_SCHEMA,
    FETCHED,
    HTTP_ERROR,
    PASSING_FAULTS,
    UNREADABLE,
    FetchPolicy,
    Transport,
    fetch_split,
)

RETRIED = "retried"
GAVE_UP = "gave_up"
REFUSED = "refused"

_REQUEST_KEYS = ["file_id", "start", "attempt"]

# Events are partitioned by kind, so outcomes and headers can be read without scanning all lines.
_FIRST_LINE = "first_line"
_LATER_LINE = "later_line"
_ENDING = "ending"


def with_row_limit(url: str, limit: int, parameter: str = "$limit") -> str:
    """Set the URL's row limit query parameter, replacing any existing value."""
    parts = urlsplit(url)
    other_params = [
        item
        for item in parts.query.split("&")
        if item and unquote(item.partition("=")[0]) != parameter
    ]
    return parts._replace(
        query="&".join([*other_params, f"{parameter}={limit}"])
    ).geturl()


class Download:
    """The materialized result of fetching each ``(file_id, url)`` in a table.

    ``attempts`` has one row per file and ``attempt``, with its ``url``, ``error``, ``http_status``, ``message``
    and ``outcome``: ``fetched``, ``retried``, ``gave_up``, ``refused`` or ``unreadable``. A download is
    unreadable if it is not valid UTF-8, is missing lines, or the source file changed between splits.

    ``files`` has each file's last attempt. In both, ``data_rows`` is counted from the stored copy of a fetched file.
    """

    def __init__(self, urls: DataFrame, policy: FetchPolicy, transport: Transport):
        events = _fetch_files(urls, policy, transport)
        self._lines = events.where(F.col("kind") != _ENDING).select(
            *_REQUEST_KEYS, "line_no", "line_text", "kind"
        )
        self._requests = stash(
            _get_end_events(events).join(
                self._lines.groupBy(_REQUEST_KEYS).count(), _REQUEST_KEYS, "left"
            )
        )
        self.attempts = stash(
            _number_attempts(self._requests.frame, policy.attempts)
        ).frame
        self.files = self.attempts.where(F.col("outcome") != RETRIED)

    @cached_property
    def headers(self) -> SizedFrame:
        """The ``file_id`` and ``header`` names of each non-empty fetched file. A header always starts a split."""
        first_lines = self._fetched(
            self._lines.where(F.col("kind") == _FIRST_LINE), F.lit(True)
        )
        return stash(describe_files(first_lines).select("file_id", "header"))

    def lines(self, of_files: Column) -> DataFrame:
        """Return ``(file_id, line_no, line_text)`` for the fetched files that match a predicate on ``files``."""
        return self._fetched(self._lines, of_files)

    def numbered_lines(self, of_files: Column) -> DataFrame:
        """Return :meth:`lines` with ``place``, the 1-based position of each line in its file.

        Line numbers are contiguous within a split, so only the splits need to be sorted.
        """
        is_complete = (F.col("outcome") == FETCHED) & (F.col("count") == F.col("lines"))
        splits = _with_split_offsets(
            SizedFrame(self._requests.frame.where(is_complete), self._requests.rows)
        )
        lines = join_lookup(
            self._lines,
            self._wanted(splits, of_files),
            _REQUEST_KEYS,
            spread_by="line_no",
        )
        line_position = F.col("first_place") + (
            F.col("line_no") - F.col("start")
        ) * F.col("copies")
        return lines.select(
            "file_id", "line_no", "line_text", line_position.alias("place")
        )

    def _fetched(self, lines: DataFrame, of_files: Column) -> DataFrame:
        splits = self._requests.frame.where(F.col("outcome") == FETCHED).select(
            _REQUEST_KEYS
        )
        fetched_lines = join_lookup(
            lines, self._wanted(splits, of_files), _REQUEST_KEYS, "left_semi", "line_no"
        )
        return fetched_lines.select("file_id", "line_no", "line_text")

    def _wanted(self, splits: DataFrame, of_files: Column) -> SizedFrame:
        files = self.files.where((F.col("outcome") == FETCHED) & of_files)
        return SizedFrame(
            splits.join(files, "file_id", "left_semi"), self._requests.rows
        )


def _fetch_files(
    urls: DataFrame, policy: FetchPolicy, transport: Transport
) -> DataFrame:
    events = _fetch(urls.withColumn("start", F.lit(0)), policy, transport)
    split_starts = F.explode(
        F.sequence(
            F.lit(policy.piece_bytes), F.col("size") - 1, F.lit(policy.piece_bytes)
        )
    )
    pending = (
        _get_end_events(events)
        .where(F.col("size") > policy.piece_bytes)
        .withColumn("start", split_starts)
    )
    is_transient = F.col("outcome").isin(*PASSING_FAULTS)
    for attempt in range(1, policy.attempts + 1):
        if pending.isEmpty():
            break
        if attempt > 1:
            time.sleep(policy.retry_wait_seconds)
        new_events = _fetch(pending, replace(policy, attempts=1), transport).withColumn(
            "attempt", F.lit(attempt)
        )
        events = events.union(new_events)
        can_retry = (F.count_if(is_transient) < policy.attempts) & F.every(
            is_transient | (F.col("outcome") == FETCHED)
        )
        retryable_files = (
            _get_end_events(events)
            .groupBy("file_id")
            .agg(can_retry.alias("has_hope"))
            .where("has_hope")
        )
        pending = (
            _get_end_events(new_events)
            .where(is_transient)
            .join(retryable_files, "file_id", "left_semi")
        )
    return events


def _fetch(splits: DataFrame, policy: FetchPolicy, transport: Transport) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from fetch_split(**split, policy=policy, transport=transport)

    # The table of splits is tiny but each row is a download, so set the partition count explicitly.
    partitioned = splits.repartition(
        get_shuffle_partitions(splits.sparkSession), "file_id", "start"
    )
    events = partitioned.select("file_id", "url", "start").mapInArrow(
        fetch_partition, from_arrow_schema(EVENT_SCHEMA)
    )
    kind = (
        F.when(F.col("outcome").isNotNull(), _ENDING)
        .when(F.col("line_no") == F.col("start"), _FIRST_LINE)
        .otherwise(_LATER_LINE)
    )
    return stash(events.withColumn("kind", kind), partition_by=["kind"]).frame


def _get_end_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == _ENDING).drop("line_no", "line_text", "kind")


def _with_split_offsets(splits: SizedFrame) -> DataFrame:
    """Return the position of each split's first line in the file (``first_place``) and its number of ``copies``.

    A file listed twice may be downloaded twice. The duplicate lines are then interleaved, as in the landed file.
    """
    window_columns = {"number": position(), "lines_so_far": running_sum(F.col("lines"))}
    ordered_df = with_window_columns(
        splits, ["file_id"], ["start", "attempt"], window_columns
    )
    split_window = Window.partitionBy("file_id", "start")
    lines_before = F.min(F.col("lines_so_far") - F.col("lines")).over(split_window)
    copy_no = F.col("number") - F.min("number").over(split_window) + 1
    return ordered_df.select(
        *_REQUEST_KEYS,
        (lines_before + copy_no).alias("first_place"),
        F.count("*").over(split_window).alias("copies"),
    )


def _number_attempts(requests: DataFrame, max_attempts: int) -> DataFrame:
    """Number each file's attempts: one per failed request, then the integrity check if no failure was terminal."""
    stored_lines = F.coalesce("count", F.lit(0))
    file_version = F.struct("size", "version")
    is_corrupt = (F.min(file_version) != F.max(file_version)) | F.bool_or(
        stored_lines != F.col("lines")
    )
    downloads = (
        requests.where(F.col("outcome") == FETCHED)
        .groupBy("file_id", "url")
        .agg(
            F.when(is_corrupt, UNREADABLE).otherwise(FETCHED).alias("outcome"),
            F.when(
                is_corrupt, f"{UNREADABLE}: the pieces do not make up one whole file"
            ).alias("message"),
            F.when(~is_corrupt, F.greatest(F.sum(stored_lines) - 1, F.lit(0))).alias(
                "data_rows"
            ),
        )
    )
    results = requests.where(F.col("outcome") != FETCHED).unionByName(
        downloads, allowMissingColumns=True
    )

    file_window = Window.partitionBy("file_id")
    raw_outcome = F.col("outcome")
    attempt = F.col("number")
    attempt_window = file_window.orderBy(
        (F.col("start") > 0).asc_nulls_last(), "attempt", "start"
    )
    outcome = (
        F.when(
            raw_outcome.isin(*PASSING_FAULTS),
            F.when(attempt < max_attempts, RETRIED).otherwise(GAVE_UP),
        )
        .when(raw_outcome == HTTP_ERROR, REFUSED)
        .otherwise(raw_outcome)
    )
    return (
        results.withColumn("number", F.row_number().over(attempt_window))
        .withColumn(
            "last", F.min(F.when(outcome != RETRIED, attempt)).over(file_window)
        )
        .where(attempt <= F.col("last"))
        .withColumns(
            {
                "attempt": attempt,
                "outcome": outcome,
                "error": F.nullif(raw_outcome, F.lit(FETCHED)),
            }
        )
        .select(
            "file_id",
            "attempt",
            "url",
            "outcome",
            "error",
            "http_status",
            "message",
            "data_rows",
        )
    )
