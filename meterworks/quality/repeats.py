"""Duplicate detection for trips, within and across deliveries, and for whole export files.

Two records are duplicates if all core columns match, comparing times as parsed timestamps and using
null-safe equality.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.operators.lookup import join_lookup
from meterworks.operators.running import with_window_columns, position
from meterworks.schema import CORE, ROW_ID
from meterworks.scratch import SizedFrame, stash
from meterworks.sources.exports import drop_empty_lines
from meterworks.sources.tables import read_table, read_valid_trips

# One column per 32-bit word of a SHA-256 digest.
_DIGEST_WORD_COLUMNS = [f"word_{i}" for i in range(8)]


def drop_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the lowest ``row_id`` and adding the copy count and the highest ``row_id``."""
    grouped = trips.groupBy(*CORE).agg(
        F.min(ROW_ID).alias(ROW_ID),
        F.count("*").alias("copies"),
        F.max(ROW_ID).alias("last_row_id"),
    )
    return grouped.select(ROW_ID, *CORE, "copies", "last_row_id")


def classify_resent_trips(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Label each row of the later delivery as ``resent`` from the earlier one, a ``repeat`` within it, or ``new``."""
    row_id = F.col(ROW_ID)
    combined = earlier.select(*CORE, row_id.alias("earlier")).unionByName(
        later.select(*CORE, row_id.alias("later")), allowMissingColumns=True
    )
    # Partial aggregation collapses duplicates before the shuffle, and only duplicated trips enter the lookup.
    duplicates = stash(
        combined.groupBy(*CORE)
        .agg(
            F.min("earlier").alias("earlier_row_id"),
            F.count("earlier").alias("earlier_copies"),
            F.min("later").alias("first_later"),
            F.count("*").alias("copies"),
        )
        .where(F.col("first_later").isNotNull() & (F.col("copies") > 1))
    )
    earlier_copies = F.coalesce("earlier_copies", F.lit(0))
    status = (
        F.when(earlier_copies > 0, "resent")
        .when(row_id > F.col("first_later"), "repeat")
        .otherwise("new")
    )
    return join_lookup(later.select(ROW_ID, *CORE), duplicates, CORE, "left").select(
        ROW_ID,
        status.alias("verdict"),
        "earlier_row_id",
        earlier_copies.alias("earlier_copies"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each export to the lowest ``file_id`` with the same non-empty lines in the same order, and count copies.

    A cheap order-independent checksum rules out nearly all files without shuffling lines. Content digests
    are computed only for files that share a checksum. Files are never compared pairwise.
    """
    checksum = F.sum(F.xxhash64("line_text").cast("decimal(20,0)")).alias("checksum")
    files = stash(
        drop_empty_lines(lines)
        .groupBy("file_id")
        .agg(F.count("*").alias("lines"), checksum)
    )
    candidates = stash(
        _with_duplicate_counts(files, ["lines", "checksum"])
        .where(F.col("copies") > 1)
        .select("file_id")
    )
    digests = compute_content_digests(
        join_lookup(
            drop_empty_lines(lines), candidates, ["file_id"], "left_semi", "line_no"
        )
    )

    original_id = F.coalesce("original_file_id", "file_id")
    return files.frame.join(
        _with_duplicate_counts(stash(digests), ["content"]), "file_id", "left"
    ).select(
        "file_id",
        (F.col("lines") - 1).alias("data_rows"),
        original_id.alias("original_file_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        (original_id != F.col("file_id")).alias("is_repeat"),
    )


def _with_duplicate_counts(files: SizedFrame, key_cols: list[str]) -> DataFrame:
    groups = files.frame.groupBy(key_cols).agg(
        F.min("file_id").alias("original_file_id"), F.count("*").alias("copies")
    )
    return join_lookup(
        files.frame, SizedFrame(groups, files.rows), key_cols, spread_by="file_id"
    )


def compute_content_digests(lines: DataFrame, place: str | None = None) -> DataFrame:
    """Sum the SHA-256 digests of each file's lines, hashing every line together with its position.

    Unlike a whole-file digest, a sum can be computed in parallel by any number of tasks. If ``place`` names
    an existing column of 1-based positions, the lines are not materialised or sorted to derive them.
    """
    line_hash = F.unhex(F.sha2("line_text", 256)).alias("line")
    if place is None:
        hashed = stash(lines.select("file_id", "line_no", line_hash))
        numbered = with_window_columns(
            hashed, ["file_id"], ["line_no"], {"place": position()}
        )
    else:
        numbered = lines.select("file_id", line_hash, F.col(place).alias("place"))
    schema = ", ".join(f"{name} bigint" for name in ("file_id", *_DIGEST_WORD_COLUMNS))
    partial_sums = map_batches(
        numbered.select("file_id", "line", "place"), _sum_digests, schema
    )
    word_sums = [
        F.sum(F.col(name).cast("decimal(20,0)")) for name in _DIGEST_WORD_COLUMNS
    ]
    word_pair_sums = (
        high * 2**32 + low for high, low in zip(word_sums[::2], word_sums[1::2])
    )
    return partial_sums.groupBy("file_id").agg(
        F.array(*word_pair_sums).cast("string").alias("content")
    )


def _sum_digests(batches: Batches) -> Iterator[Columns]:
    """Sum digests by 32-bit word over consecutive lines of the same file, avoiding four decimal values per line."""
    for batch in filter(len, batches):
        file_ids, line_hashes, positions = (
            values.to_numpy(zero_copy_only=False) for values in batch.columns
        )
        digests = b"".join(
            sha256(b"%b%d" % pair).digest()
            for pair in zip(line_hashes, positions.tolist())
        )
        starts = np.flatnonzero(np.r_[True, file_ids[1:] != file_ids[:-1]])
        words = (
            np.frombuffer(digests, ">u4")
            .reshape(-1, len(_DIGEST_WORD_COLUMNS))
            .astype(np.int64)
        )
        yield {
            "file_id": batch["file_id"].take(starts),
            **dict(zip(_DIGEST_WORD_COLUMNS, np.add.reduceat(words, starts).T)),
        }


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid trips with their copy counts, for metrics that must not double-count."""
    return drop_duplicate_trips(read_valid_trips(spark, data_dir))


def find_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip in the next delivery as new, repeat or resent, so that only new trips need to be loaded."""
    return classify_resent_trips(
        read_valid_trips(spark, data_dir),
        read_valid_trips(spark, data_dir, "trips_next"),
    )


def find_republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export to the first file with the same content, to detect duplicates under different URLs."""
    return find_duplicate_files(read_table(spark, data_dir, "feed_lines"))
