"""Build a globally sorted index of web captures with an external merge sort.

Each task that reads archives sorts its captures by URL key and timestamp and writes them as a sorted run.
The key space is then range-partitioned into partitions of bounded size. One task per partition merges its
segment of every run with a loser tree, so keys are never sorted twice. A URL with a very large number of
captures simply spans several partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import run_offsets
from meterworks.llm.batches import batch_to_columns
from meterworks.llm.frames import materialize_and_release_shuffles
from meterworks.llm.url_filter import extract_host, extract_path
from meterworks.operators.lookup import get_shuffle_partitions
from meterworks.operators.running import (
    with_window_columns,
    position,
    previous_non_null,
)

# File and offset break ties to give a total order.
INDEX_ORDER = ["url_key", "captured_at", "file", "offset"]


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form: ``https://www.Example.com:443/a?y=2&x=1#z`` is ``com,example)/a?x=1&y=2``."""
    authority = F.regexp_replace(
        extract_host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", ""
    )
    labels = F.reverse(F.split(F.regexp_replace(authority, r":\d+$", ""), r"\."))
    query = F.array_join(
        F.sort_array(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")), "&"
    )
    return F.concat(
        F.array_join(labels, ","),
        F.regexp_extract(authority, r":\d+$", 0),
        F.lit(")"),
        F.concat_ws(
            "?",
            F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
            F.nullif(query, F.lit("")),
        ),
    )


def merge_index(captures: DataFrame, rows_per_part: int = 200_000) -> DataFrame:
    """Add ``url_key``, sort captures by ``INDEX_ORDER`` and number them with ``index_part`` and ``index_line``."""
    locally_sorted = captures.withColumn(
        "url_key", url_key(F.col("url"))
    ).sortWithinPartitions(INDEX_ORDER)
    runs = materialize_and_release_shuffles(
        locally_sorted.withColumns(
            {"run": F.spark_partition_id(), "line": F.monotonically_increasing_id()}
        )
    )
    num_partitions = max(
        math.ceil(runs.rows / rows_per_part),
        get_shuffle_partitions(captures.sparkSession),
    )
    run_segments = runs.frame.repartitionByRange(
        num_partitions, *INDEX_ORDER
    ).sortWithinPartitions("run", "line")
    schema = f"{locally_sorted.schema.toNullable().toDDL()}, index_part int, index_line bigint"
    return map_batches(run_segments, _merge_partition, schema)


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add each capture's sequence number within its URL key and a flag for whether its payload ``changed``."""
    window_columns = {
        "capture_no": position(),
        "digest_before": previous_non_null(F.col("payload_digest")),
    }
    numbered = with_window_columns(
        materialize_and_release_shuffles(index),
        ["url_key"],
        ["index_part", "index_line"],
        window_columns,
    )
    changed = ~F.col("payload_digest").eqNullSafe(F.col("digest_before"))
    return numbered.withColumn("changed", changed).drop("digest_before")


def loser_tree_merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per item per tree level.

    Each internal node stores the loser of its most recent comparison.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def has_smaller_head(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * len(runs)
    winners = [*losers, *range(len(runs))]
    for node in reversed(range(1, len(runs))):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )

    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _merge_partition(batches: Batches) -> Iterator[Columns]:
    if not (input_batches := list(batches)):
        return
    partition = pa.concat_batches(input_batches)
    keys = list(
        zip(
            *(partition[name].to_pylist() for name in INDEX_ORDER),
            range(len(partition)),
        )
    )
    merged = loser_tree_merge(
        [
            keys[start:end]
            for start, end in pairwise(run_offsets(partition["run"].to_numpy()))
        ]
    )
    yield batch_to_columns(partition.take([key[-1] for key in merged])) | {
        "index_part": np.full(len(partition), TaskContext.get().partitionId()),
        "index_line": np.arange(len(partition)),
    }
