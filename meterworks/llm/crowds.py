"""Split very large groups of documents that overlap heavily but are not near-duplicates.

Pages generated from the same template share LSH bands, and their sketches are too similar to rule them out.
Comparing all pairs takes quadratic time, so groups are split with prefix filtering (Xiao, Wang, Lin and Yu,
2008), which is exact.

Shingles are ordered by frequency, rarest first. The overlap of two sets is limited to their first common
shingle and those after it, so in similar sets that shingle must fall in the prefix of both. Template shingles
are the most frequent and sort last, so they only connect pages with little other content.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import parent_indices, unpack
from meterworks.llm.batches import chunks, batch_to_columns
from meterworks.llm.components import connected_components
from meterworks.llm.frames import materialize_and_release_shuffles
from meterworks.operators.lookup import join_lookup


def split_large_group(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(node, component)``, keeping sets together if their Jaccard index is at least ``threshold_pct``.

    ``shingle_sets`` is a materialized table of ``(node, n_shingles, payload)``, where the payload holds the packed
    shingles. A node may have several sets. Nodes that cannot be similar to any other node are omitted. The cost
    is linear in the number of shingles.
    """
    keyed = shingle_sets.select(
        "node", F.xxhash64("payload").alias("set_key"), "n_shingles", "payload"
    )
    shingles = map_batches(
        keyed,
        _explode_shingles,
        "node bigint, set_key bigint, n_shingles bigint, shingle bigint",
    )
    shared_shingles = materialize_and_release_shuffles(
        shingles.groupBy("shingle").count().where("count > 1")
    )

    frequency_desc_window = Window.partitionBy("node", "set_key").orderBy(
        F.desc("count"), "shingle"
    )
    suffix_length = F.col("rest")
    set_size = F.col("n_shingles")
    prefixes = materialize_and_release_shuffles(
        join_lookup(shingles, shared_shingles, ["shingle"], spread_by="node")
        .select(
            "shingle",
            "node",
            set_size,
            F.row_number().over(frequency_desc_window).cast("bigint").alias("rest"),
        )
        .where(100 * suffix_length >= threshold_pct * set_size)
    ).frame

    # Among the sets with a given shingle in their prefix, the smallest has the lowest required overlap.
    smallest_set_aggs = [
        F.min(set_size).alias("least_size"),
        F.min_by("node", set_size).alias("parent"),
    ]
    candidates = join_lookup(
        prefixes,
        materialize_and_release_shuffles(
            prefixes.groupBy("shingle").agg(*smallest_set_aggs)
        ),
        ["shingle"],
        spread_by="node",
    )
    can_reach_threshold = (100 + threshold_pct) * suffix_length >= threshold_pct * (
        set_size + F.col("least_size")
    )
    return connected_components(
        candidates.where(can_reach_threshold).select("node", "parent")
    ).frame


def _explode_shingles(batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches, "payload"):
        shingles, offsets = unpack(chunk["payload"], np.int64)
        yield batch_to_columns(
            chunk.drop_columns("payload").take(parent_indices(np.diff(offsets)))
        ) | {"shingle": shingles}
