"""Link similar members within groups of any size, without materializing all pairs.

Members are compared within tiles of bounded size, and each tile emits at most one link per member. Most
groups fit in a single tile. Larger groups take two passes:

1. Split the group into tiles and replicate a few pivots to each: the shortest member plus a hash-based sample.
   Members connected to the same pivot need no further comparison with each other. In a group of
   near-duplicates, this covers almost all members.
2. Regroup the members into cells by the pivot they are connected to. Compare each pair of cells in a tile,
   unless both have the same pivot.

Any two members are therefore either connected or compared: no link is lost, and no task holds a whole large group.
The second pass is quadratic in the number of tiles whose members have no pivot; :mod:`crowds` splits such groups first.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.batches import batch_to_columns, iter_group_aligned_batches
from meterworks.llm.frames import materialize_and_release_shuffles
from meterworks.operators.lookup import join_lookup
from meterworks.scratch import SizedFrame

# Takes payloads and tile bounds, and returns a vectorized similarity predicate for row pairs within a tile.
Comparison = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_NUM_PIVOTS = 8


def compute_group_stats(members: DataFrame) -> SizedFrame:
    """Return ``(group, size, tiles, shortest)`` for each group with more than one member.

    ``members`` is ``(group, node, length, weight)``, where ``weight`` is the fraction of a tile the node occupies.
    """
    stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight")).alias("tiles"),
        F.min_by("node", "length").alias("shortest"),
    )
    return materialize_and_release_shuffles(stats.where("size > 1"))


def link_within_groups(
    members: DataFrame, groups: SizedFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return ``(node, parent)`` links with the same connected components as all similar pairs within the groups.

    ``groups`` lists the groups to process, as returned by :func:`compute_group_stats` for ``members``. ``payloads``
    is ``(node, payload)``. All inputs are read more than once, so they should be materialized.
    """
    is_sampled = _hash_bucket("pivot", F.ceil(F.col("size") / _NUM_PIVOTS)) == 0
    is_pivot = (F.col("tiles") > 1) & (
        is_sampled | (F.col("node") == F.col("shortest"))
    )
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiled_members = (
        join_lookup(members, groups, ["group"], spread_by="node")
        .withColumns({"is_pivot": is_pivot, "goes_on": F.col("tiles") > 1})
        .withColumn(
            "tile",
            F.explode(
                F.when(is_pivot, all_tiles).otherwise(
                    F.array(_hash_bucket("tile", F.col("tiles")))
                )
            ),
        )
    )
    first_pass, row_count = materialize_and_release_shuffles(
        _link_tiles(tiled_members, payloads, comparison)
    )
    links = first_pass.select("node", "parent")
    pending = first_pass.where("goes_on")
    if pending.isEmpty():
        return links
    second_pass = _link_tiles(
        _assign_cell_pair_tiles(SizedFrame(pending, row_count)), payloads, comparison
    )
    return links.union(second_pass.select("node", "parent"))


def _hash_bucket(salt: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), num_buckets)


def _assign_cell_pair_tiles(first_pass: SizedFrame) -> DataFrame:
    """Assign each member of a large group to one tile per cell it must still be compared with."""
    member_pivots = first_pass.frame.groupBy("group", "node").agg(
        F.min("pivot").alias("pivot"), F.max("weight").alias("weight")
    )
    members = materialize_and_release_shuffles(
        member_pivots, rows_at_most=first_pass.rows
    ).frame
    # Window partitions stay small: one row per pivot in the group, plus one for members without a pivot.
    group_window = Window.partitionBy("group")
    cell_ranges = (
        members.groupBy("group", "pivot")
        .agg(F.ceil(F.sum("weight")).alias("cells"))
        .withColumn(
            "start", F.sum("cells").over(group_window.orderBy("pivot")) - F.col("cells")
        )
        .withColumn("total", F.sum("cells").over(group_window))
        .withColumnsRenamed({"group": "camp_group", "pivot": "camp_pivot"})
    )
    join_condition = (F.col("group") == F.col("camp_group")) & F.col(
        "pivot"
    ).eqNullSafe(F.col("camp_pivot"))
    skipped_cells = F.when(F.col("pivot").isNull(), 0).otherwise(F.col("cells"))
    cell = F.col("start") + _hash_bucket("cell", F.col("cells"))
    other_cell = (F.col("start") + F.col("step")) % F.col("total")
    return (
        members.join(
            materialize_and_release_shuffles(
                cell_ranges, rows_at_most=first_pass.rows
            ).frame,
            join_condition,
        )
        .where(skipped_cells < F.col("total"))
        .withColumn("step", F.explode(F.sequence(skipped_cells, F.col("total") - 1)))
        .withColumn(
            "tile",
            F.least(cell, other_cell) * F.col("total") + F.greatest(cell, other_cell),
        )
        .withColumns({"is_pivot": F.lit(False), "goes_on": F.lit(False)})
    )


def _link_tiles(
    tiled_members: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    rows = tiled_members.select(
        "group", "tile", "node", "weight", "is_pivot", "goes_on"
    ).join(payloads, "node")
    linked = map_batches(
        rows.repartition("group", "tile").sortWithinPartitions("group", "tile", "node"),
        partial(_find_tile_components, comparison=comparison),
        "group bigint, node bigint, weight double, goes_on boolean, parent bigint, pivot bigint",
    )
    return linked.where("goes_on OR node != parent")


def _find_tile_components(
    batches: Batches, comparison: Comparison
) -> Iterator[Columns]:
    """Label each row with the smallest node and smallest pivot of its connected component within the tile."""
    for batch, bounds in iter_group_aligned_batches(batches, "group", "tile"):
        is_similar = comparison(batch["payload"], bounds)
        tile_ends = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.arange(len(batch))
        roots = np.arange(len(batch))
        for distance in count(1):
            rows = rows[rows + distance < tile_ends[rows]]
            if not len(rows):
                break
            candidates = rows[roots[rows] != roots[rows + distance]]
            linked = candidates[is_similar(candidates, candidates + distance)]
            roots = _union_sets(roots, linked, linked + distance)

        pivots = np.flatnonzero(batch["is_pivot"])
        min_pivots = np.full(len(batch), len(batch))
        np.minimum.at(min_pivots, roots[pivots], pivots)
        pivot_indices = pa.array(
            min_pivots[roots], mask=min_pivots[roots] == len(batch)
        )
        yield batch_to_columns(batch) | {
            "parent": batch["node"].take(roots),
            "pivot": batch["node"].take(pivot_indices),
        }


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each row pair using union-find. ``roots`` maps each row to the first row of its set."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
