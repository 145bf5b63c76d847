"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on full shingle sets.

1. Compute each document's band hashes and odd sketch in one pass. Documents with identical shingle sets
   are collapsed to a single representative for the following steps.
2. Compare documents that share a band by their odd sketches. Potential matches form candidate
   clusters; all other documents need no further comparison, and their text is never shuffled.
3. Verify the links within each candidate cluster on the full shingle sets.
4. Compute connected components over the verified links and the exact duplicates.

An oversized bucket (many thousands of documents) becomes a candidate cluster without comparison, and a cluster of
that size is split by its rarest shingles (see :mod:`crowds`) before step 3. Neither shortcut loses a link.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import mix64, pack, row_sums
from meterworks.llm.batches import chunks
from meterworks.llm.components import connected_components
from meterworks.llm.crowds import split_large_group
from meterworks.llm.frames import (
    doc_id,
    filter_by_keys,
    materialize_and_release_shuffles,
    text_bytes,
)
from meterworks.llm.linking import link_within_groups, compute_group_stats
from meterworks.llm.minhash import Similarity
from meterworks.operators.lookup import join_lookup
from meterworks.scratch import SizedFrame
from meterworks.sources.tables import read_table

_SHINGLES_PER_TILE = 500_000
_LARGE_GROUP_TILES = 8


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_rows: int = 768
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per row. A component's smallest id identifies it and is kept.

    Texts that are null or have no words are never linked, long texts are not truncated, and the similarity
    threshold is inclusive. Rows that share an id, including duplicate rows, count as one document that can be linked
    through any of their texts. Rows with a null id have no component and are kept. Other columns are ignored, and
    empty input returns no rows.

    Each task compares about ``tile_rows`` documents pairwise at a time; this does not affect the result.
    """
    texts = docs.select(doc_id(), text_bytes())
    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, payload binary"
    sketches = materialize_and_release_shuffles(
        map_batches(texts, partial(_compute_sketches, similarity=similarity), schema)
    ).frame
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "payload")
    ]
    by_set = valid_sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n"), *sketch_aggs
    )
    representatives = materialize_and_release_shuffles(by_set).frame
    exact_links = valid_sketches.join(representatives.where("n > 1"), "set_key").select(
        "doc_id", "node"
    )

    candidate_clusters = connected_components(
        _find_candidate_links(representatives, similarity, tile_rows)
    )
    links = _verify_links(texts, candidate_clusters, similarity, tile_rows)

    components = connected_components(links.union(exact_links)).frame.toDF(
        "doc_id", "component"
    )
    return (
        sketches.join(components, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per component and every row with a null id, preserving all columns.

    If several rows share a retained id, keep one whose text sorts first.
    """
    id_counts = (
        group_near_duplicates(docs, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize_and_release_shuffles(
        id_counts.where("NOT kept OR count > 1")
    )
    unique_docs = filter_by_keys(docs, {"doc_id": doc_id()}, duplicate_ids, "left_anti")
    shared_ids = materialize_and_release_shuffles(duplicate_ids.frame.where("kept"))
    if not shared_ids.rows:
        return unique_docs
    shared_id_docs = filter_by_keys(docs, {"doc_id": doc_id()}, shared_ids, "left_semi")
    packed = shared_id_docs.select(doc_id(), text_bytes(), F.struct("*").alias("row"))
    return unique_docs.union(
        packed.groupBy("doc_id")
        .agg(F.min_by("row", "text").alias("row"))
        .select("row.*")
    )


def _split_groups_by_size(members: DataFrame) -> tuple[SizedFrame, SizedFrame]:
    groups = compute_group_stats(members)
    is_large = F.col("tiles") > _LARGE_GROUP_TILES
    large_groups = groups.frame.where(is_large)
    return SizedFrame(large_groups, large_groups.count()), SizedFrame(
        groups.frame.where(~is_large), groups.rows
    )


def _find_candidate_links(
    representatives: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    members = representatives.select(
        F.explode("bands"), "node", "n_shingles", F.lit(1 / tile_rows)
    )
    members = members.toDF("group", "node", "length", "weight")
    large_buckets, small_buckets = _split_groups_by_size(members)
    links = link_within_groups(
        members,
        small_buckets,
        representatives.select("node", "payload"),
        similarity.by_sketch,
    )
    if not large_buckets.rows:
        return links
    return links.union(
        join_lookup(members, large_buckets, ["group"], spread_by="node").select(
            "node", "shortest"
        )
    )


def _verify_links(
    texts: DataFrame,
    candidate_clusters: SizedFrame,
    similarity: Similarity,
    tile_rows: int,
) -> DataFrame:
    candidates = filter_by_keys(
        texts, {"node": F.col("doc_id")}, candidate_clusters, "left_semi"
    ).distinct()
    schema = "node bigint, n_shingles bigint, payload binary"
    sets = materialize_and_release_shuffles(
        map_batches(
            candidates, partial(_compute_shingles, similarity=similarity), schema
        )
    ).frame
    weight = F.least(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_TILE, F.lit(1 / tile_rows)),
        F.lit(0.5),
    )
    weighted_nodes = sets.select(
        "node", F.col("n_shingles").alias("length"), weight.alias("weight")
    )

    members = candidate_clusters.frame.toDF("node", "group")
    large_groups, groups = _split_groups_by_size(weighted_nodes.join(members, "node"))
    if large_groups.rows:
        large_group_members, other_members = (
            join_lookup(members, large_groups, ["group"], how, "node")
            for how in ("left_semi", "left_anti")
        )
        large_group_sets = join_lookup(
            sets,
            materialize_and_release_shuffles(large_group_members.select("node")),
            ["node"],
            "left_semi",
            "payload",
        )
        members = other_members.union(
            split_large_group(large_group_sets, similarity.percent)
        )
        groups = compute_group_stats(weighted_nodes.join(members, "node"))
    return link_within_groups(
        weighted_nodes.join(members, "node"),
        groups,
        sets.select("node", "payload"),
        similarity.by_set,
    )


def _compute_sketches(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for chunk in chunks(batches):
        shingles, bounds = similarity.shingle_sets(chunk["text"].to_pylist())
        bands, sketches = similarity.sketch(shingles, bounds)
        row_offsets = np.arange(len(chunk) + 1)
        yield {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(bounds),
            "set_key": pack(
                np.column_stack(
                    [row_sums(shingles, bounds), row_sums(mix64(shingles), bounds)]
                ),
                row_offsets,
            ),
            "bands": pa.ListArray.from_arrays(
                row_offsets * similarity.bands, bands.ravel()
            ),
            "payload": pack(sketches, row_offsets),
        }


def _compute_shingles(batches: Batches, similarity: Similarity) -> Iterator[Columns]:
    for chunk in chunks(batches):
        shingles, bounds = similarity.shingle_sets(chunk["text"].to_pylist())
        yield {
            "node": chunk["doc_id"],
            "n_shingles": np.diff(bounds),
            "payload": pack(shingles, bounds),
        }


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, and mark one per group to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    )
