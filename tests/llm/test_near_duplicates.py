import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm.arrays import pack
from meterworks.llm.components import connected_components
from meterworks.llm.crowds import split_large_group
from meterworks.llm.minhash import Similarity
from meterworks.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    group_similar_documents,
)
from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    replace_words,
    frame,
    in_order,
    edge_case_documents,
    prose,
    read_stored_documents,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = [(row[0], shingles(row[1])) for row in rows]
    pairs = itertools.combinations(
        [
            (doc_id, doc_shingles)
            for doc_id, doc_shingles in shingle_sets
            if doc_shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + threshold_pct) * len(x & y) >= threshold_pct * (len(x) + len(y))
    ]
    component_ids = reference_components([doc_id for doc_id, _ in shingle_sets], edges)
    return in_order(
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingle_sets
    )


def test_stored_document_groups_match_brute_force(spark, small_data):
    assert collect_sorted_rows(
        group_similar_documents(spark, small_data)
    ) == brute_force_near_duplicates(read_stored_documents(spark, small_data), 85)


def test_handles_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    words = prose(20, 104).split()
    chain_text = prose(21, 200)
    rows = edge_case_documents() + [
        (20, " ".join(words)),
        (21, " ".join(words[:89])),
        (22, " ".join(words[16:])),
    ]
    rows += [
        (60 - step, replace_words(chain_text, range(0, 10 * step, 5)))
        for step in range(12)
    ]
    grouped_rows = collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), Similarity(85))
    )
    assert grouped_rows == brute_force_near_duplicates(rows, 85)
    assert {
        (21, 85, 20, False),
        (22, 84, 22, True),
        (60, 196, 49, False),
        (5, 1, 4, False),
    } <= set(grouped_rows)


def test_groups_much_larger_than_tile_size_match_brute_force(spark):
    rng = random.Random(0)
    original, passage = prose(30, 120), prose(31, 80)
    texts = [
        replace_words(original, rng.sample(range(120), rng.randint(0, 4)), f"m{i % 9}")
        for i in range(250)
    ]
    texts += [f"{passage} {prose(100 + i // 2, 14)} {i}" for i in range(120)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 85)
    assert 100 < sum(row[3] for row in expected) < 250
    assert (
        collect_sorted_rows(
            group_near_duplicates(documents(spark, rows), Similarity(85), tile_rows=16)
        )
        == expected
    )


def test_splits_large_templated_group_into_near_duplicate_components(spark):
    template, notice = prose(40, 124), prose(41, 89)
    texts = [f"{template} {prose(100 + i, 20)}" for i in range(300)]
    texts += [f"{texts[i]} again" for i in range(20)]
    # A page with 15 extra words is exactly at the similarity threshold with the notice alone, and well
    # below it with every other page.
    texts += [
        notice,
        *(
            f"{notice} {replace_words(prose(0, 15 + i % 2), range(16), f'n{i}-')}"
            for i in range(60)
        ),
    ]
    rows = list(enumerate(texts))
    hashes, offsets = Similarity().shingle_sets([text.encode() for text in texts])
    shingle_rows = list(
        zip(range(len(texts)), np.diff(offsets), pack(hashes, offsets).to_pylist())
    )
    shingles_df = frame(
        spark, shingle_rows, node=pa.int64(), n_shingles=pa.int64(), payload=pa.binary()
    )

    expected = brute_force_near_duplicates(rows, 85)
    duplicate_components = {
        component for _, _, component, is_kept in expected if not is_kept
    }
    assert len(duplicate_components) == 21
    assert collect_sorted_rows(split_large_group(shingles_df, 85)) == [
        (row[0], row[2]) for row in expected if row[2] in duplicate_components
    ]
    assert (
        collect_sorted_rows(
            group_near_duplicates(documents(spark, rows), Similarity(85), tile_rows=4)
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        8,
        9,
        10,
        11,
    ]


def test_handles_empty_input_and_documents_without_words(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, [(1, None), (2, "")]))
    ) == [(1, 0, 1, True), (2, 0, 2, True)]


@pytest.mark.parametrize(("changes", "spread"), [(1, 0.012), (4, 0.025), (9, 0.035)])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(changes, spread):
    similarity, errors = Similarity(), []
    for seed in range(100):
        pair = [
            prose(seed, 400),
            replace_words(prose(seed, 400), range(10, 10 + 20 * changes, 20)),
        ]
        _, sketches = similarity.sketch(
            *similarity.shingle_sets([text.encode() for text in pair])
        )
        left_shingles, right_shingles = map(shingles, pair)
        estimate = similarity.estimate(
            np.bitwise_count(sketches[0] ^ sketches[1]).sum()
        )
        errors.append(
            estimate
            - len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < spread


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(itertools.pairwise(rng.sample(range(200), 200))) + [
        (999, leaf) for leaf in range(300, 600)
    ]
    edges += [tuple(rng.sample(range(1_000, 1_300), 2)) for _ in range(200)]
    components = connected_components(
        table(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert dict(collect_sorted_rows(components.frame)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )
