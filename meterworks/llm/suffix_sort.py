"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all unsorted groups.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth, which
resolves most of them. Groups that are still tied share long prefixes, and quicksort would partition them
again for every eight bytes. Each is sorted with a blind trie instead, whose nodes skip to the next byte at
which their suffixes differ.
"""

from typing import NamedTuple

import numpy as np

from meterworks.llm.arrays import (
    sliding_int_view,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

SHALLOW_BYTES = 16


class _Groups(NamedTuple):
    """Groups of unsorted suffixes, each with its size, start position in the output and known common prefix length."""

    members: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    known: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        members = self.members[np.repeat(mask, self.sizes)]
        return _Groups(members, self.sizes[mask], self.places[mask], self.known[mask])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes (at least 8), which must lie within ``data``.

    Returns the sort order as indices into ``starts``, and the offsets of its runs of equal suffixes.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts) + 1, bool)
    is_run_start[-1] = True

    def write_sorted_groups(groups: _Groups) -> None:
        order[concat_ranges(groups.places, groups.sizes)] = groups.members
        is_run_start[groups.places] = True

    bucket_keys = sliding_int_view(padded, ">u2")[starts].astype(np.uint16)
    members = np.argsort(bucket_keys, kind="stable")
    bucket_offsets = run_offsets(bucket_keys[members])
    groups = _Groups(
        members,
        np.diff(bucket_offsets),
        bucket_offsets[:-1],
        np.zeros(len(bucket_offsets) - 1, np.int64),
    )

    shallow_depth = min(SHALLOW_BYTES, depth // 8 * 8)
    rng = np.random.default_rng(0)
    shallow_sorted = [groups.where(groups.sizes == 0)]
    while len(groups.sizes):
        is_active = (groups.sizes > 1) & (groups.known < shallow_depth)
        shallow_sorted.append(groups.where(~is_active & (groups.sizes > 0)))
        groups = _partition(padded, starts, groups.where(is_active), rng)

    groups = _Groups(*map(np.concatenate, zip(*shallow_sorted)))
    while len(groups.sizes):
        groups = groups._replace(
            known=_common_prefix_lengths(padded, starts, groups, depth)
        )
        write_sorted_groups(groups.where(groups.known >= depth))
        groups = _split_by_next_byte(padded, starts, groups.where(groups.known < depth))
    return order, np.flatnonzero(is_run_start)


def _partition(
    data: np.ndarray, starts: np.ndarray, groups: _Groups, rng: np.random.Generator
) -> _Groups:
    """Run one multikey quicksort step: partition each group three ways around a pivot's next eight bytes.

    Only the suffixes equal to the pivot advance in depth.
    """
    group_ids = parent_indices(groups.sizes)
    keys = sliding_int_view(data, ">u8")[
        starts[groups.members] + groups.known[group_ids]
    ].astype(np.uint64)
    pivots = keys[sizes_to_offsets(groups.sizes)[:-1] + rng.integers(groups.sizes)][
        group_ids
    ]
    partitions = [
        np.flatnonzero(mask) for mask in (keys < pivots, keys == pivots, keys > pivots)
    ]
    n_less, n_equal, n_greater = (
        np.bincount(group_ids[indices], minlength=len(groups.sizes))
        for indices in partitions
    )
    return _Groups(
        groups.members[np.concatenate(partitions)],
        np.concatenate([n_less, n_equal, n_greater]),
        np.concatenate(
            [groups.places, groups.places + n_less, groups.places + n_less + n_equal]
        ),
        np.concatenate([groups.known, groups.known + 8, groups.known]),
    )


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, groups: _Groups, depth: int
) -> np.ndarray:
    """Return each group's longest common prefix (LCP) length, which is the depth of its trie node."""
    uint64_view = sliding_int_view(data, "<u8")
    group_starts = sizes_to_offsets(groups.sizes)[:-1]
    group_ids = parent_indices(groups.sizes)
    suffix_starts = starts[groups.members]
    reference_starts = suffix_starts[group_starts][group_ids]
    lcp = groups.known[group_ids]
    lcp[group_starts] = depth
    active = np.flatnonzero(lcp < depth)
    while len(active):
        offsets = lcp[active]
        diff_bits = (
            uint64_view[suffix_starts[active] + offsets]
            ^ uint64_view[reference_starts[active] + offsets]
        )
        # The lowest set bit lies in the first byte that differs.
        lcp[active] = offsets + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
        active = active[(diff_bits == 0) & (offsets + 8 < depth)]
    return np.minimum.reduceat(lcp, group_starts)


def _split_by_next_byte(
    data: np.ndarray, starts: np.ndarray, groups: _Groups
) -> _Groups:
    """Split each trie node into its children, ordered by the first byte after the common prefix."""
    group_ids = parent_indices(groups.sizes)
    edge_keys = group_ids << 8 | data[starts[groups.members] + groups.known[group_ids]]
    order = np.argsort(edge_keys, kind="stable")
    child_offsets = run_offsets(edge_keys[order])
    output_positions = concat_ranges(groups.places, groups.sizes)[child_offsets[:-1]]
    return _Groups(
        groups.members[order],
        np.diff(child_offsets),
        output_positions,
        groups.known[group_ids[child_offsets[:-1]]] + 1,
    )
