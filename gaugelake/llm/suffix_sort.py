"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a fixed depth.

Suffixes are bucketed by their first two bytes. Multikey quicksort, using eight-byte sort keys,
sorts each bucket to a shallow depth. Groups that are still tied share a long common prefix,
and each is sorted with a blind trie, which needs a single full comparison per suffix.
"""

from collections.abc import Iterator

import numpy as np

from gaugelake.llm.arrays import (
    changes,
    sliding_uint64,
    in_duplicate_run,
    lengths_to_offsets,
    runs,
)

SHALLOW_DEPTH = 18


def sort_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first ``depth`` bytes, which must lie within ``data``.

    Returns the suffix array and a mask of the entries that differ from their predecessor within that depth.
    """
    words = sliding_uint64(data)

    def get_sort_keys(suffixes: np.ndarray, start: int, stop: int) -> np.ndarray:
        return words[suffixes + start].byteswap() >> np.uint64(
            8 * max(start + 8 - stop, 0)
        )

    bucket_depth = min(2, depth)
    shallow_depth = min(shallow_depth, depth)
    buckets = get_sort_keys(positions, 0, bucket_depth).astype(np.uint16)
    bucket_order = np.argsort(buckets, kind="stable")
    suffix_array = positions[bucket_order]
    is_group_start = changes(buckets[bucket_order])

    for start in range(bucket_depth, shallow_depth, 8):
        tied_indices = np.flatnonzero(in_duplicate_run(is_group_start))
        _quicksort(
            suffix_array,
            is_group_start,
            tied_indices,
            get_sort_keys(suffix_array[tied_indices], start, shallow_depth),
        )

    # Most tries would have a single leaf, so compare all suffixes with their group's first in a vectorized pass.
    tied_indices = np.flatnonzero(in_duplicate_run(is_group_start))
    group_starts, sizes = runs(is_group_start[tied_indices])
    is_mismatch = np.zeros(len(tied_indices), bool)
    for start in range(shallow_depth, depth, 8):
        keys = get_sort_keys(suffix_array[tied_indices], start, depth)
        is_mismatch |= keys != np.repeat(keys[group_starts], sizes)
    text = data.tobytes()
    needs_trie = np.logical_or.reduceat(is_mismatch, group_starts)
    for index, size in zip(
        tied_indices[group_starts[needs_trie]].tolist(), sizes[needs_trie].tolist()
    ):
        for leaf in BlindTrie(
            text, depth, suffix_array[index : index + size].tolist()
        ).leaves():
            suffix_array[index : index + len(leaf)], is_group_start[index] = leaf, True
            index += len(leaf)
    return suffix_array, is_group_start


def _quicksort(
    suffix_array: np.ndarray,
    is_group_start: np.ndarray,
    indices: np.ndarray,
    keys: np.ndarray,
) -> None:
    """Sort each group at ``indices`` by ``keys`` in place, three-way partitioning all groups in each pass.

    Entries equal to their pivot need no further sorting on this key and remain tied for the next one.
    """
    rng = np.random.default_rng(0)
    while len(indices):
        group_starts, sizes = runs(is_group_start[indices])
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        sides = (keys >= pivots).view(np.int8) + (keys > pivots)
        partition_sizes = np.bincount(
            np.repeat(3 * np.arange(len(group_starts)), sizes) + sides,
            minlength=3 * len(group_starts),
        )
        partition_sides = np.tile(np.arange(3, dtype=np.int8), len(group_starts))
        sorted_sides = np.repeat(partition_sides, partition_sizes)
        permutation = np.empty(len(indices), np.int64)
        for side in range(3):
            permutation[sorted_sides == side] = np.flatnonzero(sides == side)
        suffix_array[indices] = suffix_array[indices[permutation]]
        is_group_start[
            indices[lengths_to_offsets(partition_sizes)[:-1][partition_sizes > 0]]
        ] = True
        is_unsorted = np.repeat(
            (partition_sizes > 1) & (partition_sides != 1), partition_sizes
        )
        indices = indices[is_unsorted]
        keys = keys[permutation[is_unsorted]]


class BlindTrie:
    """A trie that stores only the offset at which each node branches and the byte on each edge.

    An internal node is ``(offset, {byte: child})``. A leaf lists suffixes whose first ``depth`` bytes are equal.
    """

    def __init__(self, text: bytes, depth: int, suffixes: list[int]):
        self._text, self._depth = text, depth
        self._top: dict = {0: suffixes[:1]}
        for suffix in suffixes[1:]:
            self._insert(suffix)

    def _insert(self, suffix: int) -> None:
        text = self._text
        depth = self._depth
        leaf = self._top[0]
        while isinstance(leaf, tuple):
            offset, children = leaf
            leaf = children.get(text[suffix + offset]) or next(iter(children.values()))
        diff_bits = int.from_bytes(text[suffix : suffix + depth]) ^ int.from_bytes(
            text[leaf[0] : leaf[0] + depth]
        )
        if not diff_bits:
            leaf.append(suffix)
            return
        common_prefix_len = depth - (diff_bits.bit_length() + 7) // 8
        parent, edge = self._top, 0
        while isinstance(node := parent[edge], tuple) and node[0] < common_prefix_len:
            parent, edge = node[1], text[suffix + node[0]]
        if isinstance(node, list) or node[0] > common_prefix_len:
            node = parent[edge] = (
                common_prefix_len,
                {text[leaf[0] + common_prefix_len]: node},
            )
        node[1][text[suffix + common_prefix_len]] = [suffix]

    def leaves(self) -> Iterator[list[int]]:
        """Yield groups of equal suffixes in ascending order."""
        stack = [self._top[0]]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                yield node
            else:
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
