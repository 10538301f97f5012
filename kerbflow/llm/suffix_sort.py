"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), for one task's buckets.

Multikey quicksort sorts the suffixes to a shallow depth. Groups still tied at that depth share long
prefixes, which quicksort would scan repeatedly. Each such group is inserted into a blind trie
instead, which needs only one full comparison per suffix. All buckets are processed together, so
every step is a single vectorised operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm.batches import sizes_to_offsets, concat_ranges

SHALLOW_DEPTH = 24
# Number of bytes in each quicksort key.
_KEY_BYTES = 8


def sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` by the first ``depth`` bytes. No suffix may be shorter.

    Returns the suffix array and a mask of entries equal to the previous entry in their bucket.
    """
    shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    suffix_array = suffixes.astype(np.int64)
    equals_previous = np.zeros(len(suffixes), bool)
    starts, sizes = _multikey_quicksort(text, suffix_array, bucket_sizes, shallow_depth)
    if len(sizes):
        tied_indices = concat_ranges(starts, sizes)
        ranks = _BlindTries(
            text,
            suffix_array[tied_indices] + shallow_depth,
            sizes,
            depth - shallow_depth,
        ).ranks()
        rank_order = np.argsort(ranks, kind="stable")
        suffix_array[tied_indices] = suffix_array[tied_indices[rank_order]]
        equals_previous[tied_indices[1:]] = np.diff(ranks[rank_order]) == 0
    return suffix_array, equals_previous


def _multikey_quicksort(
    text: np.ndarray, suffix_array: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes in place to ``max_depth`` bytes; return the starts and sizes of tied groups."""
    keys_by_offset = np.ndarray(
        len(text), ">u8", np.pad(text, (0, _KEY_BYTES)), strides=1
    ).astype("=u8")
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    tied_starts = [starts[:0]]
    tied_sizes = [sizes[:0]]
    while len(sizes):
        needs_deep_sort = (sizes > 1) & (depths == max_depth)
        tied_starts.append(starts[needs_deep_sort])
        tied_sizes.append(sizes[needs_deep_sort])
        unsorted = np.flatnonzero((sizes > 1) & ~needs_deep_sort)
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        group_offsets = sizes_to_offsets(sizes)[:-1]
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        indices = (starts - group_offsets)[group_ids] + np.arange(len(group_ids))
        suffixes = suffix_array[indices]
        keys = keys_by_offset[suffixes + depths[group_ids]]
        pivots = keys[group_offsets + (rng.random() * sizes).astype(np.int64)][
            group_ids
        ]
        # Three-way partition of each group: less than, equal to and greater than its pivot.
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        suffix_array[indices] = np.sort(partition_ids << 32 | suffixes) & 0xFFFFFFFF
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = np.repeat(starts - group_offsets, 3) + sizes_to_offsets(sizes)[:-1]
        depths = np.repeat(depths, 3)
        depths[1::3] += _KEY_BYTES
    return np.concatenate(tied_starts), np.concatenate(tied_sizes)


class _BlindTries:
    """Binary blind tries, one per group of ``length``-byte substrings of ``text``.

    A node stores no text, only the first bit position at which its descendants differ. A slot holds
    a node index or, for a leaf, the bitwise complement of a string index. The first slots are the
    roots, and each string inserted as a leaf adds one internal node with two child slots.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ):
        self._strings = sliding_window_view(text, length)
        self._bits = np.unpackbits(text)
        self._starts = starts
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._all_bits = 8 * length
        self._slots = np.concatenate(
            [~self._firsts, np.zeros(2 * len(starts), np.int64)]
        )
        self._branch_bit = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        self._root_of = np.repeat(np.arange(len(sizes)), sizes)
        # Insert in batches that double each trie, so few strings conflict on the same edge.
        index_in_group = concat_ranges(0, sizes)
        batch_size = 1
        pending = np.zeros(0, np.int64)
        while batch_size < sizes.max():
            batch = np.flatnonzero(
                (index_in_group >= batch_size) & (index_in_group < 2 * batch_size)
            )
            pending = self._insert(np.concatenate([pending, batch]))
            batch_size = 2 * batch_size
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank, ordered by trie and then by leaf from left to right."""
        levels, slots = [], np.arange(len(self._firsts))
        while len(slots := slots[self._slots[slots] >= 0]):
            left_slots = self._left_slot(self._slots[slots])
            levels.append((slots, left_slots))
            slots = np.concatenate([left_slots, left_slots + 1])
        leaf_counts = np.ones_like(self._slots)
        slot_ranks = np.zeros_like(self._slots)
        for slots, left_slots in reversed(levels):
            leaf_counts[slots] = leaf_counts[left_slots] + leaf_counts[left_slots + 1]
        slot_ranks[: len(self._firsts)] = self._firsts
        for slots, left_slots in levels:
            slot_ranks[left_slots], slot_ranks[left_slots + 1] = (
                slot_ranks[slots],
                slot_ranks[slots] + leaf_counts[left_slots],
            )
        leaf_ranks = np.zeros_like(self._leaf_of)
        is_leaf = self._slots < 0
        leaf_ranks[~self._slots[is_leaf]] = slot_ranks[is_leaf]
        return leaf_ranks[self._leaf_of]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert strings and return those that conflicted on an edge and must be retried."""
        leaf_ids = ~self._slots[
            self._descend(string_ids, np.full(len(string_ids), self._all_bits))
        ]
        xor_bytes = (
            self._strings[self._starts[string_ids]]
            ^ self._strings[self._starts[leaf_ids]]
        )
        mismatch_offsets = (xor_bytes != 0).argmax(axis=1)
        mismatch_bits = xor_bytes[np.arange(len(string_ids)), mismatch_offsets]
        is_new = mismatch_bits != 0
        self._leaf_of[string_ids[~is_new]] = leaf_ids[~is_new]
        string_ids = string_ids[is_new]
        branch_bits = (
            8 * mismatch_offsets[is_new] + 8 - np.frexp(mismatch_bits[is_new] * 1.0)[1]
        )
        target_slots = self._descend(string_ids, branch_bits)
        subtrees = self._slots[target_slots]
        self._slots[target_slots] = string_ids
        is_inserted = self._slots[target_slots] == string_ids
        nodes = string_ids[is_inserted]
        branch_bits = branch_bits[is_inserted]
        child_offsets = self._bits[8 * self._starts[nodes] + branch_bits]
        self._branch_bit[nodes] = branch_bits
        self._slots[self._left_slot(nodes) + child_offsets] = ~nodes
        self._slots[self._left_slot(nodes) + 1 - child_offsets] = subtrees[is_inserted]
        return string_ids[~is_inserted]

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the slots reached by following only the branching bits before ``stop_bits``."""
        slots = self._root_of[string_ids]
        active = np.arange(len(string_ids))
        bit_offsets = 8 * self._starts[string_ids]
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._branch_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            child_offsets = self._bits[bit_offsets[active] + self._branch_bit[nodes]]
            slots[active] = self._left_slot(nodes) + child_offsets
        return slots

    def _left_slot(self, nodes: np.ndarray) -> np.ndarray:
        return len(self._firsts) + 2 * nodes
