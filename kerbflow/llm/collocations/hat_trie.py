"""A HAT-trie (Askitis and Sinha, 2007) for counting short sequences of word ids in batches.

Keys are counted in hash containers small enough to fit in the CPU cache. Each covers a range of
ids at its node's depth. A full container is split into narrower ranges, and one that covers a
single id bursts into a node that branches on the next word. The trie is therefore deep only under
frequent words, and sorting each container independently yields all keys in sorted order.
"""

from collections.abc import Iterator

import numpy as np

from kerbflow.llm.words import scrambled

# Big-endian, so the byte order of keys matches the numeric order of their ids.
WORD_ID_DTYPE = np.dtype(">u4")

Entries = tuple[np.ndarray, np.ndarray]


def encode_keys(ids: np.ndarray) -> np.ndarray:
    """Encode each row of word ids as a fixed-width byte string."""
    return np.ascontiguousarray(ids, WORD_ID_DTYPE).view(
        f"S{ids.shape[1] * WORD_ID_DTYPE.itemsize}"
    )[:, 0]


def decode_keys(keys: np.ndarray) -> np.ndarray:
    """Decode byte string keys into rows of word ids."""
    return keys.view(WORD_ID_DTYPE).reshape(
        len(keys), keys.itemsize // WORD_ID_DTYPE.itemsize
    )


class Container:
    """An open-addressing hash table of counts by key. A count of 0 marks an empty slot."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._allocate(keys.dtype, len(keys))
        self._insert(keys, counts)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts, resizing the table first if its load factor could exceed 2/3."""
        if 3 * (self.size + len(keys)) > 2 * len(self._keys):
            existing_entries = self.entries()
            self._allocate(keys.dtype, self.size + len(keys))
            self._insert(*existing_entries)
        self._insert(keys, counts)

    def entries(self) -> Entries:
        """Return the keys and their counts in arbitrary order."""
        occupied_slots = np.flatnonzero(self._counts)
        return self._keys.take(occupied_slots), self._counts.take(occupied_slots)

    def drain(self) -> Iterator[Entries]:
        """Yield the keys and their counts, sorted by key."""
        keys, counts = self.entries()
        order = np.argsort(keys, kind="stable")
        yield keys.take(order), counts.take(order)

    def _allocate(self, key_dtype: np.dtype, num_entries: int) -> None:
        self._bits = max(4, (3 * num_entries // 2).bit_length())
        self._keys = np.zeros(1 << self._bits, key_dtype)
        self._counts = np.zeros(1 << self._bits, np.int64)

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        slots = (hash_keys(decode_keys(keys)) >> np.uint64(64 - self._bits)).astype(
            np.intp
        )
        step = 0
        while len(keys):
            # When keys collide on an empty slot, one is stored and the rest keep probing.
            empty = np.flatnonzero(self._counts.take(slots) == 0)
            self._keys.put(slots.take(empty), keys.take(empty))
            is_match = self._keys.take(slots) == keys
            np.add.at(self._counts, slots, counts * is_match)
            collisions = np.flatnonzero(~is_match)
            step = step + 1
            keys = keys.take(collisions)
            counts = counts.take(collisions)
            slots = (slots.take(collisions) + step) & (len(self._keys) - 1)
        self.size = int(np.count_nonzero(self._counts))


class HatTrie:
    """A trie or subtree whose root branches on ranges of the word id at ``depth``."""

    def __init__(self, width: int, burst_entries: int = 1 << 15, depth: int = 0):
        self._width = width
        self._burst_entries = burst_entries
        self._depth = depth
        self._first_ids = [0]
        self._children = [
            Container(encode_keys(np.empty((0, width))), np.empty(0, np.int64))
        ]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self._children)

    @property
    def height(self) -> int:
        """The number of trie nodes on the longest path to a container."""
        return 1 + max(
            (c.height for c in self._children if isinstance(c, HatTrie)), default=0
        )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key's count. Counts must be positive; duplicate keys are allowed."""
        branches = []
        child_entries = self._shares(self._first_ids, keys, counts)
        for first_id, child, entries in zip(
            self._first_ids, self._children, child_entries
        ):
            if len(entries[0]):
                child.add(*entries)
            is_full = isinstance(child, Container) and child.size > self._burst_entries
            branches += self._burst(first_id, child) if is_full else [(first_id, child)]
        # Drop any branch with the same first id as the next one, since its range is empty.
        self._first_ids, self._children = map(list, zip(*dict(branches).items()))

    def drain(self) -> Iterator[Entries]:
        """Yield all entries in key order, one container at a time. This consumes the trie."""
        while self._children:
            yield from self._children.pop(0).drain()

    def _shares(
        self, first_ids: list[int], keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[Entries]:
        branch_indices = (
            np.searchsorted(first_ids, decode_keys(keys)[:, self._depth], "right") - 1
        )
        order = np.argsort(
            branch_indices.astype(np.min_scalar_type(len(first_ids))), kind="stable"
        )
        end_offsets = np.cumsum(np.bincount(branch_indices, minlength=len(first_ids)))
        return (
            (keys.take(indices), counts.take(indices))
            for indices in np.split(order, end_offsets[:-1])
        )

    def _burst(
        self, first_id: int, container: Container
    ) -> list[tuple[int, "Container | HatTrie"]]:
        """Split a container into roughly half-full ones. An id exceeding that size gets a node."""
        keys, counts = container.entries()
        target_size = max(1, self._burst_entries // 2)
        ids, keys_per_id = np.unique(
            decode_keys(keys)[:, self._depth].astype(np.int64), return_counts=True
        )
        heavy_ids = ids[keys_per_id > target_size]
        split_points = ids[1:][
            np.diff((np.cumsum(keys_per_id) - keys_per_id) // target_size) > 0
        ]
        first_ids = np.unique(
            np.concatenate([[first_id], split_points, heavy_ids, heavy_ids + 1])
        ).tolist()
        return [
            (
                range_start,
                (
                    self._node_of(*entries)
                    if range_start in heavy_ids
                    else Container(*entries)
                ),
            )
            for range_start, entries in zip(
                first_ids, self._shares(first_ids, keys, counts)
            )
        ]

    def _node_of(self, keys: np.ndarray, counts: np.ndarray) -> "HatTrie":
        node = HatTrie(self._width, self._burst_entries, self._depth + 1)
        node.add(keys, counts)
        return node


def hash_keys(ids: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of ids. Only the high bits are well mixed."""
    hashes = np.zeros(len(ids), np.uint64)
    for column in ids.T:
        hashes = scrambled(hashes + column)
    return hashes
