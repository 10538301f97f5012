"""Find all runs in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

A run is a maximal periodic substring at least twice as long as its smallest period. Its *arm* is
the run without its last period, that is, the part that matches the symbols one period later.

At scale t, a position is synchronising if the first or last of the t-symbol windows at offsets 0 to
t from it has the minimum hash. This depends only on a context of 2t symbols, so identical contexts
are sampled consistently. Windows with a period of at most t/3 are excluded. Any 3t - 1 consecutive
symbols therefore contain a sampled context, unless they have such a period throughout.

Scale t finds periods from 3t - 1 up to where scale 2t begins. The arm either contains a sampled
context that recurs one period later, or lies in a highly periodic region adjacent to another.
Hashes only generate candidates: every run is verified by comparing symbols.
"""

from typing import NamedTuple

import numpy as np

from kerbflow.llm.batches import sizes_to_offsets, concat_ranges
from kerbflow.llm.words import scrambled

_FIRST_SCALE = 2
_MAX_HASH_SENTINEL = np.iinfo(np.uint32).max


class Stretches(NamedTuple):
    """Half-open ranges of a sequence, each with a period."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def take(self, indexer: np.ndarray) -> "Stretches":
        """Return the ranges selected by a boolean mask or an index array."""
        return Stretches(*(column[indexer] for column in self))


def find_runs(symbols: np.ndarray, max_length: int) -> Stretches:
    """Return all runs, sorted by start and then period.

    The last symbol must be a unique sentinel. To search several texts at once, end each with its
    own sentinel and set ``max_length`` to the length of the longest text.
    """
    scale = _FIRST_SCALE
    runs = _short_period_runs(symbols, 3 * scale - 1)
    window_hashes = _double_window_hashes(
        scrambled(symbols.astype(np.uint64) + np.uint64(1)), 1
    )
    while 2 * (3 * scale - 1) <= max_length:
        context_hashes = _double_window_hashes(window_hashes, scale)
        regions = runs.take(
            (3 * runs.period <= scale) & (runs.stop - runs.start >= scale)
        )
        sync_positions = synchronising_positions(window_hashes, regions, scale)
        arms = _concat_stretches(
            _find_recurring_contexts(context_hashes, sync_positions, scale),
            _find_cross_region_arms(symbols, context_hashes, regions, scale),
        )
        runs = _deduplicate_runs(_concat_stretches(runs, _extend_arms(symbols, arms)))
        scale, window_hashes = 2 * scale, context_hashes
    return runs.take(np.lexsort((runs.period, runs.start)))


def synchronising_positions(
    windows: np.ndarray, regions: Stretches, scale: int
) -> np.ndarray:
    """Return the synchronising positions, given the window hashes and highly periodic regions."""
    ranks = (windows >> np.uint64(33)).astype(np.uint32)
    ranks[concat_ranges(regions.start, regions.stop - regions.start - scale + 1)] = (
        _MAX_HASH_SENTINEL
    )
    rolling_min, width = ranks, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _MAX_HASH_SENTINEL)
    )


def _double_window_hashes(windows: np.ndarray, width: int) -> np.ndarray:
    return scrambled(scrambled(windows[:-width]) + windows[width:])


def _short_period_runs(symbols: np.ndarray, period_limit: int) -> Stretches:
    """Find runs with periods too short for any scale by comparing the sequence with its shifts."""
    runs_by_period = []
    for period in range(1, period_limit):
        matches = symbols[:-period] == symbols[period:]
        start, stop = (
            np.flatnonzero(np.diff(matches, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        runs_by_period.append(
            _arms_to_runs(Stretches(start, stop, np.full(len(start), period)))
        )
    return _deduplicate_runs(_concat_stretches(*runs_by_period))


def _find_recurring_contexts(
    context_hashes: np.ndarray, sync_positions: np.ndarray, scale: int
) -> Stretches:
    """Return an empty arm at each sampled position whose context recurs at a period of this scale.

    Identical sampled contexts are more than ``scale / 3`` apart, so each has few candidate matches.
    """
    position_bits = np.uint64(len(context_hashes).bit_length())
    packed = np.sort(
        context_hashes[sync_positions] >> position_bits << position_bits
        | sync_positions.astype(np.uint64)
    )
    hashes = packed >> position_bits
    positions = (packed - (hashes << position_bits)).astype(np.int64)
    candidates = np.flatnonzero(hashes[:-1] == hashes[1:])
    step = 1
    arms = []
    while not arms or len(candidates):
        distance = positions[candidates + step] - positions[candidates]
        is_nearby_match = (hashes[candidates + step] == hashes[candidates]) & (
            distance < 6 * scale - 1
        )
        candidate_arms = Stretches(
            positions[candidates], positions[candidates], distance
        )
        arms.append(candidate_arms.take(is_nearby_match & (distance >= 3 * scale - 1)))
        step += 1
        candidates = candidates[is_nearby_match & (candidates + step < len(positions))]
    return _concat_stretches(*arms)


def _find_cross_region_arms(
    symbols: np.ndarray, context_hashes: np.ndarray, regions: Stretches, scale: int
) -> Stretches:
    """Find arms in one highly periodic region that recur in the next, as in abababa abababa.

    If a shift aligns one period of the two regions, they match across their entire overlap.
    """
    regions = regions.take(regions.stop - regions.start >= 3 * scale - 1)
    regions = regions.take(np.lexsort((regions.start, regions.period)))
    is_adjacent = (np.diff(regions.period) == 0) & (
        regions.start[1:] <= regions.stop[:-1]
    )
    left_indices, shift = np.meshgrid(
        np.flatnonzero(is_adjacent), np.arange(3 * scale - 1, 6 * scale - 1)
    )
    boundary = regions.stop[left_indices]
    is_candidate = (shift <= boundary) & (
        context_hashes[np.maximum(boundary - shift, 0)] == context_hashes[boundary]
    )
    left = regions.take(left_indices[is_candidate])
    right = regions.take(left_indices[is_candidate] + 1)
    shift = shift[is_candidate]
    is_aligned = (
        _common_extension_lengths(symbols, left.stop - shift, shift, left.period, 1)
        == left.period
    )
    start = np.maximum(left.start, right.start - shift)
    arms = Stretches(start, np.minimum(left.stop, right.stop - shift), shift)
    return arms.take(is_aligned & (left.stop - shift >= left.start))


def _extend_arms(symbols: np.ndarray, arms: Stretches) -> Stretches:
    """Extend arms in both directions into runs, merging arms that meet and share a period."""
    start, stop, period = arms.take(np.lexsort((arms.start, arms.period)))
    has_next = np.diff(period, append=0) == 0
    max_stop = np.where(has_next, np.roll(start, -1), len(symbols) - period)
    stop = stop + _common_extension_lengths(symbols, stop, period, max_stop - stop, 1)
    is_run_end = ~has_next | (stop < max_stop)
    start = start[np.roll(is_run_end, 1)]
    stop = stop[is_run_end]
    period = period[is_run_end]
    start = start - _common_extension_lengths(symbols, start - 1, period, start, -1)
    return _arms_to_runs(Stretches(start, stop, period))


def _common_extension_lengths(
    symbols: np.ndarray,
    start: np.ndarray,
    shift: np.ndarray,
    most: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the longest common extension of ``start`` and ``start + shift``, up to ``most``."""
    match_lengths = np.zeros(len(start), np.int64)
    width = 4
    active = np.flatnonzero(most > 0)
    while len(active):
        sizes = np.minimum(width, most[active] - match_lengths[active])
        steps = concat_ranges(match_lengths[active], sizes)
        query_indices = np.repeat(active, sizes)
        positions = start[query_indices] + direction * steps
        is_mismatch = symbols[positions] != symbols[positions + shift[query_indices]]
        first_mismatch = np.minimum.reduceat(
            np.where(is_mismatch, steps, most[query_indices]),
            sizes_to_offsets(sizes)[:-1],
        )
        match_lengths[active] = np.minimum(
            first_mismatch, match_lengths[active] + sizes
        )
        active = active[match_lengths[active] < first_mismatch]
        width = 2 * width
    return match_lengths


def _arms_to_runs(arms: Stretches) -> Stretches:
    start, stop, period = arms.take(arms.stop - arms.start >= arms.period)
    return Stretches(start, stop + period, period)


def _deduplicate_runs(runs: Stretches) -> Stretches:
    """Keep the smallest period for each range, since its multiples produce the same run."""
    runs = runs.take(np.lexsort((runs.period, runs.stop, runs.start)))
    return runs.take(
        (np.diff(runs.start, prepend=-1) != 0) | (np.diff(runs.stop, prepend=-1) != 0)
    )


def _concat_stretches(*parts: Stretches) -> Stretches:
    return Stretches(*map(np.concatenate, zip(*parts)))
