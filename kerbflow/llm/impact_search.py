"""Exact top-k integer inner product search, score-at-a-time over an impact-ordered index.

Each dimension has separate posting lists for its positive and negative components, split into
segments of equal quantised impact (Anh and Moffat, SIGIR 2006). A query processes the segments of
all lists in descending order of absolute score contribution. The accumulated score plus the
maximum contribution of the unread segments is an upper bound on each row's score. The search
terminates early once that bound prunes all but a few candidates, which are then rescored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, raise_error, when

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import find_run_starts
from kerbflow.llm.vectors import (
    BLOCK_COMPONENTS,
    Arrays,
    VectorBlocks,
    Matches,
    top_k_matches,
    finite_vectors,
    build_vector_blocks,
    measure_shape,
    search_blocks,
    resize_to_width,
)

# Check for early termination when the impact drops to these fractions of the maximum.
_EARLY_TERMINATION_THRESHOLDS = (1 / 8, 1 / 16, 1 / 32, 1 / 64, 1 / 256, 0)
# Rescoring this fraction of a shard is cheaper than reading more postings.
_RESCORE_FRACTION = 1 / 16
# Bounds are summed as doubles, so they are widened by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 2.0**-36
# Inner products of vectors with squared norms below this cannot overflow int64 at any step.
_MAX_SAFE_SQUARE = 2.0**62
# Scores that overflow int64 are clamped to plus or minus this limit for ranking.
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class ImpactIndex:
    """Persisted shards of impact-ordered postings, with the full vectors for rescoring."""

    shards: VectorBlocks
    scale: float

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        *,
        scale: float = 1024,
        impact_levels: int = 64,
        block_components: int = BLOCK_COMPONENTS,
    ) -> "ImpactIndex":
        """Build the index, quantising each component ``x`` to ``floor(scale * x)``.

        Rows are skipped if the id or vector is null, or if any component is null or non-finite.
        A vector too large for 64-bit arithmetic has no postings and is scored with
        arbitrary-precision integers. Zero and empty vectors score 0. Short vectors are zero-padded,
        and rows are deduplicated by id, keeping the smallest vector.
        """

        def index_block(block: np.ndarray) -> Arrays:
            return build_inverted_index(
                _quantise_vectors(block, scale)[0], impact_levels
            )

        vectors = finite_vectors(rows, id_column, vector)
        return cls(
            build_vector_blocks(
                vectors, measure_shape(vectors), block_components, index_block
            ),
            scale,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector: str = "embedding",
        *,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Return the exact top ``k`` matches per query as ``(query_id, rank, vec_id, score)``.

        Ties are broken by ascending id, and a query never matches its own id. Queries are
        preprocessed like indexed rows. The result is empty if either input is empty. The job fails
        if any of the top ``k`` scores overflows 64 bits.
        """
        if k < 1:
            raise ConfigurationError("k must be at least 1")
        vectors = finite_vectors(queries, id_column, vector)
        batches = build_vector_blocks(vectors, measure_shape(vectors), block_components)
        search_fn = partial(_search_shard, k=k, scale=self.scale)
        overflow_message = format_string(
            "the score of %s with %s overflows", "query_id", "vec_id"
        )
        score = when(F.abs("score") < _MAX_SCORE, col("score"))
        matches = search_blocks(self.shards, batches, search_fn, k, "bigint")
        return matches.withColumn(
            "score", score.otherwise(raise_error(overflow_message))
        )


def _quantise_vectors(
    vectors: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the int64 vectors and a mask of the overflow-safe rows. Unsafe rows are zeroed."""
    with np.errstate(over="ignore"):
        quantised = np.floor(vectors * scale)
        is_safe = np.square(quantised).sum(axis=1) < _MAX_SAFE_SQUARE
    return np.where(is_safe[:, None], quantised, 0).astype(np.int64), is_safe


def _arbitrary_precision_scores(
    vectors: np.ndarray, query: np.ndarray, scale: float
) -> np.ndarray:
    def quantise_scalar(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    quantise = np.frompyfunc(quantise_scalar, 1, 1)
    return np.clip(quantise(vectors) @ quantise(query), -_MAX_SCORE, _MAX_SCORE).astype(
        np.int64
    )


def build_inverted_index(vectors: np.ndarray, impact_levels: int) -> Arrays:
    """Build posting lists in descending impact order, with segment offsets and value ranges."""
    rows, dimensions = np.nonzero(vectors)
    values = vectors[rows, dimensions]
    bucket_width = math.ceil((np.abs(values).max(initial=0) + 1) / impact_levels)
    list_ids = 2 * dimensions + (values < 0)
    segment_ids = (list_ids + 1) * impact_levels - np.abs(values) // bucket_width
    order = np.argsort(segment_ids, kind="stable")
    starts = find_run_starts(segment_ids[order])
    return {
        "postings": rows[order].astype(np.min_scalar_type(len(vectors))),
        "edges": np.append(starts, len(order)),
        "dimensions": dimensions[order[starts]],
        "lowest": np.minimum.reduceat(values[order], starts),
        "highest": np.maximum.reduceat(values[order], starts),
    }


def find_top_k_candidates(
    shard: Arrays, query: np.ndarray, row_mask: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of rows in ``row_mask`` that cannot be pruned from the query's top k."""
    num_rows = len(row_mask)
    dimensions = shard["dimensions"]
    weights = query[dimensions].astype(np.float64)
    segment_bounds = np.maximum(weights * shard["lowest"], weights * shard["highest"])
    impacts = np.abs(segment_bounds)
    if row_mask.sum() <= k or not impacts.any():
        return np.flatnonzero(row_mask)
    max_impact = impacts.max()
    unread = np.ones(len(segment_bounds), bool)
    dimension_starts = find_run_starts(dimensions)
    segment_sizes = np.diff(shard["edges"])
    accumulators = np.where(row_mask, 0.0, -np.inf)
    for fraction in _EARLY_TERMINATION_THRESHOLDS:
        segment_mask = unread & (impacts >= fraction * max_impact)
        unread &= ~segment_mask
        contributions = np.repeat(
            segment_bounds[segment_mask], segment_sizes[segment_mask]
        )
        accumulators += np.bincount(
            _read_postings(shard, segment_mask), contributions, num_rows
        )
        unread_bound = np.maximum.reduceat(
            np.maximum(segment_bounds, 0) * unread, dimension_starts
        ).sum()
        threshold = (
            shard["vectors"][np.argpartition(accumulators, -k)[-k:]] @ query
        ).min()
        candidates = np.flatnonzero(
            accumulators
            + (unread_bound + _ROUNDING_TOLERANCE * max_impact * len(query))
            >= threshold
        )
        if len(candidates) <= max(k, _RESCORE_FRACTION * num_rows):
            break
    return candidates


def _read_postings(shard: Arrays, segment_mask: np.ndarray) -> np.ndarray:
    """Return the row indices in the selected segments. Adjacent segments are read as one slice."""
    postings = shard["postings"]
    offsets = shard["edges"][
        np.diff(segment_mask, prepend=False, append=False)
    ].tolist()
    return np.concatenate(
        [postings[:0], *(postings[a:b] for a, b in zip(offsets[::2], offsets[1::2]))]
    )


def _search_shard(
    shard: Arrays, batch: Arrays, k: int, scale: float
) -> Iterator[Matches]:
    ids = shard["ids"]
    raw_vectors = shard["vectors"]
    matches = []
    vectors, is_safe = _quantise_vectors(raw_vectors, scale)
    shard = shard | {"vectors": vectors}
    queries = resize_to_width(batch["vectors"], vectors.shape[1])
    for query_id, raw_query, query, query_is_safe in zip(
        batch["ids"], queries, *_quantise_vectors(queries, scale)
    ):
        use_index = is_safe & query_is_safe
        not_self = ids != query_id
        rows = find_top_k_candidates(shard, query, not_self & use_index, k)
        scores = vectors[rows] @ query
        if len(unsafe_rows := np.flatnonzero(not_self & ~use_index)):
            rows = np.append(rows, unsafe_rows)
            scores = np.append(
                scores,
                _arbitrary_precision_scores(raw_vectors[unsafe_rows], raw_query, scale),
            )
        matches.append(
            top_k_matches((np.full(len(rows), query_id), ids[rows], scores), k)
        )
    yield tuple(map(np.concatenate, zip(*matches)))
