"""Approximate nearest neighbour search by cosine similarity, using one-bit quantisation.

The estimator and its error bound follow Gao and Long, "RaBitQ" (SIGMOD 2024). Each unit vector is
decomposed into its shard's centroid and a residual. Its code stores the signs of the randomly
rotated residual, and two scalars convert a query's inner product with those signs into an unbiased
estimate and its standard error. Queries are quantised to four bits per component, so the inner
product reduces to four popcounts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from kerbflow.errors import ConfigurationError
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

# Number of array elements that a search processes at a time.
_CELLS_PER_BATCH = 1 << 20
# Estimates are computed in single precision, so every bound is widened by this much.
_ROUNDING_TOLERANCE = 1e-5
_QUERY_BITS = 4


@dataclass(frozen=True)
class OneBitIndex:
    """A sharded index of one-bit codes, stored with the original vectors for reranking."""

    shards: VectorBlocks
    bits: int
    seed: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        min_bits: int = 256,
        seed: int = 0,
        block_components: int = BLOCK_COMPONENTS,
    ) -> "OneBitIndex":
        """Build an index with one bit per component and at least ``min_bits`` per vector.

        Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null
        or non-finite component. Short vectors are zero-padded, and duplicate ids are deduplicated
        by keeping the smallest vector.
        """
        vectors = _nonzero_vectors(df, id_column, vector_column)
        shape = measure_shape(vectors)
        bits = 64 * math.ceil(max(min_bits, shape[1]) / 64)
        encode = partial(encode_shard, bits=bits, seed=seed)
        return cls(
            build_vector_blocks(vectors, shape, block_components, encode), bits, seed
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        confidence: float = 2.5,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

        A vector is reranked if its estimate plus ``confidence`` standard errors reaches the current
        k-th exact score. Scores are exact cosine similarities, ties go to the smaller id, and a
        query never matches its own id. Queries are preprocessed like indexed rows. The result is
        empty if the index or ``queries`` is empty.
        """
        if k < 1:
            raise ConfigurationError("k must be at least 1")
        vectors = _nonzero_vectors(queries, id_column, vector_column)
        batches = build_vector_blocks(vectors, measure_shape(vectors), block_components)
        search = partial(
            _search_shard, k=k, bits=self.bits, seed=self.seed, confidence=confidence
        )
        return search_blocks(self.shards, batches, search, k, "double")


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    return finite_vectors(df, id_column, vector_column).filter(
        exists("vector", lambda x: x != 0)
    )


def random_rotation(width: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``width`` rows of a uniformly random rotation in ``bits`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, width)))
    return (q * np.sign(np.diag(r))).T


def encode_shard(vectors: np.ndarray, bits: int, seed: int) -> Arrays:
    """Compute the shard's centroid and each vector's packed code, scale and standard error."""
    vectors, norms = _rescale_vectors(vectors)
    unit_vectors = vectors / norms[:, None]
    centroid = unit_vectors.mean(axis=0)
    rotated = (unit_vectors - centroid) @ random_rotation(
        unit_vectors.shape[1], bits, seed
    )
    squared_norms = np.square(rotated).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scales = np.divide(
        squared_norms, l1_norms, out=np.zeros_like(squared_norms), where=l1_norms > 0
    )
    errors = np.sqrt(np.maximum(bits * scales**2 - squared_norms, 0) / (bits - 1))
    return {
        "centre": centroid,
        "codes": np.packbits(rotated > 0, axis=1),
        "scales": scales.astype(np.float32),
        "errors": errors.astype(np.float32),
    }


def estimate_inner_products(
    shard: Arrays, rotated: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each rotated query's inner product with each encoded residual, and its error."""
    min_values = rotated.min(axis=1, keepdims=True)
    step = np.maximum(
        np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1),
        _ROUNDING_TOLERANCE,
    )
    quantised = np.rint((rotated - min_values) / step).astype(np.uint8)
    words = np.ascontiguousarray(shard["codes"].view(np.uint64).T)
    bit_planes = np.stack(
        [np.packbits(quantised >> bit & 1, axis=1) for bit in range(_QUERY_BITS)], 1
    )
    popcounts = np.zeros((len(rotated), words.shape[1]), np.float32)
    for row, query_planes in zip(popcounts, bit_planes.view(np.uint64)):
        for bit, plane in enumerate(query_planes):
            row += (
                np.bitwise_count(words & plane[:, None]).sum(axis=0, dtype=np.int32)
                << bit
            )
    masked_sums = step * popcounts + min_values * np.bitwise_count(words).sum(
        axis=0, dtype=np.float32
    )
    dequantised = min_values + step * quantised
    quantisation_errors = (
        np.linalg.norm(rotated - dequantised, axis=1, keepdims=True) * shard["scales"]
    )
    products = (2 * masked_sums - dequantised.sum(axis=1, keepdims=True)) * shard[
        "scales"
    ]
    return products, np.sqrt(
        np.square(quantisation_errors) + np.square(shard["errors"])
    )


def _search_shard(
    shard: Arrays, batch: Arrays, k: int, bits: int, seed: int, confidence: float
) -> Iterator[Matches]:
    vectors, norms = _rescale_vectors(shard["vectors"])
    num_vectors, width = vectors.shape
    queries, query_norms = _rescale_vectors(batch["vectors"])
    queries = resize_to_width(queries, width)
    unit_queries = queries / query_norms[:, None]
    rotated = (unit_queries @ random_rotation(width, bits, seed)).astype(np.float32)
    centroid_products = (unit_queries @ shard["centre"]).astype(np.float32)

    def compute_cosines(query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        num_chunks = 1 + len(query_idx) * width // _CELLS_PER_BATCH
        pairs = zip(
            np.array_split(query_idx, num_chunks),
            np.array_split(candidate_idx, num_chunks),
        )
        products = np.concatenate(
            [(queries[q] * vectors[v]).sum(axis=1) for q, v in pairs]
        )
        return products / (query_norms[query_idx] * norms[candidate_idx])

    for query_idx in np.array_split(
        np.arange(len(queries)), 1 + len(queries) * num_vectors // _CELLS_PER_BATCH
    ):
        products, errors = estimate_inner_products(shard, rotated[query_idx])
        estimates = products + centroid_products[query_idx, None]
        margins = confidence * errors + _ROUNDING_TOLERANCE
        estimates[batch["ids"][query_idx, None] == shard["ids"]] = -np.inf
        thresholds = np.full(len(query_idx), -np.inf)
        if num_vectors > k:
            top_k_idx = np.argpartition(estimates, -k, axis=1)[:, -k:]
            thresholds = (
                compute_cosines(np.repeat(query_idx, k), top_k_idx.ravel())
                .reshape(-1, k)
                .min(axis=1)
            )
        rows, candidate_idx = np.nonzero(estimates + margins > thresholds[:, None])
        scores = compute_cosines(query_idx[rows], candidate_idx)
        yield top_k_matches(
            (batch["ids"][query_idx[rows]], shard["ids"][candidate_idx], scores), k
        )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, to avoid over- or underflow in squares."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return scaled, np.sqrt(np.square(scaled).sum(axis=1))
