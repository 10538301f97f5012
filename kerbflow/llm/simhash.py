"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints within Hamming distance ``radius`` share a bit-flipped variant within half the
radius of each. Every distinct fingerprint emits those variants, so one shuffle on the variant
co-locates all matching fingerprints. Exact duplicates share a fingerprint and count once, and
bucket size is bounded by the size of the Hamming ball, which prevents hot keys.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    lit,
    struct,
    to_json,
    xxhash64,
)

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import set_default_arrow_batch_limit
from kerbflow.llm.columns import ROW_COLUMN, unpack_row, encode_utf8, pack_row
from kerbflow.llm.components import find_component_roots
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import snapshot

BITS = 64
SHINGLE_SEED = 42
# At this radius, flipping up to 3 bits already generates 43,745 variants per fingerprint.
MAX_RADIUS = 6

_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is one shingle. Null or blank texts have fingerprint zero.
    """
    if shingle_words < 1:
        raise ConfigurationError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return verified ``(fingerprint, hub)`` edges connecting fingerprints within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Fingerprints that share a variant are paired
    only with the one nearest to that variant (the hub). This preserves connectivity: when the
    variant is the midpoint of two fingerprints, the hub is within the radius of both.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ConfigurationError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    fingerprint_col = col("fingerprint")
    hamming_distance = bit_count(fingerprint_col.bitwiseXOR(col("variant")))
    variant_window = Window.partitionBy("variant").orderBy(
        hamming_distance, fingerprint_col
    )
    hub = first(fingerprint_col).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        fingerprints.select(
            fingerprint_col, explode(_flip_masks((radius + 1) // 2)).alias("mask")
        )
        .select(
            fingerprint_col, fingerprint_col.bitwiseXOR(col("mask")).alias("variant")
        )
        .select(fingerprint_col, hub.alias("hub"))
        .filter(bit_count(fingerprint_col.bitwiseXOR(col("hub"))).between(1, radius))
        .distinct()
    )


def _flip_masks(max_flips: int) -> Column:
    bit_combinations = (
        positions
        for count in range(max_flips + 1)
        for positions in combinations(range(BITS), count)
    )
    masks = np.array(
        [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ],
        np.uint64,
    )
    return lit(masks.view(np.int64))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component, where edges link
    fingerprints within Hamming distance ``radius``. It is null only if every id in the component is
    null. Null and empty texts have fingerprint zero and are clustered like any other. Texts are
    never truncated, and empty input returns an empty DataFrame.
    """
    members, clusters = _cluster_documents(docs, id_column, text, shingle_words, radius)
    labelled = lookup(members, clusters.drop("identity"), "root")
    return labelled.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster from :func:`near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties are
    broken arbitrarily. Empty input returns an empty DataFrame.
    """
    members, clusters = _cluster_documents(docs, id_column, text, shingle_words, radius)
    packed = pack_row(docs, identity=_row_identity(id_column, text))
    # Unlike a struct, a string join key lets the groupBy reuse the join's shuffle.
    packed, representatives, members = (
        df.withColumn("key", to_json("identity")) for df in (packed, clusters, members)
    )
    retained_docs = lookup(
        packed, representatives.select("key"), "key", "left_semi", like=members
    )
    return unpack_row(
        retained_docs.groupBy("key").agg(first(ROW_COLUMN).alias(ROW_COLUMN))
    )


def _row_identity(id_column: str, text: str) -> Column:
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )


def _cluster_documents(
    docs: DataFrame, id_column: str, text: str, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and component ``root``, and the minimum identity per root."""
    set_default_arrow_batch_limit(docs.sparkSession)
    identity = _row_identity(id_column, text).alias("identity")
    fingerprints = snapshot(
        docs.select(identity, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = snapshot(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    roots = find_component_roots(
        build_fingerprint_edges(distinct_fingerprints, radius)
    ).toDF("fingerprint", "root")

    def with_component_root(df: DataFrame) -> DataFrame:
        joined = lookup(df, roots, "fingerprint", "left")
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    clusters = (
        with_component_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    clusters = snapshot(clusters.withColumn("component_id", col("identity.doc_id")))
    return with_component_root(fingerprints), clusters
