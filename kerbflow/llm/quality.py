"""Document quality classifier: a naive Bayes SVM (NBSVM) over binary n-gram features.

Features are the n-grams of a text's words and word shapes. A shape encodes a word's punctuation,
its pattern of uppercase letters, lowercase letters and digits, and whether it repeats the previous
word. Feature hashing keeps the model size independent of the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length

from kerbflow.functions.draws import uniform
from kerbflow.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    set_default_arrow_batch_limit,
    find_run_starts,
    slice_texts,
)
from kerbflow.llm.columns import encode_utf8
from kerbflow.llm.svm import Example, fit_log_odds, sigmoid
from kerbflow.llm.words import hash_strings, scrambled, split_words
from kerbflow.sources.scratch import snapshot
from kerbflow.sources.values import values_frame

_LONGEST_WORD_GRAM, _LONGEST_SHAPE_GRAM = 2, 3
_NUM_NGRAM_FAMILIES = _LONGEST_WORD_GRAM + _LONGEST_SHAPE_GRAM
_BUCKET_BITS = 18
NUM_FEATURES = _NUM_NGRAM_FAMILIES << _BUCKET_BITS

_TEXT_BYTES_PER_BATCH = 1 << 20
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[[*string.ascii_uppercase.encode()]] = ord("A")
_SHAPE_OF_BYTE[[*string.digits.encode()]] = ord("0")


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model of log odds, with one weight per hashed n-gram (5 MB total) and a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        *,
        max_examples: int = 20_000,
        max_example_bytes: int = 32 << 20,
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Train on a sample of the documents labelled 0 or 1 in ``labels``.

        Documents are sampled by id hash, up to ``max_examples`` untruncated texts and
        ``max_example_bytes`` in total. Training runs in a single task. Null ids, other labels and
        ids with conflicting labels are ignored, and duplicate ids are deduplicated by keeping the
        minimum text. With fewer than two classes, every text scores the smoothed prior of label 1.
        """
        texts = docs.select(
            col(id_column).alias("id"), encode_utf8(text_column).alias("text")
        )
        doc_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        sample = _bounded_sample(texts, doc_labels, max_examples, max_example_bytes)

        def train_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples, targets = [], []
            for batch in batches:
                examples += extract_ngram_features(batch["text"])
                targets += batch["label"].to_pylist()
            weights, bias = fit_log_odds(
                examples, np.array(targets, bool), NUM_FEATURES, cost
            )
            yield pa.record_batch(
                {"weights": [weights.astype("<f4").tobytes()], "bias": [bias]}
            )

        model_row = (
            texts.join(broadcast(sample), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
            .repartition(1)
            .sortWithinPartitions("id")
            .mapInArrow(train_model, "weights binary, bias double")
            .first()
        )
        if model_row is None:
            return cls(np.zeros(NUM_FEATURES, np.float32), 0.0)
        return cls(np.frombuffer(model_row.weights, "<f4"), model_row.bias)

    def score(
        self, docs: DataFrame, text_column: str = "text", output_column: str = "score"
    ) -> DataFrame:
        """Add a column with the probability of label 1, based only on each row's full text.

        Null text is treated as empty and equal texts score the same. Empty input produces empty
        output.
        """
        set_default_arrow_batch_limit(docs.sparkSession)
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            examples = extract_ngram_features(texts)
            dot_products = [
                weights.value.take(indices) @ values for indices, values in examples
            ]
            return pa.array(sigmoid(np.array(dot_products, np.float64) + bias))

        return docs.withColumn(
            output_column, predict_probability(encode_utf8(text_column))
        )


def _bounded_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``(id, label)`` rows in hash order, skipping texts over the remaining byte budget."""
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sizes = texts.groupBy("id").agg(F.max(length("text")).alias("size"))
    labelled = snapshot(
        sizes.join(consistent_labels, "id").select("id", "label", "size")
    )
    # Every task would return its own top N, so prefilter rows far beyond the sample cutoff.
    sample_key = uniform("id", 0, "sample")
    cutoff = (2 * max_rows + 100) / max(labelled.count(), 1)
    candidates = labelled.filter(sample_key < cutoff).orderBy(sample_key, "id")
    sample = []
    for doc_id, label, size in candidates.take(max_rows):
        if size <= max_bytes:
            sample.append((doc_id, label))
            max_bytes -= size
    return values_frame(
        texts.sparkSession, sample, f"id {dict(candidates.dtypes)['id']}, label int"
    )


def extract_ngram_features(texts: pa.Array) -> Iterator[Example]:
    """Yield each text's distinct features, L2-normalised per n-gram family (type and length)."""
    for chunk in slice_texts(texts, _TEXT_BYTES_PER_BATCH):
        words, word_counts = split_words(texts[chunk])
        word_text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        keys = []
        for family, (n, ngram_hashes) in enumerate(_hash_ngrams(words)):
            text_idx = word_text_idx[: len(ngram_hashes)]
            buckets = (ngram_hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            within_one_text = text_idx == word_text_idx[n - 1 :]
            keys.append(
                ((text_idx * _NUM_NGRAM_FAMILIES + family) << _BUCKET_BITS | buckets)[
                    within_one_text
                ]
            )
        keys = np.sort(np.concatenate(keys))
        keys = keys[find_run_starts(keys)]
        offsets = np.searchsorted(
            keys, np.arange(len(word_counts) * _NUM_NGRAM_FAMILIES + 1) << _BUCKET_BITS
        )
        sizes = np.diff(offsets)
        split_idx = offsets[_NUM_NGRAM_FAMILIES:-1:_NUM_NGRAM_FAMILIES]
        values = np.repeat(np.maximum(sizes, 1).astype(np.float32) ** -0.5, sizes)
        yield from zip(
            np.split((keys % NUM_FEATURES).astype(np.int32), split_idx),
            np.split(values, split_idx),
        )


def _hash_ngrams(words: pa.DictionaryArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, hashes)`` for each n-gram family, with one hash per start position."""
    vocabulary = flatten_bytes(words.dictionary)
    word_ids = words.indices.to_numpy()
    repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(vocabulary[1]) > 0
    )[word_ids]
    shape_hashes = scrambled(
        hash_strings(*_word_shapes(*vocabulary))[word_ids] + repeats_previous
    )
    word_hashes = hash_strings(*vocabulary)[word_ids]
    for unigram_hashes, max_n in (
        (word_hashes, _LONGEST_WORD_GRAM),
        (shape_hashes, _LONGEST_SHAPE_GRAM),
    ):
        ngram_hashes = unigram_hashes
        yield 1, ngram_hashes
        for n in range(2, max_n + 1):
            ngram_hashes = scrambled(ngram_hashes[:-1]) + unigram_hashes[n - 1 :]
            yield n, ngram_hashes


def _word_shapes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each word's bytes to character classes, collapsing runs of one class to a single byte."""
    classes = _SHAPE_OF_BYTE[data]
    keep_mask = np.zeros(len(data) + 1, bool)
    keep_mask[find_run_starts(classes)] = keep_mask[offsets] = True
    return classes[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]
