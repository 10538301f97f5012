"""Distributed language model training and document scoring.

Training runs in rounds of parameter averaging. Each round partitions a subset of the documents
across tasks, which all start from the same weights, and averages their results. Tasks hold only the
weights and a bounded list of common words; all other word counts stay in a table and are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from kerbflow.errors import ConfigurationError
from kerbflow.functions.draws import uniform
from kerbflow.llm.batches import (
    to_binary_array,
    coalesce_batches,
    flatten_bytes,
    sizes_to_offsets,
)
from kerbflow.llm.columns import encode_utf8
from kerbflow.llm.language_model.network import Trainer, Network
from kerbflow.llm.language_model.vocabulary import (
    SMOOTHING,
    Vocabulary,
    WordList,
    tokenize_batches,
)
from kerbflow.operators.joins import lookup
from kerbflow.sources.scratch import short_lived_shuffles, snapshot, temporary_snapshot

_SYMBOL_BYTES_PER_RUN = 16 << 20
_AVERAGED_AT_ONCE = 32
_WEIGHTS_COLUMNS = "task int, tokens bigint, weights binary"
_SCORE_FIELDS = "n_tokens bigint, n_known bigint, log_counts double, symbol_score double, rare array<binary>"


@dataclass(frozen=True)
class TrainingSchedule:
    """How an epoch is split into rounds. The model depends on this, not on cluster settings.

    Averaging only helps when the models' hidden units are aligned, so a single model first warms up
    on ``opening_tokens``. The remaining tokens are split into at most ``averagings`` rounds. Each
    round averages one model per ``tokens_per_model``, capped at ``most_models``, beyond which each
    model trains on more tokens.
    """

    opening_tokens: int = 1_000_000
    tokens_per_model: int = 3_500_000
    most_models: int = 4096
    averagings: int = 3

    def steps(self, tokens: int) -> list[tuple[float, float, int]]:
        """Return each round's ``draw`` range and model count. The ranges cover all documents."""
        if tokens <= self.opening_tokens:
            return [(0.0, 1.0, 1)]
        n_rounds = min(self.averagings, math.ceil(tokens / self.tokens_per_model))
        bounds = np.linspace(self.opening_tokens / tokens, 1, n_rounds + 1).tolist()
        n_models = 1 + (tokens - self.opening_tokens) // (
            n_rounds * self.tokens_per_model
        )
        rounds = (
            (*span, min(n_models, self.most_models)) for span in zip(bounds, bounds[1:])
        )
        return [(0.0, bounds[0], 1), *rounds]


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the network that predicts its symbols.

    Text is split on ASCII whitespace, with A-Z lowercased and one end-of-document token appended.
    A null or empty text produces only the end-of-document token.
    """

    vocabulary: Vocabulary
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        *,
        hidden: int = 16,
        word_symbols: int | None = 1024,
        listed_words: int = 1 << 18,
        window: int = 16,
        schedule: TrainingSchedule = TrainingSchedule(),
        epochs: int = 1,
        rate: float = 0.02,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on every token of every row, including duplicate rows and rows with null IDs.

        The ``word_symbols`` most frequent words are predicted directly by the network, and the rest
        from their spelling group and count. If it is None, every word gets its own symbol and every
        task must hold the full vocabulary. Backpropagation is truncated to ``window`` tokens. With
        empty input, all symbols remain equally likely.
        """
        if min(vars(schedule).values()) < 1 or (
            word_symbols is not None and word_symbols < 1
        ):
            raise ConfigurationError(
                "the word symbols and the schedule's numbers must be positive"
            )
        texts_df = docs.select(
            xxhash64(id_column, text).alias("key"), encode_utf8(text).alias("text")
        )
        with short_lived_shuffles(docs.sparkSession):
            vocabulary = Vocabulary.count(texts_df, word_symbols, listed_words)
            network = Network.untrained(vocabulary.common.masses, hidden, seed)
            with temporary_snapshot(
                _encode_texts(texts_df, vocabulary.common, seed)
            ) as encoded_df:
                dtype = vocabulary.common.symbols.dtype
                rounds = schedule.steps(vocabulary.tokens)
                for round_index, (low, high, n_models) in enumerate(rounds * epochs):
                    round_df = encoded_df.filter(
                        (col("draw") >= low) & (col("draw") < high)
                    )
                    decayed_rate = rate / math.sqrt(1 + round_index)
                    network = _train_round(
                        network, round_df, dtype, n_models, window, decayed_rate
                    )
        return cls(vocabulary, network)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one ``(doc_id, n_tokens, n_known, base_score, score)`` row per input row.

        ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score``
        is the same under a smoothed unigram baseline. ``n_known`` counts tokens seen in training.
        Duplicate rows are scored separately, and empty input gives an empty result.
        """
        partial_df = _compute_partial_scores(
            docs, id_column, text, self.vocabulary.common, self.network
        )
        # Row IDs depend on partitioning and row order, so materialize them to keep them stable.
        partial_df = snapshot(
            partial_df.withColumn("row", monotonically_increasing_id())
        )
        rare_words_df = partial_df.select("row", explode("rare").alias("word"))
        log_count = log10(zeroifnull("count") + SMOOTHING)
        rare_totals_df = (
            lookup(rare_words_df, self.vocabulary.table, "word", "left")
            .groupBy("row")
            .agg(
                count("count").alias("rare_known"),
                F.sum(log_count).alias("rare_log_counts"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        total_mass = self.vocabulary.tokens + SMOOTHING * (self.vocabulary.distinct + 1)
        return partial_df.join(rare_totals_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )


def _encode_texts(texts_df: DataFrame, common_words: WordList, seed: int) -> DataFrame:
    """Encode each text as ``symbols``, with a uniform ``draw`` that sets its training order."""
    broadcast_words = texts_df.sparkSession.sparkContext.broadcast(vars(common_words))

    @arrow_udf("binary")
    def encode(batch: pa.Array) -> pa.Array:
        word_list = WordList(**broadcast_words.value)
        chunks = []
        for words, lengths in tokenize_batches(batch):
            symbols = word_list.look_up(words.dictionary)[0].take(
                words.indices.to_numpy()
            )
            chunks.append(to_binary_array(symbols, sizes_to_offsets(lengths)))
        return pa.concat_arrays(chunks)

    return texts_df.select(
        uniform("key", seed, "turn").alias("draw"), encode("text").alias("symbols")
    )


def _train_round(
    start: Network,
    round_df: DataFrame,
    dtype: np.dtype,
    n_tasks: int,
    window: int,
    rate: float,
) -> Network:
    """Train one network per partition of ``round_df`` and return their token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start, window, rate)
        n_tokens = 0
        for chunk in coalesce_batches(batches, _SYMBOL_BYTES_PER_RUN):
            symbols = flatten_bytes(chunk["symbols"])[0].view(dtype)
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            yield _weights_row(n_tokens, trainer.flat)

    partitioned_df = round_df.repartitionById(
        n_tasks, F.hash("draw")
    ).sortWithinPartitions("draw")
    weights_df = partitioned_df.mapInArrow(train_partition, _WEIGHTS_COLUMNS)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _AVERAGED_AT_ONCE)
        shuffled_df = weights_df.repartitionById(n_tasks, "task").sortWithinPartitions(
            "task"
        )
        weights_df = shuffled_df.mapInArrow(_average_weights, _WEIGHTS_COLUMNS)
    average = weights_df.first()
    return start.with_flat(np.frombuffer(average.weights, "<f4")) if average else start


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += row["tokens"] * np.frombuffer(row["weights"], "<f4").astype(
            np.float64
        )
        n_tokens += row["tokens"]
    if n_tokens:
        yield _weights_row(n_tokens, weighted_sum / n_tokens)


def _weights_row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    weight_bytes = weights.astype("<f4").tobytes()
    return pa.record_batch(
        {"task": partition_id, "tokens": [tokens], "weights": [weight_bytes]}
    )


def _compute_partial_scores(
    docs: DataFrame, id_column: str, text: str, common_words: WordList, network: Network
) -> DataFrame:
    """Return each text's partial scores and the ``rare`` words whose counts require a join.

    A token's probability is its symbol's probability times its smoothed count, divided by the
    symbol's mass. ``log_counts`` sums the logs of the counts, and ``symbol_score`` sums the logs of
    the other two factors.
    """
    broadcast_words = docs.sparkSession.sparkContext.broadcast(vars(common_words))

    @arrow_udf(_SCORE_FIELDS)
    def score_batch(batch: pa.Array) -> pa.Array:
        word_list = WordList(**broadcast_words.value)
        chunks = (
            _lookup_words(words, lengths, word_list)
            for words, lengths in tokenize_batches(batch)
        )
        rare_words, *numeric_fields = zip(*chunks)
        symbols, lengths, n_known, log_counts, log_masses = map(
            np.concatenate, numeric_fields
        )
        scores = network.log_likelihoods(symbols, lengths) / math.log(10) - log_masses
        return pa.StructArray.from_arrays(
            [lengths, n_known, log_counts, scores, pa.concat_arrays(rare_words)],
            ["n_tokens", "n_known", "log_counts", "symbol_score", "rare"],
        )

    scores_col = score_batch(encode_utf8(text)).alias("found")
    return docs.select(col(id_column).alias("doc_id"), scores_col).select(
        "doc_id", "found.*"
    )


def _lookup_words(
    words: pa.DictionaryArray, lengths: np.ndarray, listed: WordList
) -> tuple:
    indices = words.indices.to_numpy().astype(np.intp)
    offsets = sizes_to_offsets(lengths)[:-1]
    symbols, counts = listed.look_up(words.dictionary)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.take(indices), offsets)

    is_rare = counts < 0
    rare_offsets = sizes_to_offsets(sum_per_text(is_rare)).astype(np.int32)
    return (
        pa.ListArray.from_arrays(
            rare_offsets, words.dictionary.take(indices[is_rare.take(indices)])
        ),
        symbols.take(indices),
        lengths,
        sum_per_text(counts > 0),
        sum_per_text(np.log10(np.where(is_rare, 1, counts + SMOOTHING))),
        sum_per_text(np.log10(listed.masses)[symbols]),
    )
