"""Tokenize documents and split the token ids into pieces of bounded length."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    set_default_arrow_batch_limit,
    concat_ranges,
    slice_texts,
)
from kerbflow.llm.columns import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 8 << 20
_TEXT_BYTES_PER_CALL = 1 << 16
_MAX_CACHE_BYTES = 32 << 20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError("give the tokenizer's folder, or set TOKENIZER_DIR")
    return Path(folder, name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_length: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts into ``(doc_id, piece, start, length, ids)`` rows.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file and only needs to be readable on
    the driver. ``eos_id`` is appended to every document, so a null or empty text has one token.
    Only documents longer than ``max_length`` are split, and all pieces but the first are always
    full length. ``ids`` holds little-endian uint32 values. Each row is a separate document, even
    if its id is null or duplicated. Empty input gives empty output.
    """
    if max_length < 1:
        raise ConfigurationError("a piece must hold at least one token")
    set_default_arrow_batch_limit(docs.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for batch in batches:
            for row_slice in slice_texts(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_partition, schema)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    stop = (
        doc_lengths[doc_index]
        - (piece_counts[doc_index] - 1 - piece_index) * max_length
    )
    start = np.maximum(stop - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(ids, sizes_to_offsets(stop - start)),
        }
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word without changing the output.

    A byte-level tokenizer never merges across a space that starts a word, so texts can be split
    there. Any other tokenizer receives whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._begins_word = _word_start_mask(json.loads(definition))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's words, since there are fewer than in the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self._tokenize(new_words[chunk])
            for chunk in slice_texts(new_words, _TEXT_BYTES_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        return to_binary_array(
            ids, sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )


def _word_start_mask(definition: dict) -> np.ndarray:
    """Return a mask of the byte values whose preceding space is a safe point to split before."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not definition.get("normalizer")
        and not any(
            " " in token["content"] or token.get("rstrip") for token in added_tokens
        )
    )
    mask = (np.arange(256) > ord(" ")) & splits_at_spaces
    mask[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask
