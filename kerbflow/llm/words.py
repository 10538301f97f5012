"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from kerbflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text.

    Words are split on ASCII whitespace. Every text ends with one empty word as a sentinel.
    """
    data, text_offsets = flatten_bytes(texts)
    in_word = _is_word_byte(data)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    cumulative_counts = np.searchsorted(boundaries[:-1][is_word], text_offsets)
    sizes = np.insert(np.diff(boundaries)[is_word], cumulative_counts[1:], 0)
    words = to_binary_array(data[in_word], sizes_to_offsets(sizes))
    return words.dictionary_encode(), np.diff(cumulative_counts) + 1


def word_end_offsets(texts: pa.Array) -> np.ndarray:
    """Return the end offset of each word from :func:`split_words` in the flattened text bytes."""
    data, text_offsets = flatten_bytes(texts)
    in_word = _is_word_byte(data)
    is_separator = np.append(~in_word, True)
    is_separator[text_offsets] = True
    end_offsets = np.flatnonzero(in_word & is_separator[1:]) + 1
    return np.sort(np.concatenate([end_offsets, text_offsets[1:]]))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that the high output bits depend on every input bit."""
    return (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes between each pair of consecutive offsets."""
    indexed = (concat_ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(scrambled(scrambled(indexed)))]
    )
    return scrambled(np.diff(prefix_sums[offsets]) + np.uint64(1))
