"""Tokenize text into terms (language-tagged words) and map them to integer ids within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from kerbflow.llm.batches import to_binary_array, flatten_bytes, slice_texts
from kerbflow.llm.words import split_words

# Segment delimiters. A phrase never spans one of these characters.
PHRASE_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Sentinel id for the end of a segment, and for words too rare to be in a frequent phrase.
BREAK_ID = 0

_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(PHRASE_BREAKS, b"\n" * len(PHRASE_BREAKS)).lower(), "u1"
)
_TEXT_BYTES_PER_CHUNK = 3 << 20
_MAX_SHARED_TERM_BYTES = 64


def split_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize texts in chunks, yielding the distinct terms and each token's index into them.

    A term is the lowercased word, a space and the language. Every segment ends with an empty word.
    """
    for batch in batches:
        for chunk in slice_texts(batch["text"], _TEXT_BYTES_PER_CHUNK):
            if len(flatten_bytes(batch["text"][chunk])[0]):
                yield _tokenize(
                    batch["text"][chunk], batch["lang"][chunk].dictionary_encode()
                )
        pa.default_memory_pool().release_unused()


def is_word(terms: pa.Array) -> np.ndarray:
    """Return a mask of the terms that are not end-of-segment markers."""
    return ~pc.starts_with(terms, " ").to_numpy(zero_copy_only=False)


def _tokenize(
    texts: pa.Array, langs: pa.DictionaryArray
) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    data = _NORMALISATION_TABLE[data]
    is_boundary = np.append(data == ord("\n"), True)
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    words, segment_lengths = split_words(to_binary_array(data, segment_offsets))
    segment_langs = np.repeat(
        langs.indices.to_numpy(),
        np.diff(np.searchsorted(segment_offsets, text_offsets)),
    )
    pair_ids = np.repeat(segment_langs.astype(np.int64), segment_lengths) * len(
        words.dictionary
    )
    pair_ids = pa.array(pair_ids + words.indices.to_numpy()).dictionary_encode()
    lang_indices, word_indices = np.divmod(
        pair_ids.dictionary.to_numpy(), len(words.dictionary)
    )
    term_parts = words.dictionary.take(word_indices), langs.dictionary.take(
        lang_indices
    )
    return pc.binary_join_element_wise(*term_parts, b" "), pair_ids.indices.to_numpy()


@dataclass(frozen=True)
class SharedTerms:
    """A vocabulary of the most frequent terms, with the same 1-based ids in every task.

    The first ``hot`` terms are too frequent for a single partition. Any other term that may occur
    in a frequent phrase gets a task-local id, and its text is included in the shuffle.
    """

    terms: pa.Array
    hot: int
    others_frequent: bool
    others_hot: bool

    @classmethod
    def choose(
        cls, frequent_terms: DataFrame, max_terms: int, hot_threshold: int
    ) -> "SharedTerms":
        """Select the top ``max_terms`` ``(term, occurrences)`` rows, skipping terms over 64 bytes."""
        is_short = length("term") <= _MAX_SHARED_TERM_BYTES
        top_terms = (
            frequent_terms.filter(is_short)
            .orderBy(desc("occurrences"), "term")
            .limit(max_terms + 1)
        )
        top_terms = top_terms.toArrow().sort_by([("occurrences", "descending")])
        counts = top_terms["occurrences"].to_numpy()
        max_long_term_count = (
            frequent_terms.filter(~is_short).agg(F.max("occurrences")).first()[0] or 0
        )
        max_excluded_count = int(counts[max_terms:].max(initial=max_long_term_count))
        num_hot = int(np.count_nonzero(counts[:max_terms] > hot_threshold))
        return cls(
            top_terms["term"][:max_terms].combine_chunks(),
            num_hot,
            max_excluded_count > 0,
            max_excluded_count > hot_threshold,
        )

    @property
    def first_own_id(self) -> int:
        """The smallest task-local id."""
        return len(self.terms) + 1

    def is_hot(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids whose terms may be too frequent for a single partition."""
        return (ids != BREAK_ID) & (ids <= self.hot) | (
            ids >= self.first_own_id
        ) & self.others_hot


class TrieVocabulary:
    """The term-to-id mapping for one trie: shared terms first, then the local terms in ``own``."""

    def __init__(self, shared_vocab: SharedTerms):
        self._shared = shared_vocab
        self.own = pa.array([], pa.binary())

    def ids_of(self, terms: pa.Array) -> np.ndarray:
        """Return the id of each term, assigning local ids as needed. Terms must be distinct."""
        ids = np.full(len(terms) + 1, BREAK_ID, np.uint32)
        # Build the hash table from the input terms, since they are the smaller side.
        match_indices = pc.index_in(
            pa.chunked_array([self._shared.terms, self.own]), terms
        )
        ids[match_indices.fill_null(len(terms)).to_numpy()] = np.arange(
            1, len(match_indices) + 1
        )
        if self._shared.others_frequent:
            new_indices = np.flatnonzero((ids[:-1] == BREAK_ID) & is_word(terms))
            ids[new_indices] = len(match_indices) + 1 + np.arange(len(new_indices))
            self.own = pa.concat_arrays([self.own, terms.take(new_indices)])
        return ids[:-1]
