"""Exact token counts for full texts. Python workers return only the counts, not the token ids.

Tokenization needs many times the text size in memory, and some tokenizers run in superlinear time.
Long texts are therefore split at boundaries that no token can span, and the parts are encoded in
batches of similar byte size, regardless of skew in text length.
"""

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from kerbflow.errors import ConfigurationError
from kerbflow.llm.batches import set_default_arrow_batch_limit
from kerbflow.llm.columns import text_or_empty, unpack_row, pack_row

# Common pre-tokenization regex for byte-level tokenizers. Matches contractions, letters, digits,
# other symbols and whitespace.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
_BEFORE_WORD_GAP = r"(?<=\w)(?= \w)"
_BEFORE_LINE_END = r"(?<=\S)(?=\n)"
_BETWEEN_WORD_AND_LINE_END = r"(?<=\w)(?=\n)"
_BEFORE_WHITE_SPACE = r"(?<=\S)(?=[ \t\r\n])"
_AFTER_LETTERS_OR_DIGITS = r"(?<=[A-Za-z])(?=[!-@])|(?<=[0-9])(?=[!-/:-~])"
_NEVER_MATCH = r"(?!)"
# Every character from the first printable one up to the surrogates, plus a decomposed accent.
_NORMALISER_PROBE = "".join(map(chr, range(0x21, 0xD800))) + "e\u0301"


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    text_column: str = "text",
    *,
    part_chars: int = 1024,
    batch_bytes: int = 1 << 18,
    word_pattern: str = BYTE_LEVEL_WORD_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` points to a SentencePiece ``.model``, a Hugging Face ``tokenizers`` ``.json``
    or a ``.tiktoken`` ranks file, and only needs to be readable on the driver. Ranks files do not
    include a pre-tokenization regex, so ``word_pattern`` supplies it.

    Texts are split at the first safe boundary after every ``part_chars`` characters. A span with no
    safe boundary is encoded whole, however long, so ``part_chars`` and ``batch_bytes`` never affect
    the counts. Null and empty texts have 0 tokens, and invalid UTF-8 is replaced with U+FFFD. Rows
    are counted independently, without deduplication or a shuffle. Empty input gives empty output.
    """
    path = Path(tokenizer_path)
    spark = docs.sparkSession
    tiktoken_factory = partial(TiktokenCounter, word_pattern=word_pattern)
    factory = {
        ".model": SentencePieceCounter,
        ".json": HuggingFaceCounter,
        ".tiktoken": tiktoken_factory,
    }.get(path.suffix)
    if factory is None:
        raise ConfigurationError(
            f"{path.name} is not a .tiktoken, a .model or a .json file"
        )
    if min(part_chars, batch_bytes) < 1:
        raise ConfigurationError("parts and batches must hold at least one character")
    set_default_arrow_batch_limit(spark)
    broadcast = spark.sparkContext.broadcast({"file": path.read_bytes()})

    @arrow_udf("bigint")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        # Workers cache broadcast values across tasks, so each worker loads the tokenizer once.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = factory(broadcast.value["file"])
        return pa.array(
            count_tokens(broadcast.value["counter"], texts, part_chars, batch_bytes)
        )

    packed_df = pack_row(
        docs, n_tokens=token_count_udf(make_valid_utf8(text_or_empty(text_column)))
    )
    return unpack_row(packed_df, "n_tokens")


class SentencePieceCounter:
    """SentencePiece token counter that derives split boundaries from the vocabulary and normaliser.

    Splitting between words is safe if no piece has a space after another character. Splitting at a
    newline is safe if no piece contains one and it is encoded by byte fallback. If the model also
    applies no normalisation, a word can be split before any character that never appears past the
    start of a piece. This bounds the part size for scripts without spaces and for encoded data.
    """

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        normalised = self._model.normalize("a b\nc")
        patterns = [_NEVER_MATCH]
        has_multiword_piece = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        if (
            normalised.startswith(f"{_SPACE_MARK}a{_SPACE_MARK}b")
            and _SPACE_MARK in pieces
        ):
            if not has_multiword_piece:
                patterns.append(_BEFORE_WORD_GAP)
            if (
                "\n" in normalised
                and "<0x0A>" in pieces
                and "\n" not in "".join(pieces)
            ):
                patterns.append(_BEFORE_LINE_END)
                if (
                    self._model.normalize(_NORMALISER_PROBE)
                    == _SPACE_MARK + _NORMALISER_PROBE
                ):
                    patterns.append(
                        rf"(?<=\w)(?=[^\W{re.escape(self._joining(pieces))}])"
                    )
        self.boundary = re.compile("|".join(patterns))

    def _joining(self, pieces: list[str]) -> str:
        """Return the characters that can share a token with the preceding character."""
        reserved_checks = (
            self._model.is_byte,
            self._model.is_control,
            self._model.is_unknown,
        )
        text_pieces = (
            piece
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in reserved_checks)
        )
        return "".join({character for piece in text_pieces for character in piece[1:]})

    def continuation(self, part: str) -> tuple[str, int]:
        """Return the text to encode for a continuation part and the extra token count to subtract.

        The model prepends a space to its input. This dummy prefix replaces the space between two
        words, and becomes a separate token before a newline. After a mid-word split, a newline is
        inserted so that the prefix cannot merge with the rest of the word.
        """
        if part[0] == " ":
            return part[1:], 0
        return (part, 1) if part[0] == "\n" else ("\n" + part, 2)

    def lengths(self, parts: list[str]) -> list[int]:
        """Return the token count of each part."""
        return list(map(len, self._model.encode(parts, num_threads=1)))


class HuggingFaceCounter:
    """Token counter backed by the Hugging Face ``tokenizers`` library.

    The byte-level pre-tokenizer splits at a space between two words and at a newline after a word.
    No boundary is known to be safe with another pre-tokenizer, a normaliser, or added tokens that
    contain or strip spaces.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        splits_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and not any(
                " " in token["content"] or token.get("rstrip") for token in added_tokens
            )
        )
        splits_at_newlines = (
            splits_at_spaces
            and not pre_tokenizer.get("add_prefix_space", True)
            and not any("\n" in token["content"] for token in added_tokens)
        )
        patterns = [_BEFORE_WORD_GAP if splits_at_spaces else _NEVER_MATCH]
        if splits_at_newlines:
            patterns.append(_BETWEEN_WORD_AND_LINE_END)
        self.boundary = re.compile("|".join(patterns))

    def continuation(self, part: str) -> tuple[str, int]:
        """Return a continuation part unchanged, with no extra tokens to subtract."""
        return part, 0

    def lengths(self, parts: list[str]) -> list[int]:
        """Return the token count of each part."""
        return list(
            map(len, self._tokenizer.encode_batch_fast(parts, add_special_tokens=False))
        )


class TiktokenCounter:
    """Token counter for ``tiktoken`` ranks. They omit special tokens, so those count as plain text.

    Tokens never span words. The byte-level pattern ends a word before whitespace and where letters
    or digits meet another character class, which also bounds the part size for encoded data.
    No boundary is known to be safe with any other pattern.
    """

    def __init__(self, ranks: bytes, word_pattern: str = BYTE_LEVEL_WORD_PATTERN):
        fields = ranks.split()
        merges = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._encoding = Encoding(
            "ranks", pat_str=word_pattern, mergeable_ranks=merges, special_tokens={}
        )
        pattern = f"{_BEFORE_WHITE_SPACE}|{_AFTER_LETTERS_OR_DIGITS}"
        self.boundary = re.compile(
            pattern if word_pattern == BYTE_LEVEL_WORD_PATTERN else _NEVER_MATCH
        )

    def continuation(self, part: str) -> tuple[str, int]:
        """Return a continuation part unchanged, with no extra tokens to subtract."""
        return part, 0

    def lengths(self, parts: list[str]) -> list[int]:
        """Return the token count of each part."""
        return [len(self._encoding.encode_ordinary(part)) for part in parts]


TokenCounter = SentencePieceCounter | HuggingFaceCounter | TiktokenCounter
# (row index, part text, number of extra tokens introduced by the split)
TextPart = tuple[int, str, int]


def count_tokens(
    counter: TokenCounter, texts: pa.Array, part_chars: int, batch_bytes: int
) -> np.ndarray:
    """Return the token count of each text."""
    counts = np.zeros(len(texts), np.int64)
    for batch in _batch_by_size(_parts(counter, texts, part_chars), batch_bytes):
        row_indices, parts, extra_tokens = map(list, zip(*batch))
        np.add.at(
            counts, row_indices, np.subtract(counter.lengths(parts), extra_tokens)
        )
    return counts


def split_at_boundaries(
    text: str, boundary: re.Pattern, part_chars: int
) -> Iterator[str]:
    """Split a text at the first boundary after every ``part_chars`` characters."""
    start = 0
    while match := boundary.search(text, start + part_chars):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _parts(
    counter: TokenCounter, texts: pa.Array, part_chars: int
) -> Iterator[TextPart]:
    for row_index, text in enumerate(texts):
        parts = split_at_boundaries(text.as_py(), counter.boundary, part_chars)
        yield row_index, next(parts), 0
        yield from ((row_index, *counter.continuation(part)) for part in parts)


def _batch_by_size(
    parts: Iterable[TextPart], batch_bytes: int
) -> Iterator[list[TextPart]]:
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part[1].encode())
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
