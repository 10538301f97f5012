import base64
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from kerbflow.errors import ConfigurationError
from kerbflow.llm.queries import token_counts
from kerbflow.llm.token_counts import (
    BYTE_LEVEL_WORD_PATTERN,
    HuggingFaceCounter,
    SentencePieceCounter,
    TiktokenCounter,
    count_tokens,
    split_at_boundaries,
    with_token_counts,
)
from kerbflow.llm.tokens import tokenizer_file
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    write_folder,
)
from tests.support import get_physical_plan, collect_sorted_rows

SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TIKTOKEN_FILE = "byte_bpe_50k.tiktoken"
COUNTERS = {
    SENTENCEPIECE_FILE: SentencePieceCounter,
    "byte_bpe_50k.json": HuggingFaceCounter,
    "word_bpe_49k.json": HuggingFaceCounter,
    TIKTOKEN_FILE: TiktokenCounter,
    "byte_bpe_multi_50k.tiktoken": TiktokenCounter,
}
# Synthetic fragments that could cause a token to span a split boundary.
EDGE_CASE_FRAGMENTS = [
    *"ab_1.'\n\n\t\r\x00   ▁ 　́é語д\U0001f5d1",
    *("the", "ing", "'s", "    ", "<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>"),
]


def reference_token_counts(name, texts, word_pattern=BYTE_LEVEL_WORD_PATTERN):
    path, texts = str(tokenizer_file(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    if name.endswith(".tiktoken"):
        lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            name, pat_str=word_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return [len(encoding.encode_ordinary(text)) for text in texts]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def load_token_counter(name):
    return COUNTERS[name](tokenizer_file(name).read_bytes())


@pytest.mark.parametrize("name", COUNTERS)
def test_splitting_at_every_safe_boundary_preserves_counts(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
        for _ in range(4000)
    ]
    counts = count_tokens(
        load_token_counter(name), pa.array(texts), part_chars=1, batch_bytes=500
    )
    assert counts.tolist() == reference_token_counts(name, texts)


def test_unspaced_text_is_split_at_line_breaks():
    text = "これは文です。\n" * 500
    parts = list(
        split_at_boundaries(text, load_token_counter(SENTENCEPIECE_FILE).boundary, 100)
    )
    assert "".join(parts) == text and max(map(len, parts)) <= 108


def unspaced_texts():
    """Yield synthetic single-line texts without spaces: base64, digits and Japanese."""
    rng = random.Random(2)
    yield base64.b64encode(rng.randbytes(60_000)).decode()
    yield "".join(rng.choices("0123456789", k=50_000))
    yield "".join(rng.choices("これは文です語鬱龘。、", k=50_000))


@pytest.mark.parametrize(
    "text", list(unspaced_texts()), ids=["base64", "digits", "japanese"]
)
def test_sentencepiece_splits_long_words_at_token_boundaries(text):
    counter = load_token_counter(SENTENCEPIECE_FILE)
    assert max(map(len, split_at_boundaries(text, counter.boundary, 100))) < 250
    counts = count_tokens(counter, pa.array([text]), part_chars=100, batch_bytes=4000)
    assert counts.tolist() == reference_token_counts(SENTENCEPIECE_FILE, [text])


@pytest.mark.parametrize("name", COUNTERS)
def test_splitting_preserves_counts_across_unicode_ranges(name):
    characters = map(
        chr, [*range(0x3400), *range(0xF900, 0x10400), *range(0x1D400, 0x1D800)]
    )
    texts = [f"a{c}{c}1{c} {c}\n{c}e" for c in characters]
    counts = count_tokens(
        load_token_counter(name), pa.array(texts), part_chars=1, batch_bytes=1 << 16
    )
    assert counts.tolist() == reference_token_counts(name, texts)


def test_word_list_is_split_at_line_breaks():
    boundary = load_token_counter("byte_bpe_50k.json").boundary
    assert max(map(len, split_at_boundaries("word\n" * 1000, boundary, 100))) <= 105


def test_batch_byte_sizes_are_balanced_for_skewed_text_lengths(monkeypatch):
    counter = load_token_counter(SENTENCEPIECE_FILE)
    batch_sizes = []

    def record_batch_size(parts):
        batch_sizes.append(len("".join(parts).encode()))
        return [0] * len(parts)

    monkeypatch.setattr(counter, "lengths", record_batch_size)
    count_tokens(
        counter, pa.array(["a b"] * 5000 + [generate_prose(1, 20_000)]), 100, 4000
    )
    assert len(batch_sizes) > 30 and all(
        4000 <= size < 4200 for size in batch_sizes[:-1]
    )


def test_query_counts_whole_texts_without_a_shuffle(spark, tmp_path):
    rows = edge_case_rows() + sample_rows("documents", "doc_id", "text")
    expected_counts = reference_token_counts(
        SENTENCEPIECE_FILE, [text for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), n, n > 4096)
        for (doc_id, text), n in zip(rows, expected_counts)
    ]
    result_df = token_counts(
        spark, write_folder(tmp_path, documents=documents(spark, rows))
    )
    assert result_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        expected, key=repr
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_preserves_other_columns_and_handles_empty_input(spark):
    name = "byte_bpe_50k.json"
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    result_df = with_token_counts(
        docs_df.selectExpr("*", "'old' AS n_tokens"), tokenizer_file(name)
    )
    assert result_df.columns == [*docs_df.columns, "n_tokens"]
    texts, counts = zip(*collect_sorted_rows(result_df, "text", "n_tokens"))
    assert list(counts) == reference_token_counts(name, texts)
    assert with_token_counts(documents(spark, []), tokenizer_file(name)).collect() == []


def test_tiktoken_splits_base64_between_letters_and_digits():
    text = next(unspaced_texts())
    counter = load_token_counter(TIKTOKEN_FILE)
    assert max(map(len, split_at_boundaries(text, counter.boundary, 100))) < 250
    counts = count_tokens(counter, pa.array([text]), part_chars=1, batch_bytes=4000)
    assert counts.tolist() == reference_token_counts(TIKTOKEN_FILE, [text])


def test_tiktoken_counts_match_hugging_face_for_same_vocabulary(spark):
    result_df = with_token_counts(
        documents(spark, edge_case_rows(), clashing=True), tokenizer_file(TIKTOKEN_FILE)
    )
    texts, counts = zip(*collect_sorted_rows(result_df, "text", "n_tokens"))
    assert list(counts) == reference_token_counts("byte_bpe_50k.json", texts)


def test_texts_are_not_split_when_word_pattern_can_span_spaces(spark):
    text = generate_prose(3, 500)
    pattern = r"(?s).{1,7}"
    docs_df = spark.createDataFrame([(text,)], "text string")
    result_df = with_token_counts(
        docs_df, tokenizer_file(TIKTOKEN_FILE), part_chars=1, word_pattern=pattern
    )
    assert [result_df.first().n_tokens] == reference_token_counts(
        TIKTOKEN_FILE, [text], pattern
    )


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ConfigurationError, match="a .model or a .json"):
        with_token_counts(documents(spark, []), "ranks.txt")
