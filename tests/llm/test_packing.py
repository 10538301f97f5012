import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbflow.llm import queries, settings
from kerbflow.llm.packing import assemble_sequences, pack, pack_sizes
from kerbflow.llm.tokens import CachingEncoder, tokenize_documents, tokenizer_file
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    documents,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
    write_folder,
)
from tests.support import collect_sorted_rows


def reference_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(settings.TOKENIZER)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(ids), 0, -max_length)})
        for piece_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def validate_and_get_fill_levels(packed_df):
    """Assert that each sequence's pieces are contiguous and return the sorted sequence lengths."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += max(length or 0, 0)
    return sorted(fill_levels.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    whitespace = [" ", " ", "  ", *"\n\t  　\u0085"]
    fragments = [*whitespace, *"é漢9'.<", "'s", "ab", "<|endoftext|>"]
    rng = random.Random(0)
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packs_each_token_once_with_sequence_count_close_to_global_packing(
    spark, tmp_path
):
    rows = sample_rows("documents", "doc_id", "text") + edge_case_rows()
    input_dir = write_folder(tmp_path, documents=documents(spark, rows, clashing=True))
    packed_df = queries.packed_pieces(spark, input_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 1024)
    ]
    assert Counter(row[:5] for row in collect_sorted_rows(packed_df)) == Counter(
        expected
    )
    fill_levels = validate_and_get_fill_levels(packed_df)
    baseline_bins = pack_sizes(np.array([p[3] for p in expected]), 1024)[2]
    assert max(fill_levels) <= 1024 and len(fill_levels) <= 1.02 * len(baseline_bins)


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    pieces_df = spark.range(0, 16, 1, 16).selectExpr("id", "12 AS length")
    fill_levels = validate_and_get_fill_levels(pack(pieces_df, 100, fan_in=4))
    assert sum(fill_levels) == 192 and max(fill_levels) <= 100 and len(fill_levels) <= 3


def test_pack_handles_edge_case_lengths_and_conflicting_columns(spark):
    lengths_df = values_frame(
        spark, zip([None, -3, 0, 500, 60, 60, 40]), "length int"
    ).coalesce(1)
    packed_df = pack(with_conflicting_columns(lengths_df), 100)
    assert validate_and_get_fill_levels(packed_df) == [60, 100, 500]
    assert collect_sorted_rows(packed_df, "row", "size") == [("row", "size")] * 7


def test_assembled_sequences_preserve_piece_order(spark):
    tokenizer_path = tokenizer_file(settings.TOKENIZER)
    actual = Counter()
    pieces_df = tokenize_documents(
        documents(spark, edge_case_rows()), tokenizer_path, 300, 2
    )
    for row in assemble_sequences(pack(pieces_df, 300)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual.update(zip(row.doc_ids, (part.tobytes() for part in parts)))
        assert row.n_tokens == len(row.ids) // 4 <= 300
    assert actual == Counter(
        (piece[0], piece[4]) for piece in reference_pieces(edge_case_rows(), 300)
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    input_dir = write_folder(tmp_path, documents=documents(spark, []))
    assert queries.packed_pieces(spark, input_dir).isEmpty()
