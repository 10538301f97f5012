from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbflow.errors import ConfigurationError
from kerbflow.llm import settings
from kerbflow.llm.pipeline import run_stages
from kerbflow.llm.queries import read_corpus_table
from kerbflow.llm.tokens import tokenizer_file
from kerbflow.sources.values import values_frame
from tests.llm.support import documents, edge_case_rows, generate_prose, write_folder
from tests.support import collect_sorted_rows


def run(spark, tmp_path, rows, label_rows):
    docs_df = documents(spark, rows, clashing=True)
    labels_df = values_frame(spark, label_rows, "doc_id bigint, quality int")
    folder = write_folder(tmp_path / "in", documents=docs_df, labels=labels_df)
    sequences = corpus_pipeline.run(spark, folder, str(tmp_path / "out")).collect()
    stage_outputs = [
        pq.read_table(path) for path in sorted((tmp_path / "out").glob("[1-5]-*"))[:-1]
    ]
    assert [output.column_names for output in stage_outputs] == [docs_df.columns] * 4
    return [output.to_pylist() for output in stage_outputs], sequences


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id, 120) for doc_id in range(100, 160)} | {
        160: generate_prose(160, 3000)
    }
    # Synthetic low-quality documents.
    junk = {
        doc_id: generate_prose(doc_id).replace(" ", "$$$ ")
        for doc_id in range(200, 220)
    }
    duplicates = {
        300: clean[100],
        301: clean[160] + " Pa.",
        302: generate_prose(302, 300) + "\n" + clean[101],
    }
    label_rows = [
        (doc_id, int(doc_id in clean)) for doc_id in (*clean, *list(junk)[:15])
    ]
    rows = [*clean.items(), *junk.items(), *duplicates.items(), *edge_case_rows()]
    stage_outputs, sequences = run(spark, tmp_path, rows, label_rows)
    filtered, deduplicated, trimmed, _ = (
        {r["doc_id"]: r["text"] for r in output} for output in stage_outputs
    )

    assert {*clean, *duplicates} <= set(filtered) and not set(junk) & set(filtered)
    assert set(duplicates) & set(deduplicated) == {302}
    assert {doc_id: trimmed[doc_id] for doc_id in clean} == clean and trimmed[
        302
    ] == generate_prose(302, 300) + "\n"
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_outputs[2]
        if row["text"] is not None
    )
    assert all(row in stage_outputs[2] for row in stage_outputs[3])
    assert max(Counter(row["doc_id"] for row in stage_outputs[3]).values()) > 2

    tokenizer = Tokenizer.from_file(str(tokenizer_file(settings.TOKENIZER)))
    texts = [row["text"] or "" for row in stage_outputs[3]]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert Counter(packed_ids.tolist()) == Counter(
        i for encoding in encodings for i in (*encoding.ids, 2)
    )
    assert max(row.n_tokens for row in sequences) <= settings.SEQUENCE_TOKENS


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_supports_column_pruning_on_skewed_input(
    spark, as_if_large, tmp_path, name, stage
):
    docs_df = documents(
        spark,
        [(1, generate_prose(1))] * 30
        + [(doc_id, generate_prose(doc_id)) for doc_id in range(2, 20)],
    )
    labels_df = values_frame(spark, [(1, 1)], "doc_id bigint, quality int")
    folder = write_folder(tmp_path, documents=docs_df, labels=labels_df)
    result_df = stage(spark, read_corpus_table(spark, folder, "documents"), folder)
    actual = set(collect_sorted_rows(result_df, "source", "n_chars", "doc_id"))
    assert actual and actual <= set(
        collect_sorted_rows(docs_df, "source", "n_chars", "doc_id")
    ), name


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    docs_df = documents(spark, edge_case_rows(), clashing=True).drop("n_chars")
    labels_df = values_frame(spark, [(3, 1)], "doc_id bigint, quality int")
    folder = write_folder(tmp_path, documents=docs_df, labels=labels_df)
    result_df = stage(spark, read_corpus_table(spark, folder, "documents"), folder)
    if name == "best_fit_packing":
        packed_counts = Counter(
            doc_id for row in result_df.collect() for doc_id in row.doc_ids
        )
        assert (
            set(packed_counts) == {doc_id for doc_id, _ in edge_case_rows()}
            and packed_counts[None] == 3
        )
        return
    assert result_df.columns == docs_df.columns
    row_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    )
    expected = {
        "quality_classifier": {0: 1, 1: 1, 5: 1, 6: 1, 7: 2, None: 3},
        "simhash_near_dedup": {0: 1, 1: 0, 2: 0, 5: 1, 6: 0, 7: 1},
        "suffix_array_dedup": {0: 1, 1: 1, 5: 1, 6: 0, 9: 1},
    }.get(name, {})
    assert (
        row_counts and {doc_id: row_counts[doc_id] for doc_id in expected} == expected
    )


def test_failed_pipeline_resumes_after_last_completed_stage(spark, tmp_path):
    calls, output_path = [], str(tmp_path / "out")

    def run_pipeline(last_expr):
        def make_stage(expr):
            return lambda spark, docs_df, folder: calls.append(
                expr
            ) or docs_df.selectExpr(expr)

        stages = [
            ("first", make_stage("doc_id + 1 AS doc_id")),
            ("last", make_stage(last_expr)),
        ]
        return collect_sorted_rows(
            run_stages(spark, folder, stages, output_path, tables=())
        )

    folder = write_folder(tmp_path / "in", documents=documents(spark, [(1, "one")]))
    with pytest.raises(Exception, match="stopped by the test"):
        run_pipeline("bigint(raise_error('stopped by the test')) AS doc_id")
    assert (
        run_pipeline("10 * doc_id AS doc_id") == run_pipeline("doc_id") == [(20,)]
        and len(calls) == 3
    )
    write_folder(tmp_path / "in", documents=documents(spark, [(2, "another")]))
    with pytest.raises(ConfigurationError, match="table documents has changed"):
        run_pipeline("doc_id")


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == ([[]] * 4, [])
