import math
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.language_model import model, network
from kerbflow.llm.language_model.model import LanguageModel, TrainingSchedule
from kerbflow.llm.language_model.network import END_SYMBOL, Network
from tests.llm.support import documents, edge_case_rows, generate_prose, sample_rows
from tests.support import configured, collect_sorted_rows, sample_folder

MULTI_MODEL_SCHEDULE = TrainingSchedule(
    opening_tokens=600, tokens_per_model=500, most_models=4, averagings=2
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_counts(train_texts, rows):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), round(
            base_score, 5
        )


def assert_counts(scored_rows, train_texts, rows):
    actual = Counter(
        (r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in scored_rows
    )
    assert actual == Counter(reference_counts(train_texts, rows))


@pytest.fixture
def small_network():
    untrained_net = Network.untrained(np.arange(20, 0, -1.0), hidden=4, seed=0)
    return untrained_net.with_flat(
        np.random.default_rng(0).normal(0, 0.6, len(untrained_net.flat()))
    )


def reference_log_likelihood(net, symbols):
    def log_softmax(weights, state):
        logits = weights @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    weights, state, total = net.weights, np.zeros(net.hidden), 0.0
    for prev_symbol, symbol in zip([END_SYMBOL, *symbols], symbols):
        embedding = weights["embedding"][prev_symbol]
        input_proj = np.split(weights["input"] @ embedding + weights["bias"][:, 0], 3)
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset_gate, update_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(net.class_edges, symbol, "right") - 1
        start, stop = net.class_edges[class_id : class_id + 2]
        total += log_softmax(weights["classes"], state)[class_id]
        total += log_softmax(weights["symbols"][start:stop], state)[symbol - start]
    return total


def test_hidden_state_carries_across_windows_and_resets_between_documents(
    small_network, monkeypatch
):
    monkeypatch.setattr(network, "_LONGEST_SCORING_WINDOW", 7)
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 20, length), END_SYMBOL] for length in (5, 0, 60, 6, 13, 0)
    ]
    actual = small_network.log_likelihoods(
        np.concatenate(docs), np.array([*map(len, docs)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(small_network, doc) for doc in docs]
    )


def test_gradients_match_finite_differences(small_network):
    rng = np.random.default_rng(2)
    window = *rng.integers(0, 20, (2, 6, 3)), rng.normal(0, 0.5, (4, 3))
    window[0][3, 1] = END_SYMBOL
    gradient = np.concatenate(
        [g.ravel() for g in small_network.gradients(*window)[1].values()]
    )
    for direction in rng.standard_normal((10, len(gradient))) * 1e-6:
        perturbed_nets = map(
            small_network.with_flat, small_network.flat() + [direction, -direction]
        )
        loss_plus, loss_minus = (net.gradients(*window)[0] for net in perturbed_nets)
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = sample_rows("documents", "doc_id", "text")
    train_docs = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    scored_rows = queries.language_model_scores(
        spark, sample_folder("sf0.001")
    ).collect()
    assert_counts(scored_rows, train_docs.values(), rows)
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(t)) for t in train_docs.values())
    }
    assert all(row.held_out == (row.doc_id not in train_docs) for row in scored_rows)
    assert (
        np.mean(
            [(r.score - r.base_score) / r.n_tokens for r in scored_rows if r.held_out]
        )
        > 0.1
    )


def test_model_averaging_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(model, "_AVERAGED_AT_ONCE", 2)
    forward_text = "a b c d e " * 20
    reversed_text = "e d c b a " * 20
    train_df = documents(spark, [(doc_id, forward_text) for doc_id in range(60)])
    lm = LanguageModel.fit(train_df, schedule=MULTI_MODEL_SCHEDULE)
    forward_row, reversed_row = sorted(
        lm.score(documents(spark, [(1, forward_text), (2, reversed_text)])).collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        reversed_row.score
        < reversed_row.base_score
        < forward_row.base_score / 4
        < forward_row.score
    )


def test_scores_are_independent_of_shuffle_partition_count(spark):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(50)]
    )
    scores = []
    assert [num_models for *_, num_models in MULTI_MODEL_SCHEDULE.steps(50 * 81)] == [
        1,
        4,
        4,
    ]
    for num_partitions in "14":
        with configured(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            lm = LanguageModel.fit(docs_df, schedule=MULTI_MODEL_SCHEDULE)
            scores.append(collect_sorted_rows(lm.score(docs_df), "doc_id", "score"))
    assert scores[0] == scores[1]


def test_uncapped_vocabulary_assigns_unique_symbol_per_word(spark):
    rows = [(1, " ".join(f"w{n}" for n in range(66_000))), (2, "x" * 100)]
    lm = LanguageModel.fit(documents(spark, rows), word_symbols=None, hidden=2)
    assert len(set(lm.vocabulary.common.symbols)) == lm.vocabulary.distinct == 66_002
    scored_rows = lm.score(documents(spark, rows[1:])).collect()
    assert_counts(scored_rows, [text for _, text in rows], rows[1:])
    assert -math.inf < scored_rows[0].score < 0


def test_counts_are_exact_for_edge_cases_and_rare_words(spark, as_if_large):
    train_rows = [row for row in edge_case_rows() if row[0] != 5]
    rows = [*edge_case_rows(), (20, "never seen " + generate_prose(7))]
    train_df = documents(spark, train_rows, clashing=True)
    lm = LanguageModel.fit(train_df, word_symbols=5, listed_words=30)
    scored_rows = lm.score(documents(spark, rows, clashing=True)).collect()
    assert len(lm.vocabulary.common.words) <= 31 < lm.vocabulary.distinct
    assert_counts(scored_rows, [text for _, text in train_rows], rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_model_fitted_on_empty_corpus_can_score(spark):
    lm = LanguageModel.fit(documents(spark, []))
    assert lm.score(documents(spark, [])).isEmpty()
    ((*counts, score),) = collect_sorted_rows(lm.score(documents(spark, [(1, "word")])))
    assert counts == [1, 2, 0, 0.0] and score == pytest.approx(
        -2 * math.log10(1025), rel=1e-5
    )
