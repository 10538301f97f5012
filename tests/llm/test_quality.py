import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import queries, svm
from kerbflow.llm.quality import QualityClassifier, extract_ngram_features
from kerbflow.sources.values import values_frame
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    write_folder,
)
from tests.support import collect_sorted_rows, sample_folder


def labels(spark, rows):
    return values_frame(spark, rows, "doc_id bigint, quality int")


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_prose(seed).upper().replace(" ", "!! ")


TRAINING = [
    (doc_id, generate_junk_text(doc_id) if doc_id % 3 == 0 else generate_prose(doc_id))
    for doc_id in range(100, 160)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in TRAINING]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_is_high_for_both_classes(spark):
    true_labels = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scored_rows = queries.quality_scores(spark, sample_folder("sf0.01")).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = (
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        )
        is_correct = [row.predicted == label for row in held_out_rows]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in TRAINING_LABELS
    ]
    docs_df = documents(spark, TRAINING)
    baseline_model, flipped_model = (
        queries.quality_classifier(
            spark,
            docs_df,
            write_folder(tmp_path / name, labels=labels(spark, label_rows)),
        )
        for name, label_rows in {
            "true": TRAINING_LABELS,
            "flipped": flipped_labels,
        }.items()
    )
    assert baseline_model.bias == flipped_model.bias and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


def test_scores_every_row_on_full_text_with_edge_case_rows_and_labels(spark):
    text_with_junk_suffix = (
        generate_prose(1, 40)
        + " "
        + generate_junk_text(2) * 3
        + generate_junk_text(3)
        + generate_junk_text(4)
    )
    docs_df = documents(
        spark,
        [*TRAINING, *edge_case_rows(), (50, text_with_junk_suffix)],
        clashing=True,
    )
    edge_case_labels = [
        (None, 0),
        (0, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (7, 1),
        (7, 1),
        (999, 0),
    ]
    scored_df = QualityClassifier.fit(
        docs_df, labels(spark, TRAINING_LABELS + edge_case_labels)
    ).score(docs_df)
    scored_rows = collect_sorted_rows(scored_df, "doc_id", "score")
    score_by_id = dict(scored_rows)
    assert scored_df.columns == docs_df.columns and len(scored_rows) == docs_df.count()
    assert score_by_id[0] == score_by_id[1] and score_by_id[-5] == score_by_id[6]
    assert score_by_id[5] > 0.7 and score_by_id[50] < 0.5


def test_training_sample_is_capped_and_single_class_yields_smoothed_prior(spark):
    docs_df = documents(spark, TRAINING)
    positive_labels_df = labels(spark, [(doc_id, 1) for doc_id, _ in TRAINING])
    assert svm.sigmoid(
        QualityClassifier.fit(docs_df, positive_labels_df, max_examples=8).bias
    ) == pytest.approx(0.9)
    assert (
        QualityClassifier.fit(docs_df, positive_labels_df, max_example_bytes=10).bias
        == 0
    )


def test_empty_input_returns_no_scores(spark, tmp_path):
    folder = write_folder(
        tmp_path, documents=documents(spark, []), labels=labels(spark, [])
    )
    assert queries.quality_scores(spark, folder).isEmpty()


def test_features_are_binary_and_independent_of_batching():
    texts = ["a b a b a b", "b", "", "a b a b a b a b a b"]
    batched = [
        indices.tolist() for indices, _ in extract_ngram_features(pa.array(texts))
    ]
    unbatched = [
        next(extract_ngram_features(pa.array([text])))[0].tolist() for text in texts
    ]
    assert batched == unbatched and batched[0] == batched[3]


def test_log_count_ratios_match_hand_computed_values():
    examples = [(np.array(indices), None) for indices in ([0, 1], [0], [1])]
    ratios = svm.log_count_ratios(examples, np.array([True, True, False]), 3)
    assert ratios == pytest.approx(
        [np.log(3 / 5 / (1 / 3)), np.log(2 / 5 / (2 / 3)), 0]
    )


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((60, 3))
    targets = points @ [1, -2, 0] + rng.standard_normal(60) > 0.5
    examples = [(np.arange(3), point) for point in points]
    solution = np.append(
        *svm.dual_coordinate_descent(examples, targets, 3, 0.1, tolerance=1e-9)
    )

    def objective(params):
        margins = np.where(targets, 1, -1) * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    perturbed = solution + rng.normal(0, 0.05, (500, 4))
    assert objective(solution) <= min(map(objective, perturbed)) + 1e-3


def plain_features(text):
    """Return unhashed word and word-shape n-gram features, L2-normalised per kind and size."""
    words = [*(text or "").encode().split(), b""]
    shapes = []
    for previous, word in zip([None, *words], words):
        shape = re.sub(rb"[a-z\x80-\xff]", b"a", re.sub(rb"[A-Z]", b"A", word))
        collapsed_shape = re.sub(rb"(.)\1+", rb"\1", re.sub(rb"[0-9]", b"0", shape))
        shapes.append((collapsed_shape, word == previous))
    features = {}
    for kind, tokens, max_size in (("word", words, 2), ("shape", shapes, 3)):
        for size in range(1, max_size + 1):
            ngrams = {
                (kind, *tokens[pos : pos + size])
                for pos in range(len(tokens) - size + 1)
            }
            features |= {ngram: len(ngrams) ** -0.5 for ngram in ngrams}
    return features


def reference_margins(train_texts, targets, texts):
    """Compute SVM margins on dense, unhashed features, solving the dual by projected gradient."""
    vocabulary = list({ngram for text in train_texts for ngram in plain_features(text)})
    x_train, x_test = (
        np.array(
            [
                [features.get(ngram, 0) for ngram in vocabulary]
                for features in map(plain_features, split)
            ]
        )
        for split in (train_texts, texts)
    )
    pos_counts, neg_counts = (
        1 + np.count_nonzero(x_train[mask], axis=0) for mask in (targets, ~targets)
    )
    ratios = np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts)
    signs = np.where(targets, 1, -1)
    gram_matrix = np.outer(signs, signs) * (x_train * ratios**2 @ x_train.T + 1)
    duals = np.zeros(len(signs))
    step_size = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - gram_matrix @ duals), 0, 1)
    return (x_test * ratios**2 @ x_train.T + 1) @ (duals * signs)


def test_log_odds_are_linear_in_reference_margins(spark):
    mixed_texts = [
        f"{generate_prose(n, n)} {generate_junk_text(n)[: 600 - 8 * n]}"
        for n in range(0, 75, 3)
    ]
    texts = [
        None,
        "",
        "so so so 12.5 Ünë",
        *mixed_texts,
        *(text for _, text in TRAINING[:6]),
    ]
    classifier = QualityClassifier.fit(
        documents(spark, TRAINING), labels(spark, TRAINING_LABELS)
    )
    scored_rows = collect_sorted_rows(
        classifier.score(documents(spark, list(enumerate(texts)))), "doc_id", "score"
    )
    log_odds = np.array([np.log(score / (1 - score)) for _, score in scored_rows])
    targets = np.array([bool(label) for _, label in TRAINING_LABELS])
    margins = reference_margins([text for _, text in TRAINING], targets, texts)
    slope, intercept = np.polyfit(log_odds, margins, 1)
    # The solver's convergence tolerance is 0.05 on each margin.
    assert slope > 0 and np.abs(slope * log_odds + intercept - margins).max() < 0.05
