"""A linear support vector machine over features scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). The solver follows
Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (ICML 2008).
"""

from collections.abc import Sequence

import numpy as np

# A sparse feature vector: distinct feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 50, 0.05


def fit_log_odds(
    examples: Sequence[Example], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that predict the log odds of the positive class.

    Calibration uses out-of-fold margins when each class has enough examples. If either class is
    missing, the weights are zero and the bias is the log odds of the smoothed class counts.
    """
    positives = np.count_nonzero(labels)
    negatives = len(labels) - positives
    if not (positives and negatives):
        return np.zeros(num_features), float(np.log((positives + 1) / (negatives + 1)))
    weights, bias = _fit_margin(examples, labels, num_features, cost)
    margins = _compute_margins(examples, weights, bias)
    if min(positives, negatives) >= _CALIBRATION_FOLDS:
        folds = (
            np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _CALIBRATION_FOLDS
        )
        for held_out in (folds == fold for fold in range(_CALIBRATION_FOLDS)):
            model = _fit_margin(
                _select_examples(examples, ~held_out),
                labels[~held_out],
                num_features,
                cost,
            )
            margins[held_out] = _compute_margins(
                _select_examples(examples, held_out), *model
            )
    slope, intercept = fit_sigmoid(margins, labels)
    return slope * weights, float(slope * bias + intercept)


def _fit_margin(
    examples: Sequence[Example], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    ratios = log_count_ratios(examples, labels, num_features)
    scaled = [(indices, values * ratios[indices]) for indices, values in examples]
    weights, bias = dual_coordinate_descent(scaled, labels, num_features, cost)
    return weights * ratios, bias


def log_count_ratios(
    examples: Sequence[Example], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positives to negatives."""
    counts = np.zeros((2, num_features), np.int32)
    for (indices, _), label in zip(examples, labels):
        counts[int(label)][indices] += 1
    observed = counts.any(axis=0)
    smoothed = counts[:, observed] + 1.0
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(num_features, np.float32)
    ratios[observed] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    examples: Sequence[Example],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Minimise half the squared L2 norm of the weights and bias, plus ``cost`` times hinge loss."""
    weights, bias = np.zeros(num_features), 0.0
    signs = np.where(labels, 1.0, -1.0).tolist()
    duals = [0.0] * len(examples)
    hessian_diagonal = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = signs[i] * (weights.take(indices) @ values + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diagonal[i], 0.0), cost)
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * signs[i], dual
                weights[indices] += step * values
                bias += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to log odds."""
    positives = np.count_nonzero(labels)
    targets = np.where(
        labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs, coefficients = np.column_stack([margins, np.ones(len(margins))]), np.zeros(
        2
    )

    def loss(candidate: np.ndarray) -> float:
        return np.logaddexp(0, inputs @ candidate).sum() - targets @ inputs @ candidate

    for _ in range(_MAX_EPOCHS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        coefficients = min(
            (coefficients - step * step_size for step_size in (1, 1 / 4, 1 / 16, 0)),
            key=loss,
        )
    return coefficients[0], coefficients[1]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_margins(
    examples: Sequence[Example], weights: np.ndarray, bias: float
) -> np.ndarray:
    return np.array(
        [weights.take(indices) @ values + bias for indices, values in examples]
    )


def _select_examples(examples: Sequence[Example], mask: np.ndarray) -> list[Example]:
    return [examples[i] for i in np.flatnonzero(mask)]
