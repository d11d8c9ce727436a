"""Weak supervision from labeler votes. Rows are distinct patterns, weighted by their counts."""

import numpy as np

# Prior on labeler accuracy, as pseudo-counts: nine correct votes out of ten.
PRIOR_RIGHT, PRIOR_VOTES = 9.0, 10.0
TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


def aggregate_votes(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being positive.

    Uses expectation-maximisation, assuming labelers make independent errors (Dawid and Skene,
    1979) and are no worse than random. Votes are 1, -1, or 0 to abstain. A pattern where all
    labelers abstain has no positive evidence and is treated as negative.
    """
    has_votes = votes.any(axis=1)
    counts = counts * has_votes
    accuracy = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    positive_rate = 0.5
    delta = np.inf
    while delta > TOLERANCE:
        probs = (
            sigmoid(_log_odds(positive_rate) + votes @ _log_odds(accuracy)) * has_votes
        )
        correct_votes = (counts * probs) @ (votes > 0) + (counts * (1 - probs)) @ (
            votes < 0
        )
        previous_params = np.append(accuracy, positive_rate)
        accuracy = np.maximum(
            (correct_votes + PRIOR_RIGHT) / (counts @ (votes != 0) + PRIOR_VOTES), 0.5
        )
        positive_rate = (counts @ probs + PRIOR_VOTES / 2) / (
            counts.sum() + PRIOR_VOTES
        )
        delta = np.abs(np.append(accuracy, positive_rate) - previous_params).max()
    return accuracy, probs


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, l2: float = 0.1
) -> np.ndarray:
    """Fit ridge logistic regression weights to soft labels using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - soft_labels * logits)
            + l2 * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + l2 * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2 * np.eye(len(weights)), gradient)
        while np.abs(step).max() > TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= TOLERANCE:
            return weights
        weights -= step
