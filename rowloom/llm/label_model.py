"""Fit a weak supervision label model from conflicting labeling functions, without ground truth.

The input is a table of distinct vote and feature patterns with a span count for each. It covers
every span, but its size depends on the number of labeling functions rather than the corpus size.
"""

from typing import NamedTuple

import numpy as np

from rowloom.llm.logistic import dense_to_sparse, fit_logistic, sigmoid

# Priors, weighted by a pseudocount of spans, for each labeling function's firing rate on non-PII
# and PII spans and for the fraction of spans that are PII. Under these priors, one vote is not
# enough to classify a span as PII, but two are.
_PRIOR_PSEUDOCOUNT = 20
_POSITIVE_PRIOR_RATES = (0.1, 0.6)
_NEGATIVE_PRIOR_RATES = (0.2, 0.01)
_PII_CLASS_PRIOR = 0.3
_ITERATIONS = 500
_L2_PENALTY = 1.0


class SpanModel(NamedTuple):
    """Each labeling function's firing ``rates`` on non-PII and PII spans, plus the classifier.

    ``weights`` holds the bias, then one weight per labeling function, then one per feature.
    """

    rates: np.ndarray
    personal_share: float
    weights: np.ndarray


def _log_odds(rates: np.ndarray, class_prior: float) -> np.ndarray:
    """Return the naive Bayes bias and vote weights, assuming independent labeling errors."""
    abstain_log_ratio = np.log1p(-rates[:, 1]) - np.log1p(-rates[:, 0])
    vote_log_ratio = np.log(rates[:, 1] / rates[:, 0])
    return np.concatenate(
        [
            [np.log(class_prior / (1 - class_prior)) + abstain_log_ratio.sum()],
            vote_log_ratio - abstain_log_ratio,
        ]
    )


def fit_span_model(
    patterns: np.ndarray, counts: np.ndarray, is_negative: np.ndarray
) -> SpanModel:
    """Estimate firing rates by expectation-maximization, then fit a classifier to the posteriors.

    ``patterns`` has one binary column per labeling function, then one per feature. ``is_negative``
    marks the labeling functions that vote for non-PII.
    """
    design_matrix = np.column_stack([np.ones(len(patterns)), patterns])
    votes = design_matrix[:, : 1 + len(is_negative)]
    prior_rates = np.where(
        is_negative[:, None], _NEGATIVE_PRIOR_RATES, _POSITIVE_PRIOR_RATES
    )
    rates, class_prior = prior_rates, _PII_CLASS_PRIOR
    for _ in range(_ITERATIONS):
        pii_probs = sigmoid(votes @ _log_odds(rates, class_prior))
        expected_counts = counts[:, None] * np.column_stack([1 - pii_probs, pii_probs])
        totals, vote_counts = np.split(votes.T @ expected_counts, [1])
        prev_rates = rates
        rates = (vote_counts + _PRIOR_PSEUDOCOUNT * prior_rates) / (
            totals + _PRIOR_PSEUDOCOUNT
        )
        class_prior = (totals[0, 1] + _PRIOR_PSEUDOCOUNT * _PII_CLASS_PRIOR) / (
            totals.sum() + _PRIOR_PSEUDOCOUNT
        )
        if np.allclose(rates, prev_rates, rtol=1e-6, atol=0):
            break
    vote_weights = _log_odds(rates, class_prior)
    prior_weights = np.pad(
        vote_weights, (0, design_matrix.shape[1] - len(vote_weights))
    )
    weights = fit_logistic(
        dense_to_sparse(design_matrix),
        sigmoid(votes @ vote_weights),
        counts,
        prior_weights,
        _L2_PENALTY,
    )
    return SpanModel(rates, float(class_prior), weights)
