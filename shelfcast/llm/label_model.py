"""Estimate the accuracy of overlapping labelling functions without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.text_signals import ABSTAIN, BAD, GOOD

# Priors and their weight, as a pseudocount of documents. The accuracies are asymmetric because a heuristic rarely
# rejects good text but detects only some kinds of bad text.
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_PSEUDOCOUNT = 2


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The fraction of good texts and each labelling function's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        return logistic(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit the model by expectation-maximization on the distinct rows of ``votes``, weighted by their text ``counts``."""
    has_vote = votes != ABSTAIN
    posterior = (votes != BAD).all(axis=1).astype(float)
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            _smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            _smoothed_rate(
                good_counts @ (votes == GOOD),
                good_counts @ has_vote,
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            _smoothed_rate(
                bad_counts @ (votes == BAD),
                bad_counts @ has_vote,
                _PRIOR_ACCURACY_ON_BAD,
            ),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-8):
            break
    return model
