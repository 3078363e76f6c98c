"""Weak supervision label model that estimates rule accuracies from their agreement alone.

Rule votes are assumed conditionally independent given the true label (good or bad). Each rule has
a separate accuracy per class, because a rule that detects one kind of low-quality text is almost
always right when it votes bad but uninformative when it votes good. Abstentions carry no evidence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
Votes = tuple[int, ...]

MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-7
# Pseudocount of the prior, in documents. Stabilises estimates on small or imbalanced corpora.
PRIOR_WEIGHT = 10


class Accuracy(NamedTuple):
    """Per-class accuracy of a rule, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio in favour of the document being good."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


PRIOR_ACCURACY = Accuracy(on_good=0.98, on_bad=0.4)
PRIOR_GOOD_SHARE = 0.7


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[Accuracy, ...]

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document is good, given its votes."""
        evidence = sum(map(Accuracy.evidence, self.accuracies, votes))
        return 1 / (1 + math.exp(-self._log_odds - evidence))

    def probability_column(self, votes: Sequence[Column]) -> Column:
        log_odds = F.lit(self._log_odds)
        for accuracy, vote in zip(self.accuracies, votes, strict=True):
            good_evidence = F.when(vote == GOOD, accuracy.evidence(GOOD))
            log_odds += good_evidence.when(
                vote == BAD, accuracy.evidence(BAD)
            ).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    @property
    def _log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit(pattern_counts: Mapping[Votes, int], num_rules: int) -> LabelModel:
    """Fit the model by expectation-maximisation (EM) on document counts per vote pattern."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    model = LabelModel(PRIOR_GOOD_SHARE, (PRIOR_ACCURACY,) * num_rules)
    posteriors = {votes: model.probability(votes) for votes in pattern_counts}
    for _ in range(MAX_ITERATIONS):
        model = _maximization_step(pattern_counts, posteriors, num_rules)
        previous, posteriors = posteriors, {
            votes: model.probability(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < CONVERGENCE_TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def _maximization_step(
    pattern_counts: Mapping[Votes, int],
    posteriors: Mapping[Votes, float],
    num_rules: int,
) -> LabelModel:
    good_counts = {
        votes: count * posteriors[votes] for votes, count in pattern_counts.items()
    }
    bad_counts = {
        votes: count - good_counts[votes] for votes, count in pattern_counts.items()
    }

    def estimate_accuracy(rule_index: int) -> Accuracy:
        def estimate_class_accuracy(
            class_counts: Mapping[Votes, float], label: int, prior: float
        ) -> float:
            correct = sum(
                count
                for votes, count in class_counts.items()
                if votes[rule_index] == label
            )
            incorrect = sum(
                count
                for votes, count in class_counts.items()
                if votes[rule_index] == -label
            )
            return _smoothed_ratio(correct, correct + incorrect, prior)

        on_good = estimate_class_accuracy(good_counts, GOOD, PRIOR_ACCURACY.on_good)
        # Clamp worse-than-chance rules so that their votes are ignored rather than inverted.
        return Accuracy(
            on_good,
            max(
                estimate_class_accuracy(bad_counts, BAD, PRIOR_ACCURACY.on_bad),
                1 - on_good,
            ),
        )

    good_share = _smoothed_ratio(
        sum(good_counts.values()), sum(pattern_counts.values()), PRIOR_GOOD_SHARE
    )
    return LabelModel(good_share, tuple(map(estimate_accuracy, range(num_rules))))


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + PRIOR_WEIGHT * prior) / (total + PRIOR_WEIGHT)
