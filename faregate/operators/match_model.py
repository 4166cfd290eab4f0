"""Estimate record linkage match weights from candidate pairs.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969), fitted by
expectation-maximisation. The fit only needs the count of each agreement pattern (combination of
agreement levels), so Spark aggregates those few patterns and the model is fitted on the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, lit

from faregate.functions.measures import null_to_zero

_ITERATIONS = 100

# Pseudo-count, in pairs, of the prior that better agreement levels favour a match.
_PRIOR_PAIRS = 2.0


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds of a match and the match weight for each level of each comparison."""

    prior_log_odds: float
    weights: Mapping[str, list[float]]

    def probability(self) -> Column:
        """Return the probability that a pair is a match. Null comparisons have zero weight."""
        total_weight = sum(
            null_to_zero(get(lit(weights), name))
            for name, weights in self.weights.items()
        )
        return 1 / (1 + exp(-(self.prior_log_odds + total_weight)))


def fit_match_model(
    pairs: DataFrame,
    levels: Mapping[str, int],
    known_match: str,
    *,
    all_pairs: int,
    sought_by: Collection[str],
) -> MatchModel:
    """Fit the model to candidate pairs, of which only those flagged ``known_match`` are labelled.

    ``levels`` maps each comparison column to its number of levels; 0 is the best agreement.
    Each row of ``pairs`` represents ``count`` pairs with the same agreement pattern.

    ``sought_by`` names the comparisons used for blocking, on which even non-matching candidates tend to agree.
    To correct this bias, the rest of ``all_pairs`` count as non-matches that disagree there, without being generated.
    """
    pattern_counts = pairs.groupBy(known_match, *levels).agg(
        F.sum("count").alias("count")
    )
    patterns = [pattern.asDict() for pattern in pattern_counts.collect()]
    excluded_count = all_pairs - sum(pattern["count"] for pattern in patterns)
    patterns.append(
        {known_match: False, "count": excluded_count}
        | {name: levels[name] - 1 for name in sought_by}
    )

    counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    is_known_match = np.array([pattern[known_match] for pattern in patterns])
    one_hot = {
        name: np.array(
            [
                [pattern.get(name) == level for level in range(num_levels)]
                for pattern in patterns
            ]
        )
        for name, num_levels in levels.items()
    }

    def level_probs(
        name: str, pair_counts: np.ndarray, prior_ratio: float
    ) -> np.ndarray:
        level_prior = prior_ratio ** np.arange(levels[name])
        smoothed = (
            pair_counts @ one_hot[name] + _PRIOR_PAIRS * level_prior / level_prior.sum()
        )
        return smoothed / smoothed.sum()

    matches, non_matches = np.zeros_like(counts), np.zeros_like(counts)
    for _ in range(_ITERATIONS):
        prior_log_odds = np.log((matches.sum() + 1) / (non_matches.sum() + 1))
        weights = {
            name: np.log(
                level_probs(name, matches, 1 / 3) / level_probs(name, non_matches, 3)
            )
            for name in levels
        }
        log_odds = prior_log_odds + sum(
            one_hot[name] @ weights[name] for name in levels
        )
        matches = counts * np.where(is_known_match, 1.0, 1 / (1 + np.exp(-log_odds)))
        matches[-1] = 0
        non_matches = counts - matches
    return MatchModel(
        float(prior_log_odds),
        {name: values.tolist() for name, values in weights.items()},
    )
