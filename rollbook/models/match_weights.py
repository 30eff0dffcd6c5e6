"""Fellegi-Sunter weights for record linkage, estimated without labels by expectation-maximisation.

Two records are compared field by field. A *pattern* gives each field's agreement level, from 0 upwards,
where each level implies the ones below. The input is one pair count per pattern, which is a few hundred numbers
regardless of table size.
"""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 500


@dataclass(frozen=True)
class MatchWeights:
    """Parameters of one match class. ``prior`` is the probability that a random record pair belongs to it.

    ``matching[f][l]`` and ``chance[f][l]`` are the m- and u-probabilities: the probabilities that field f has
    exactly level l for matching and non-matching pairs, respectively.
    """

    prior: float
    matching: list[list[float]]
    chance: list[list[float]]


def compute_exact_pattern_counts(counts: np.ndarray) -> np.ndarray:
    """Convert cumulative ("at least this pattern") pair counts to exact counts. The array has one axis per field."""
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return counts


def fit_match_weights(
    pair_counts: np.ndarray,
    num_records: int,
    *,
    kinds: int = 1,
    missing_level: int | None = None
) -> list[MatchWeights]:
    """Fit a mixture of one non-match class and ``kinds`` match classes to :func:`compute_exact_pattern_counts` output.

    Fields are independent within a class. Nearly all pairs are non-matches, so u-probabilities are estimated from
    all pairs. The fit is initialised with one matching pair per record, and each additional class with stronger
    agreement. A field at ``missing_level`` was not compared: that level has probability 1 for every pair, and the other
    levels are normalised over the pairs that have the field.
    """
    pair_counts = pair_counts.astype(float)
    total_pairs = pair_counts.sum() + 2 * kinds
    u_probs = _estimate_level_distributions(pair_counts, missing_level)
    total_agreement = np.indices(pair_counts.shape).sum(axis=0)
    m_probs = [
        _estimate_level_distributions(
            4.0 ** (class_index * total_agreement), missing_level
        )
        for class_index in range(kinds)
    ]
    priors = [min(num_records + 1, total_pairs / 2) / total_pairs / kinds] * kinds
    for _ in range(_ITERATIONS):
        joint_probs = [
            prior * _joint_distribution(level_probs)
            for prior, level_probs in zip(priors, m_probs)
        ]
        marginal_prob = sum(joint_probs) + (1 - sum(priors)) * _joint_distribution(
            u_probs
        )
        expected_matches = [
            pair_counts * joint_prob / marginal_prob for joint_prob in joint_probs
        ]
        priors = [(counts.sum() + 1) / total_pairs for counts in expected_matches]
        m_probs = [
            _estimate_level_distributions(counts, missing_level)
            for counts in expected_matches
        ]
    return [
        MatchWeights(
            float(prior),
            [field.tolist() for field in level_probs],
            [field.tolist() for field in u_probs],
        )
        for prior, level_probs in zip(priors, m_probs)
    ]


def _estimate_level_distributions(
    pair_counts: np.ndarray, missing_level: int | None
) -> list[np.ndarray]:
    """Estimate each field's distribution over levels, with add-one smoothing to avoid zero probabilities."""
    totals = [
        np.moveaxis(pair_counts, axis, 0).reshape(num_levels, -1).sum(1) + 1
        for axis, num_levels in enumerate(pair_counts.shape)
    ]
    observed_masks = [
        np.arange(num_levels) != missing_level for num_levels in pair_counts.shape
    ]
    return [
        np.where(mask, total / total[mask].sum(), 1)
        for total, mask in zip(totals, observed_masks)
    ]


def _joint_distribution(level_probs: list[np.ndarray]) -> np.ndarray:
    return np.prod(np.meshgrid(*level_probs, indexing="ij"), axis=0)
