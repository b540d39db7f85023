"""Learn from annotated text which context words make a candidate more or less likely to be PII.

There is no keyword list. The nearest words on both sides are hashed together with the candidate's kind, and each hash
bucket is weighted by how its candidates' positive rate compares with the base rate for their kind. The trees receive
the highest and lowest weight on each side, so the model adapts to any language or house style in the annotations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from wardloom.llm.pii.patterns import Span

WORDS_PER_SIDE = 5
_CONTEXT_CHARS = 48
# Bucket 0 is reserved for padding beyond the edge of the text.
_HASH_BUCKETS = 2**18
_PROXIMITY_WEIGHTS = np.tile(1 / np.arange(1, WORDS_PER_SIDE + 1), 2)
# Pseudo-count that smooths each word toward the base rate, so that rare words get little weight.
_PRIOR_CANDIDATES = 12
_WORD = re.compile(r"([^\W\d_]+)|\d+")


def hash_context_words(text: str, span: Span) -> list[int]:
    """Return hash buckets for the words before and after a span, each side nearest first. All numbers hash alike."""
    kind, start, end = span
    before = _WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARS].lower())
    buckets = []
    for words in (before[::-1][:WORDS_PER_SIDE], after[:WORDS_PER_SIDE]):
        buckets += [
            crc32(f"{kind} {word}".encode()) % (_HASH_BUCKETS - 1) + 1 for word in words
        ]
        buckets += [0] * (WORDS_PER_SIDE - len(words))
    return buckets


@dataclass(frozen=True)
class ContextWeights:
    """The log-odds that each hash bucket contributes to a candidate. Unseen words have zero weight."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, buckets: np.ndarray, kinds: np.ndarray, labels: np.ndarray
    ) -> ContextWeights:
        """Fit on the candidates' ``hash_context_words`` buckets, kinds and labels, weighting words by proximity."""
        kinds = np.unique(kinds, return_inverse=True)[1]
        base_rates = ((np.bincount(kinds, labels) + 1) / (np.bincount(kinds) + 2))[
            kinds
        ]
        totals, positives, expected = (
            np.bincount(
                buckets.ravel(),
                np.outer(values, _PROXIMITY_WEIGHTS).ravel(),
                _HASH_BUCKETS,
            )
            for values in (np.ones(len(buckets)), labels, base_rates)
        )
        prior = np.divide(
            expected, totals, out=np.full(_HASH_BUCKETS, 0.5), where=totals > 0
        )
        weights = _log_odds(
            (positives + _PRIOR_CANDIDATES * prior) / (totals + _PRIOR_CANDIDATES)
        ) - _log_odds(prior)
        weights[0] = 0
        return cls(weights.astype(np.float16))

    def evidence(self, buckets: np.ndarray) -> np.ndarray:
        """Return four features per candidate: the maximum and minimum proximity-scaled weight on each side."""
        side_weights = (self.weights[buckets] * _PROXIMITY_WEIGHTS).reshape(
            len(buckets), 2, WORDS_PER_SIDE
        )
        return np.hstack([side_weights.max(axis=2), side_weights.min(axis=2)])


def out_of_fold_evidence(
    buckets: np.ndarray, kinds: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Compute each candidate's ``evidence`` with weights fitted on the other folds, to prevent target leakage."""
    evidence = np.zeros((len(buckets), 4))
    for in_fold in (folds == fold for fold in np.unique(folds)):
        evidence[in_fold] = ContextWeights.fit(
            buckets[~in_fold], kinds[~in_fold], labels[~in_fold]
        ).evidence(buckets[in_fold])
    return evidence


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
