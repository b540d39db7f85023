"""Sparse linear models on hashed text features, fitted on a bounded sample of labelled documents.

Features are binary indicators for lowercased terms and punctuation runs, so an informative word has the same weight
regardless of text length. Two additional features measure repetition, which binary indicators do not capture.
Every feature in the sample is a candidate, and an L1 penalty performs feature selection.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import run_offsets, sigmoid
from wardloom.llm.rows import column, doc_id, sample_bottom_k
from wardloom.llm.text import map_texts, split_terms
from wardloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Default sample limits: the number of documents, and the sum of their distinct feature counts.
MAX_EXAMPLES = 20_000
MAX_ENTRIES = 16_000_000
_HASH_BITS = 31
_FEATURE_MASK = (1 << _HASH_BITS) - 1
_PASSES = 10
_SWEEPS = 6
_NEW_FEATURES = 16
_TOLERANCE = 0.02


def extract_hashed_features(
    texts: pa.Array, stem_bytes: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs, ordered by text index.

    Each term also emits a prefix stem for every length in ``stem_bytes`` it exceeds, so inflected forms share features.
    """
    terms = split_terms(texts, punctuation=True)
    text_ids = terms.owners()
    keys = np.sort(_pack_feature_keys(text_ids, terms.hashes()))
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]

    # Repetition features: token count over distinct token count and over top token frequency, in log2 buckets of 0.5.
    bounds = run_offsets(keys >> _HASH_BITS)
    starts = bounds[:-1]
    n_tokens = np.diff(key_offsets[bounds])
    ratios = np.column_stack(
        [
            n_tokens / np.diff(bounds),
            n_tokens / np.maximum.reduceat(np.diff(key_offsets), starts),
        ]
    )
    buckets = (2 * np.log2(ratios)).astype(np.int64)
    repetition_keys = (keys[starts, None] & ~_FEATURE_MASK) | (2 * buckets + [0, 1])
    keys = np.insert(keys, np.repeat(starts, 2), repetition_keys.ravel())

    for length in stem_bytes:
        is_longer = terms.ends - terms.starts > length
        stems = replace(terms, ends=np.minimum(terms.starts + length, terms.ends))
        keys = np.sort(
            np.append(keys, _pack_feature_keys(text_ids, stems.hashes())[is_longer])
        )
        keys = keys[run_offsets(keys)[:-1]]
    return keys >> _HASH_BITS, (keys & _FEATURE_MASK).astype(np.int32)


def _pack_feature_keys(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (owners << _HASH_BITS) | (hashes >> (64 - _HASH_BITS)).view(np.int64)


@dataclass(frozen=True)
class TrainingSample:
    """Labelled examples in compressed sparse column layout.

    Feature i occurs in examples ``holders[offsets[i]:offsets[i + 1]]``. Missing labels are NaN.
    """

    draws: np.ndarray
    labels: dict[str, np.ndarray]
    features: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    seed: int,
    stem_bytes: Sequence[int] = (),
    max_entries: int = MAX_ENTRIES,
) -> TrainingSample:
    """Sample up to ``max_examples`` labelled documents by id hash and extract their features.

    Fewer documents are sampled if their total feature count would exceed ``max_entries``; each entry uses about 20
    bytes during fitting. ``labels`` must have one row per ``doc_id``, and its other columns must be numeric. Labels
    without a matching document do not count toward the limits. Documents sharing an id are deduplicated by keeping
    the one with the lowest text hash.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    docs = docs.select(doc_id(), "text")
    values = F.array(*(column(name).cast("double") for name in label_cols)).alias(
        "values"
    )
    matched_labels = labels.select("doc_id", values).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    keyed_labels = materialize(
        matched_labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    )
    sampled_docs = docs.join(
        F.broadcast(sample_bottom_k(keyed_labels, max_examples)), "doc_id"
    )
    features_col = map_texts(
        lambda texts: _extract_feature_lists(texts, stem_bytes), "array<int>"
    )
    rows = sampled_docs.select(
        "draw",
        F.xxhash64("text").alias("pick"),
        F.struct("values", features_col.alias("features")),
    )
    examples = materialize(rows.toDF("draw", "pick", "example"))
    examples = (
        examples.groupBy("draw")
        .agg(F.min_by("example", "pick").alias("example"))
        .select("draw", "example.*")
    )

    entry_counts = np.array(
        sorted(examples.select("draw", F.size("features") + 1).collect()), np.int64
    )
    sample_keys, sizes = entry_counts.reshape(-1, 2).T
    excluded_keys = sample_keys[np.cumsum(sizes) > max_entries]
    table = (
        examples.filter(F.col("draw") < int(excluded_keys[0]))
        if len(excluded_keys)
        else examples
    ).toArrow()
    level = logging.WARNING if len(excluded_keys) else logging.INFO
    log.log(
        level,
        "Fitting on %d documents; max_entries leaves out %d more",
        len(table),
        len(excluded_keys),
    )

    order = np.argsort(table["draw"].to_numpy(), kind="stable")
    pairs = pc.list_flatten(table["features"]).to_numpy().astype(np.int64)
    pairs <<= 32
    pairs |= np.repeat(
        np.argsort(order).astype(np.int32),
        pc.list_value_length(table["features"]).to_numpy(),
    )
    pairs.sort()
    row_ids, features = pairs.view("<i4").reshape(-1, 2).T
    offsets = run_offsets(features)
    label_map = dict(
        zip(
            label_cols,
            pc.list_flatten(table["values"])
            .to_numpy()
            .reshape(-1, len(label_cols))[order]
            .T,
        )
    )
    return TrainingSample(
        table["draw"].to_numpy()[order],
        label_map,
        features[offsets[:-1]],
        offsets,
        row_ids.copy(),
    )


@dataclass(frozen=True)
class CumulativeLogit:
    """Ordinal regression model with P(grade > k) = sigmoid(score - thresholds[k]).

    The score is shared across all k. With two grades, this reduces to logistic regression.
    """

    features: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray
    thresholds: np.ndarray

    def tails(
        self,
        n_texts: int,
        owners: np.ndarray,
        features: np.ndarray,
        inputs: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        """Predict P(grade > k) for each text and k from ``extract_hashed_features`` output and any dense inputs."""
        indices = np.searchsorted(self.features, features)
        is_known = np.append(self.features, -1)[indices] == features
        scores = np.bincount(owners[is_known], self.weights[indices[is_known]], n_texts)
        scores = scores + sum(
            weight * values
            for weight, values in zip(self.input_weights, inputs, strict=True)
        )
        return sigmoid(scores[:, None] - self.thresholds)


def fit_cumulative_logit(
    sample: TrainingSample,
    grades: np.ndarray,
    n_grades: int,
    l1_penalty: float,
    inputs: Sequence[np.ndarray] = (),
) -> tuple[CumulativeLogit, np.ndarray]:
    """Fit a model to zero-based ``grades``, ignoring NaNs. Return the model and P(grade > k) for every example.

    Uses coordinate descent with bounded Newton steps (Genkin, Lewis and Madigan, 2007) on a working set, adding the
    highest-scoring candidate features in each pass. One featureless pseudo-example per grade keeps the thresholds
    finite and ordered even if a grade never occurs.
    """
    state = _FitState(grades, n_grades)
    n_examples = len(grades)
    doc_freqs = np.diff(sample.offsets)
    # Each example's gradient is below 1 in magnitude, so the L1 penalty keeps the weights of rarer features at 0.
    eligible = np.flatnonzero(doc_freqs > l1_penalty)

    def get_feature_column(feature: int) -> tuple[np.ndarray, float]:
        """Return a feature's row indices and value.

        Features present in most examples are encoded by their absence to avoid collinearity with the thresholds.
        """
        rows = sample.holders[sample.offsets[feature] : sample.offsets[feature + 1]]
        return (
            (rows, 1.0)
            if 2 * len(rows) <= n_examples
            else (np.delete(np.arange(n_examples), rows), -1.0)
        )

    weights, input_weights, objective = {}, np.zeros(len(inputs)), np.inf
    for pass_number in range(1, _PASSES + 1):
        score_grads, _ = state.derivatives(slice(n_examples))
        weight_grads = np.add.reduceat(
            score_grads.astype(np.float32)[sample.holders], sample.offsets[:-1]
        )[eligible]
        scaled_variance = doc_freqs[eligible] * (
            1 - doc_freqs[eligible] / (n_examples + 1)
        )
        selection_scores = (np.abs(weight_grads) - l1_penalty) / np.sqrt(
            scaled_variance
        )
        candidates = np.flatnonzero(selection_scores > 0)
        ranked = candidates[np.argsort(-selection_scores[candidates], kind="stable")]
        new_features = eligible[ranked[: _NEW_FEATURES * pass_number**2]]
        columns = {
            feature: get_feature_column(feature)
            for feature in (*weights, *new_features.tolist())
        }
        for _ in range(_SWEEPS):
            for index, values in enumerate(inputs):
                input_weights[index] = state.move_weight(
                    input_weights[index], slice(n_examples), values, l1_penalty
                )
            for feature, (rows, value) in columns.items():
                weights[feature] = state.move_weight(
                    weights.get(feature, 0.0), rows, value, l1_penalty
                )
            state.move_thresholds()
        weights = {feature: weight for feature, weight in weights.items() if weight}
        prev_objective = objective
        objective = (
            state.loss()
            + l1_penalty * np.abs([*weights.values(), *input_weights]).sum()
        )
        if objective > (1 - _TOLERANCE) * prev_objective:
            break

    selected = np.array(sorted(weights), np.int64)
    values = np.array([weights[feature] for feature in selected])
    thresholds = state.cuts[1:-1] + values[2 * doc_freqs[selected] > n_examples].sum()
    model = CumulativeLogit(
        sample.features[selected], values, input_weights, thresholds
    )
    return model, sigmoid(state.scores[:n_examples, None] - state.cuts[1:-1])


class _FitState:
    """Optimizer state: per-example scores and ``cuts``, the thresholds padded with -inf and +inf."""

    def __init__(self, grades: np.ndarray, n_grades: int):
        grades = np.append(grades, np.arange(n_grades))
        self.is_used = ~np.isnan(grades)
        self.grades = np.nan_to_num(grades).astype(np.int64)
        self.scores = np.zeros(len(grades))
        self.by_grade = [np.flatnonzero(grades == grade) for grade in range(n_grades)]
        cum_counts = np.cumsum([len(rows) for rows in self.by_grade])
        self.cuts = np.concatenate(
            [
                [-np.inf],
                np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
                [np.inf],
            ]
        )

    def loss(self) -> float:
        probabilities = sigmoid(self.cuts[self.grades + 1] - self.scores) - sigmoid(
            self.cuts[self.grades] - self.scores
        )
        return -np.log(np.maximum(probabilities[self.is_used], 1e-15)).sum()

    def derivatives(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each example's loss with respect to its score."""
        grades = self.grades[rows]
        scores = self.scores[rows]
        is_labelled = self.is_used[rows]
        lower = sigmoid(self.cuts[grades] - scores)
        upper = sigmoid(self.cuts[grades + 1] - scores)
        return is_labelled * (1 - upper - lower), is_labelled * (
            upper * (1 - upper) + lower * (1 - lower)
        )

    def move_weight(
        self,
        weight: float,
        rows: np.ndarray | slice,
        values: np.ndarray | float,
        l1_penalty: float,
    ) -> float:
        gradients, hessians = self.derivatives(rows)
        hessian = np.sum(hessians * values**2) + 1e-9
        unpenalized = weight - np.sum(gradients * values) / hessian
        soft_thresholded = np.sign(unpenalized) * max(
            abs(unpenalized) - l1_penalty / hessian, 0
        )
        new_weight = min(max(soft_thresholded, weight - 1), weight + 1)
        self.scores[rows] += (new_weight - weight) * values
        return new_weight

    def move_thresholds(self) -> None:
        for k in range(1, len(self.cuts) - 1):
            cdf_below, cdf_above = (
                sigmoid(self.cuts[k] - self.scores[rows])
                for rows in self.by_grade[k - 1 : k + 1]
            )
            gaps = np.diff(self.cuts[k - 1 : k + 2])
            gap_terms = 1 / np.expm1(gaps)
            counts = np.array([len(cdf_below), len(cdf_above)])
            gradient = (
                cdf_above.sum() - (1 - cdf_below).sum() + np.diff(counts * gap_terms)[0]
            )
            hessians = (
                cdf_below * (1 - cdf_below),
                cdf_above * (1 - cdf_above),
                counts * gap_terms * (1 + gap_terms),
            )
            hessian = np.concatenate(hessians).sum() + 1e-9
            self.cuts[k] += np.clip(
                -gradient / hessian, -min(gaps[0] / 2, 1), min(gaps[1] / 2, 1)
            )


def _extract_feature_lists(texts: pa.Array, stem_bytes: Sequence[int]) -> pa.Array:
    text_ids, features = extract_hashed_features(texts, stem_bytes)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)), features
    )
