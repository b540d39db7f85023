"""Train the PII span classifier and apply it to full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import sigmoid
from wardloom.llm.pii.context import (
    WORDS_PER_SIDE,
    ContextWeights,
    out_of_fold_evidence,
    hash_context_words,
)
from wardloom.llm.pii.features import features
from wardloom.llm.pii.patterns import (
    PII_KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from wardloom.llm.rows import doc_id, sample_bottom_k
from wardloom.llm.text import to_valid_utf8, map_texts
from wardloom.llm.trees import TreeEnsemble, find_best_threshold, fit_boosted_trees
from wardloom.sources.scratch import materialize

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, is_base: boolean>>"
_CANDIDATES_SCHEMA = """array<struct<
    span: struct<kind: string, start: long, end: long>, features: array<double>, slots: array<int>>>"""
_CANDIDATE_BATCH_SIZE = 5000
# One in this many texts is held out from training to calibrate the thresholds.
_HOLDOUT_DIVISOR = 4
_CONTEXT_FOLDS = 5
_Detection = tuple[str, int, int, float, bool]


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees that predict a candidate's log-odds, with a probability threshold for each of the ``PII_KINDS``."""

    context: ContextWeights
    trees: TreeEnsemble
    thresholds: dict[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the detected spans as ``SPANS_SCHEMA``, sorted by kind in ``PII_KINDS`` order, then by start.

        Offsets are in code points, end-exclusive. Includes all base spans and every accepted candidate that is not
        nested in another span.
        """
        return map_texts(self._find, SPANS_SCHEMA, text)

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``.

        Overlapping spans share the first span's placeholder. Nulls are preserved.
        """

        def redact_batch(texts: pa.Array) -> list[str | None]:
            texts_with_findings = zip(texts.to_pylist(), self._find(texts))
            return [
                _redact_spans(text, findings) if findings else text
                for text, findings in texts_with_findings
            ]

        return map_texts(redact_batch, "string", text)

    def _find(self, texts: pa.Array) -> list[list[_Detection]]:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        findings = {
            row: [(*span, 1.0, True) for span in find_base_spans(text)]
            for row, text in matched_texts.items()
        }
        candidates = (
            (row, span)
            for row, text in matched_texts.items()
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            format_features = np.array(
                [features(matched_texts[row], span) for row, span in batch]
            )
            buckets = np.array(
                [hash_context_words(matched_texts[row], span) for row, span in batch]
            )
            feature_matrix = np.hstack(
                [format_features, self.context.evidence(buckets)]
            )
            for (row, span), probability in zip(
                batch, sigmoid(self.trees.total(feature_matrix)).tolist()
            ):
                if probability > self.thresholds[span[0]]:
                    findings[row].append((*span, probability, False))
        return [
            sorted(_drop_nested_spans(findings.get(row, [])), key=_kind_sort_key)
            for row in range(len(texts))
        ]


def fit_detector(
    annotated: DataFrame, *, max_candidates: int = 20_000, miss_cost: float = 2.0
) -> PiiDetector:
    """Fit a detector on at most ``max_candidates`` candidates from ``annotated``.

    The input has ``text`` and ground-truth ``spans`` (kind, start, end). A candidate is positive if it exactly matches
    one of these spans. Context weights are learned from these texts alone. Each kind's threshold minimizes the cost on
    held-out texts, where a false negative costs ``miss_cost`` times as much as a false positive. A kind with no
    examples yields only base spans.

    Null and empty texts have no candidates, and null ``spans`` are treated as empty. Duplicate rows are all counted and
    are assigned to the same split.
    """
    true_spans = F.expr(
        "transform(spans, it -> struct(it.kind, bigint(it.start) AS start, bigint(it.end) AS end))"
    )
    texts = annotated.select(
        F.xxhash64("text").alias("draw"),
        true_spans.alias("truth"),
        to_valid_utf8().alias("text"),
    )
    candidates = texts.select(
        "draw",
        "truth",
        F.inline(map_texts(_extract_candidate_features, _CANDIDATES_SCHEMA)),
    )
    labels = F.array_contains("truth", F.col("span")).eqNullSafe(True).alias("is_right")
    labelled_df = materialize(
        candidates.select("draw", "span", "features", "slots", labels)
    )
    sample = sample_bottom_k(labelled_df, max_candidates, "span")
    table = sample.select(
        "draw", "span.kind", "is_right", "features", "slots"
    ).toArrow()

    text_hashes, kinds, labels = (
        table[name].to_numpy() for name in ("draw", "kind", "is_right")
    )
    format_features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 1)
    )
    buckets = (
        pc.list_flatten(table["slots"])
        .to_numpy()
        .reshape(len(table), 2 * WORDS_PER_SIDE)
    )
    is_holdout = text_hashes % _HOLDOUT_DIVISOR == 0
    train_data = buckets[~is_holdout], kinds[~is_holdout], labels[~is_holdout]
    context = ContextWeights.fit(*train_data)
    evidence = out_of_fold_evidence(
        *train_data, text_hashes[~is_holdout] % _CONTEXT_FOLDS
    )
    trees = fit_boosted_trees(
        np.hstack([format_features[~is_holdout], evidence]), labels[~is_holdout]
    )

    holdout_features = np.hstack(
        [format_features[is_holdout], context.evidence(buckets[is_holdout])]
    )
    probabilities = sigmoid(trees.total(holdout_features))
    gains = np.where(labels[is_holdout], miss_cost, -1)
    kind_masks = {kind: kinds[is_holdout] == kind for kind in PII_KINDS}
    thresholds = {
        kind: find_best_threshold(probabilities[mask], gains[mask])
        for kind, mask in kind_masks.items()
    }
    return PiiDetector(context, trees, thresholds)


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    Null and empty texts have no spans. Ids are passed through, duplicate rows are preserved, and empty input returns
    an empty result.
    """
    return docs.select(doc_id(), detector.spans().alias("spans"))


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact the ``find_pii`` spans in each row's ``text``. Null texts and texts without spans are unchanged."""
    return docs.withColumn("text", detector.redacted())


def _extract_candidate_features(texts: pa.Array) -> list[list[tuple]]:
    return [
        [
            (
                span,
                list(map(float, features(text, span))),
                hash_context_words(text, span),
            )
            for span in find_candidate_spans(text)
        ]
        for text in texts.fill_null("").to_pylist()
    ]


def _kind_sort_key(finding: _Detection) -> tuple[int, int]:
    return PII_KINDS.index(finding[0]), finding[1]


def _position_sort_key(finding: _Detection) -> tuple[int, int, bool, float]:
    _, start, end, probability, is_base = finding
    return start, -end, not is_base, -probability


def _drop_nested_spans(findings: list[_Detection]) -> Iterator[_Detection]:
    max_end = 0
    for finding in sorted(findings, key=_position_sort_key):
        _, _, end, _, is_base = finding
        if is_base or end > max_end:
            yield finding
        max_end = max(max_end, end)


def _redact_spans(text: str, findings: list[_Detection]) -> str:
    parts, max_end = [], 0
    for kind, start, end, *_ in sorted(findings, key=_position_sort_key):
        if start >= max_end:
            parts += [text[max_end:start], f"[{kind.upper()}]"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
