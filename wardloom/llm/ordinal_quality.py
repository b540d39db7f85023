"""Grade documents by ordinal regression on ratings (McCullagh, "Regression models for ordinal data", 1980).

A single weight vector over hashed text features scores each document, and ordered thresholds convert the score to the
probability of each grade or higher. Unlike those of separate per-grade classifiers, these probabilities are always
monotonic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.linear import (
    MAX_ENTRIES,
    MAX_EXAMPLES,
    CumulativeLogit,
    sample_training_examples,
    fit_cumulative_logit,
    extract_hashed_features,
)
from wardloom.llm.rows import doc_id
from wardloom.llm.text import map_texts


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 1.0,
    seed: int = 0,
) -> CumulativeLogit:
    """Fit a grader on at most ``max_examples`` documents labelled in ``ratings`` (``doc_id``, 0-based ``grade``).

    The sample is reduced, with a warning, if its documents' distinct terms would total more than ``max_entries``.
    Ratings with no matching document and duplicate document rows do not affect the sample.

    Ratings with a null or an out-of-range grade are ignored. Multiple ratings for a document are aggregated to their
    median, rounded down. With no ratings, all grades are equally likely.
    """
    if n_grades < 2:
        raise ValueError("a scale needs at least two grades")
    valid_ratings = (
        ratings.select(doc_id(), "grade")
        .dropna()
        .filter(F.col("grade").between(0, n_grades - 1))
    )
    median_grades = valid_ratings.groupBy("doc_id").agg(
        F.floor(F.median("grade")).alias("grade")
    )
    sample = sample_training_examples(
        docs, median_grades, max_examples, seed, max_entries=max_entries
    )
    return fit_cumulative_logit(sample, sample.labels["grade"], n_grades, penalty)[0]


def grade_documents(
    docs: DataFrame,
    grader: CumulativeLogit,
    *,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_grade`` and ``tail_probability`` of ``min_grade`` or higher.

    ``kept`` is true if that probability is at least ``min_probability``. Null and empty texts are scored with no
    features and are never kept. Ids are passed through, duplicate rows are preserved, and empty input returns an empty
    result.
    """
    if not 1 <= min_grade <= len(grader.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(grader.thresholds)}")

    def grade_batch(texts: pa.Array) -> pa.Array:
        doc_indices, features = extract_hashed_features(texts)
        tail_probs = grader.tails(len(texts), doc_indices, features)
        min_grade_prob = tail_probs[:, min_grade - 1]
        has_terms = np.bincount(doc_indices, minlength=len(texts)) > 0
        columns = [
            tail_probs.sum(axis=1),
            min_grade_prob,
            has_terms & (min_grade_prob >= min_probability),
        ]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability", "kept"]
        )

    graded = map_texts(
        grade_batch, "expected_grade double, tail_probability double, kept boolean"
    )
    return docs.select(doc_id(), graded.alias("graded")).select("doc_id", "graded.*")
