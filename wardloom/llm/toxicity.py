"""Multi-label toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted in sequence by logistic models on hashed text features. Each model also takes the
probabilities of the preceding categories as features. Training uses out-of-fold probabilities, so that later models
do not overestimate how reliable they are on unseen documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.linear import (
    MAX_ENTRIES,
    MAX_EXAMPLES,
    CumulativeLogit,
    TrainingSample,
    sample_training_examples,
    fit_cumulative_logit,
    extract_hashed_features,
)
from wardloom.llm.rows import column, doc_id
from wardloom.llm.text import map_texts
from wardloom.llm.trees import find_best_threshold

# Stems of these byte lengths are added as features, to cover inflections and compounds missing from the labeled data.
STEM_BYTES = (4, 6, 8)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models, in chain order, and the probability thresholds above which a document is flagged."""

    models: Mapping[str, CumulativeLogit]
    thresholds: Mapping[str, float]


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 1.0,
    false_negative_cost: float = 5.0,
    seed: int = 0,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_examples`` labeled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category. The sample is reduced, with a warning, if its documents
    would have more than ``max_entries`` distinct terms and stems in total. Labels without a matching document and
    duplicate document rows do not affect the sample.

    A null label excludes the document from that category's fit only. If a document has several labels, the maximum is
    used. A category with no labels predicts 0.5 and never flags. Each threshold minimizes the cost on the out-of-fold
    predictions, where a false negative costs ``false_negative_cost`` times as much as a false positive.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    label_aggs = (
        F.max(column(name).cast("double") > 0).alias(name) for name in categories
    )
    deduplicated_labels = (
        labels.groupBy(doc_id()).agg(*label_aggs).dropna(subset="doc_id")
    )
    sample = sample_training_examples(
        docs, deduplicated_labels, max_examples, seed, STEM_BYTES, max_entries
    )
    models, oof_predictions = {}, []
    for name in categories:
        models[name], _ = fit_cumulative_logit(
            sample, sample.labels[name], 2, penalty, oof_predictions
        )
        oof_predictions.append(
            predict_out_of_fold(sample, name, oof_predictions, folds, penalty)
        )

    # Any one category can flag a document, so tune each threshold only on the documents left unflagged by the later
    # models, which have more features.
    thresholds = dict.fromkeys(categories)
    unflagged = np.ones(len(sample.draws), bool)
    for name, probabilities in zip(categories[::-1], oof_predictions[::-1]):
        targets = sample.labels[name]
        thresholds[name] = find_best_threshold(
            probabilities,
            unflagged * (false_negative_cost * (targets == 1) - (targets == 0)),
        )
        unflagged &= probabilities <= thresholds[name]
    return ClassifierChain(models, thresholds)


def predict_out_of_fold(
    sample: TrainingSample,
    category: str,
    chain_features: Sequence[np.ndarray],
    folds: int,
    penalty: float,
) -> np.ndarray:
    """Predict each example's probability of ``category`` using a model fitted without the labels of its fold."""
    probabilities = np.empty(len(sample.draws))
    for fold in range(folds):
        held_out = sample.draws % folds == fold
        train_labels = np.where(held_out, np.nan, sample.labels[category])
        _, tail_probabilities = fit_cumulative_logit(
            sample, train_labels, 2, penalty, chain_features
        )
        probabilities[held_out] = tail_probabilities[held_out, 0]
    return probabilities


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, *, threshold: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``p_<category>`` probabilities, and ``flagged`` if any exceeds its threshold.

    ``threshold`` overrides the chain's thresholds. A probability equal to the threshold does not flag the row. A null
    or empty text is scored with no text features. Ids are passed through, duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    column_names = [f"p_{category}" for category in chain.models]
    thresholds = np.array(
        [
            [default if threshold is None else threshold]
            for default in chain.thresholds.values()
        ]
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts, STEM_BYTES)
        probabilities = []
        for model in chain.models.values():
            probabilities.append(
                model.tails(len(texts), *features, probabilities)[:, 0]
            )
        flagged = (probabilities > thresholds).any(axis=0)
        return pa.StructArray.from_arrays(
            [*probabilities, flagged], [*column_names, "flagged"]
        )

    scores = map_texts(
        score_batch,
        "".join(f"`{name}` double, " for name in column_names) + "flagged boolean",
    )
    return docs.select(doc_id(), scores.alias("scores")).select("doc_id", "scores.*")
