"""Tests for the quality and toxicity classifiers. Insults and threats are represented by made-up nonsense words."""

from unittest import mock

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from wardloom.llm import linear
from wardloom.llm.linear import sample_training_examples, fit_cumulative_logit
from wardloom.llm.ordinal_quality import fit_grader, grade_documents
from wardloom.llm.toxicity import (
    fit_classifier_chain,
    predict_out_of_fold,
    score_toxicity,
)


def test_grader_recovers_generating_model(spark):
    rng = np.random.default_rng(0)
    markers = np.array(["lucid", "sourced", "spammy"])
    present = rng.random((4000, 3)) < [0.3, 0.8, 0.4]
    scores = present @ [2.5, 1.5, -3]
    thresholds = np.array([-1, 1, 3])
    grades = ((scores + rng.logistic(size=4000))[:, None] > thresholds).sum(axis=1)
    docs = create_documents_df(
        spark,
        [
            (n, " ".join([generate_text(n % 9, 40), *markers[mask]]))
            for n, mask in enumerate(present)
        ],
    )
    grader = fit_grader(
        docs,
        create_df(
            spark, "doc_id bigint, grade int", list(enumerate(grades[:3000].tolist()))
        ),
        4,
    )
    assert np.allclose(np.diff(grader.thresholds), 2, atol=0.3)

    _, expected_grade, tail_prob, is_kept = np.array(
        collect_sorted_rows(grade_documents(docs, grader, min_grade=2))[3000:]
    ).T
    true_tail_probs = 1 / (1 + np.exp(thresholds - scores[3000:, None]))
    assert np.abs(expected_grade - true_tail_probs.sum(axis=1)).mean() < 0.06
    assert (
        np.abs(tail_prob - true_tail_probs[:, 1]).mean() < 0.03
        and (is_kept == (tail_prob >= 0.5)).all()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_grader_handles_edge_case_rows_and_ratings(spark, rows):
    docs = create_documents_df(spark, rows)
    ratings = create_df(
        spark,
        "doc_id bigint, grade int",
        [(None, 1), (-5, None), (-4, 9), (-3, 2), *[(2**41, 2)] * 2],
    )
    graded = collect_sorted_rows(
        grade_documents(docs, fit_grader(docs, ratings, 3), min_grade=1)
    )
    assert [row[0] for row in graded] == [row[0] for row in in_order(rows)]
    assert all(
        1 < grade < 2 and 0.5 < tail_prob < 1 for _, grade, tail_prob, _ in graded
    )
    assert sum(is_kept for *_, is_kept in graded) == sum(
        bool(text and text.strip()) for _, text, _ in rows
    )


def test_classifier_chain_flags_held_out_documents_and_uses_earlier_categories(spark):
    insults = [f"grum{n}" for n in range(8)]
    threats = [f"zap{n}" for n in range(8)]
    flags = [(n % 7 == 0, n % 11 == 0) for n in range(3000)]
    texts = [
        f"{generate_text(n, 30)} {insults[n % 8] * is_insult} {threats[n % 8] * is_threat}"
        for n, (is_insult, is_threat) in enumerate(flags)
    ]
    docs = create_documents_df(
        spark, list(enumerate([*texts, f"{LONG_TEXT} GRUM1, grum2!", LONG_TEXT]))
    )
    rows = [
        (n, int(is_insult), int(is_threat), int(is_insult or is_threat))
        for n, (is_insult, is_threat) in enumerate(flags[:2400])
    ]
    labels = create_df(spark, "doc_id bigint, insult int, threat int, toxic int", rows)
    chain = fit_classifier_chain(docs, labels, ["insult", "threat", "toxic"])
    assert (chain.models["toxic"].input_weights > 3).all()
    held_out = collect_sorted_rows(score_toxicity(docs, chain))[2400:]
    predictions = [
        (insult > 0.5, threat > 0.5, flagged)
        for _, insult, threat, _, flagged in held_out
    ]
    assert predictions == [
        (is_insult, is_threat, is_insult or is_threat)
        for is_insult, is_threat in [*flags[2400:], (True, False), (False, False)]
    ]


def test_classifier_chain_flags_unseen_insult_variants(spark):
    def generate_word(n):
        return ("grumzap" if n % 5 == 0 else "pleasant") + generate_text(-n, 3).replace(
            " ", ""
        )

    docs = create_documents_df(
        spark, [(n, f"{generate_text(n, 30)} {generate_word(n)}") for n in range(600)]
    )
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(400)]
    )
    held_out = collect_sorted_rows(
        score_toxicity(docs, fit_classifier_chain(docs, labels, ["toxic"])),
        "doc_id",
        "flagged",
    )[400:]
    assert held_out == [(n, n % 5 == 0) for n in range(400, 600)]


def test_sample_size_is_capped_and_out_of_fold_predictions_do_not_leak_labels(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 300)) for n in range(500)])
    random_labels = list(
        enumerate(np.random.default_rng(0).integers(0, 2, 500).tolist())
    )
    sample = sample_training_examples(
        docs, create_df(spark, "doc_id bigint, coin int", random_labels), 400, seed=0
    )
    labels = sample.labels["coin"]
    assert len(labels) == 400
    assert (
        np.mean((fit_cumulative_logit(sample, labels, 2, 1.0)[1][:, 0] > 0.5) == labels)
        > 0.9
    )
    assert (
        np.mean((predict_out_of_fold(sample, "coin", [], 3, 1.0) > 0.5) == labels) < 0.6
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_toxicity_scoring_handles_edge_case_rows_and_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    labels = create_df(
        spark,
        "doc_id bigint, text int, draw int",
        [(None, 1, 1), (-5, 0, None), *[(2**41, 0, None)] * 2],
    )
    scored = collect_sorted_rows(
        score_toxicity(docs, fit_classifier_chain(docs, labels, ["text", "draw"]))
    )
    assert [row[0] for row in scored] == [row[0] for row in in_order(rows)]
    assert all(
        labelled_prob < 0.5 and unlabelled_prob == 0.5 and not flagged
        for _, labelled_prob, unlabelled_prob, flagged in scored
    )


def test_sample_ignores_unmatched_labels_and_duplicate_rows(spark):
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    labels = spark.range(100_000).selectExpr("id AS doc_id", "1 AS y")
    baseline = sample_training_examples(
        create_documents_df(spark, rows), labels.filter("doc_id < 30"), 10, seed=0
    )
    actual = sample_training_examples(
        create_documents_df(spark, rows * 50), labels, 10, seed=0
    )
    assert len(baseline.draws) == 10
    assert all(
        np.array_equal(getattr(baseline, name), getattr(actual, name))
        for name in ("draws", "features", "holders")
    )


def test_max_entries_is_configurable_and_truncation_is_logged(spark, caplog):
    docs = create_documents_df(
        spark, [(n, " ".join(f"w{n + k}" for k in range(97))) for n in range(50)]
    )
    labels = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS grade")
    fit_grader(docs, labels, 2, max_entries=5000)
    assert not caplog.messages
    fit_grader(docs, labels, 2, max_entries=1000)
    fit_classifier_chain(docs, labels, ["grade"], max_entries=1000)
    assert (
        caplog.messages
        == ["Fitting on 10 documents; max_entries leaves out 40 more"] * 2
    )


@pytest.mark.parametrize("n_grades", [2, 4])
def test_sparse_solver_matches_dense_reference(spark, n_grades):
    rng = np.random.default_rng(n_grades)
    words = np.array([f"w{n}" for n in range(10)])
    present = rng.random((600, 10)) < np.linspace(0.1, 0.8, 10)
    covariate = rng.random(600)
    scores = present @ rng.normal(0, 1.5, 10) + 2 * covariate + rng.logistic(size=600)
    grades = np.searchsorted(
        np.quantile(scores, np.arange(1, n_grades) / n_grades), scores
    )
    labels = create_df(
        spark,
        "doc_id bigint, grade int, given double",
        [*zip(range(600), grades.tolist(), covariate.tolist())],
    )
    sample = sample_training_examples(
        create_documents_df(
            spark, [(n, " ".join(words[mask])) for n, mask in enumerate(present)]
        ),
        labels,
        600,
        0,
    )
    grades = sample.labels["grade"]
    covariate = sample.labels["given"]
    _, tail_probs = fit_cumulative_logit(sample, grades, n_grades, 1.0, [covariate])
    with mock.patch.multiple(linear, _TOLERANCE=0, _PASSES=40):
        _, converged_probs = fit_cumulative_logit(
            sample, grades, n_grades, 1.0, [covariate]
        )

    dense = np.zeros((600, len(sample.features)))
    dense[
        sample.holders,
        np.repeat(np.arange(len(sample.features)), np.diff(sample.offsets)),
    ] = 1
    pseudo_examples = np.tile([*(dense.mean(axis=0) > 0.5), 0], (n_grades, 1))
    dense = np.vstack([np.column_stack([dense, covariate]), pseudo_examples])
    dense -= dense.mean(axis=0)
    one_hot = np.eye(n_grades)[[*grades.astype(int), *range(n_grades)]]
    weights = np.zeros(dense.shape[1])
    thresholds = np.arange(n_grades - 1.0)
    for _ in range(3000):  # Proximal gradient descent
        reference_probs = 1 / (1 + np.exp(thresholds - (dense @ weights)[:, None]))
        likelihoods = (-np.diff(reference_probs, prepend=1, append=0) * one_hot).sum(
            axis=1, keepdims=True
        )
        gradients = (
            reference_probs * (1 - reference_probs) * np.diff(one_hot) / likelihoods
        )
        weights = weights + 0.002 * dense.T @ gradients.sum(axis=1)
        thresholds = thresholds - 0.002 * gradients.sum(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.002, 0)
    assert (
        np.abs(converged_probs - reference_probs[:600]).max() < 0.005
        and np.abs(tail_probs - reference_probs[:600]).mean() < 0.03
    )


def test_document_at_probability_threshold_is_kept_and_not_flagged(spark):
    docs = create_documents_df(spark, [(1, "text")])
    empty_labels = create_df(spark, "doc_id bigint, grade int", [])
    assert collect_sorted_rows(
        grade_documents(docs, fit_grader(docs, empty_labels, 2), min_grade=1)
    ) == [(1, 0.5, 0.5, True)]
    assert collect_sorted_rows(
        score_toxicity(
            docs, fit_classifier_chain(docs, empty_labels, ["grade"]), threshold=0.5
        )
    ) == [(1, 0.5, False)]
