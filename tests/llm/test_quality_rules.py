from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    split_into_words,
)
from wardloom.llm.quality_rules import drop_low_quality, evaluate_quality
from wardloom.llm.queries import quality_verdicts, read_table
from wardloom.llm.trees import find_best_threshold, fit_isolation_forest

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_statistics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


@pytest.mark.parametrize("labels", [[], [(None, 0), (2**41, None), (1, 0), (1, 1)]])
def test_statistics_match_reference_and_only_base_rules_apply_without_negative_examples(
    spark, labels
):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [
                generate_text(0, 49),
                generate_text(0, 50),
                half_repeated,
                half_repeated.replace(generate_text(2, 1), "", 1),
            ]
        )
    )
    expected = in_order(
        [(doc_id, *reference_base_statistics(text)) for doc_id, text, *_ in rows]
    )
    quality_df = evaluate_quality(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )
    assert collect_sorted_rows(quality_df, *BASE_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]
    assert [row[-1] for row in expected if row[0] in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 0)])
        ).count()
        == 0
    )


def test_learned_thresholds_generalize_to_held_out_labels(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(docs, labels.filter("doc_id % 2 = 0")).collect()
    }
    held_out = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    confusion = Counter(
        (row.quality, row.doc_id in retained_ids)
        for row in held_out
        if not reference_base_statistics(row.text)[-1]
    )
    assert (
        confusion[0, False] >= 9 * confusion[0, True] + 5
        and confusion[1, True] >= 50 * confusion[1, False] + 100
    )


def test_outlier_has_shortest_path_length():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(255, 2)), [[8, 8]]])
    path_lengths = fit_isolation_forest(points, 100, 256, rng).total(points)
    assert (
        path_lengths.argmin() == 255
        and 2 ** -path_lengths[255] > 0.75
        and 2 ** -np.median(path_lengths) < 0.5
    )


def test_threshold_separates_classes_without_splitting_ties():
    assert find_best_threshold(
        np.array([0.2, 0.4, 0.8]), np.array([-1, -1, 1])
    ) == pytest.approx(0.6)
    assert find_best_threshold(np.array([0.2, 0.8, 0.8]), np.array([-1, -2, 1])) == 1


def test_path_lengths_match_random_split_reference():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(15, 2)), [9, 9]])

    def average_path_length(size):
        return 2 * sum(1 / rank for rank in range(1, size)) - 2 * (size - 1) / size

    def sample_path_length(point):
        subset, depth = points, 0
        while len(subset) > 1 and depth < 4:
            feature = rng.integers(2)
            threshold = rng.uniform(subset[:, feature].min(), subset[:, feature].max())
            subset = subset[
                (subset[:, feature] > threshold) == (point[feature] > threshold)
            ]
            depth = depth + 1
        return (depth + average_path_length(len(subset))) / average_path_length(16)

    expected = [
        np.mean([sample_path_length(point) for _ in range(1000)]) for point in points
    ]
    assert np.allclose(
        fit_isolation_forest(points, 1000, 16, rng).total(points), expected, atol=0.06
    )


def test_query_returns_base_statistics_as_leading_columns_for_all_documents(
    spark, corpus
):
    quality_df = quality_verdicts(spark, corpus)
    docs = collect_sorted_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    assert quality_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert collect_sorted_rows(quality_df, *BASE_COLUMNS) == [
        (doc_id, *reference_base_statistics(text)) for doc_id, text in docs
    ]
