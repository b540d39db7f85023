import random
from fractions import Fraction
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    count_column_shuffles,
    split_into_words,
)
from wardloom.llm.periodic_runs import find_periodic_runs
from wardloom.llm.suffix_trees import SuffixForest


def reference_runs(words, min_words=24, min_periods=3):
    """Return all maximal periodic runs as (start, length, period), using the smallest period for each span."""
    ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_periods * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_result(text, **limits):
    words = split_into_words(text)
    runs = reference_runs(words, **limits)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(words),
        runs,
        top_run,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def collect_periodic_runs(spark, rows, **limits):
    result = find_periodic_runs(
        create_documents_df(spark, rows).coalesce(1), **limits
    ).collect()
    return [
        (doc_id, n_words, list(map(tuple, runs)), top_run and tuple(top_run), text)
        for doc_id, n_words, runs, top_run, text in result
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=4))
def test_suffix_trees_sort_suffixes_and_compute_longest_common_extensions(texts):
    symbols, offset = [symbol for text in texts for symbol in (*text, 0)], 0
    forest = SuffixForest.of(np.array(symbols))
    for text in texts:
        suffixes = {offset + pos: [*text[pos:], 0] for pos in range(len(text) + 1)}
        assert sorted(suffixes, key=forest.visits.__getitem__) == sorted(
            suffixes, key=suffixes.get
        )
        pairs = np.array(list(combinations(suffixes, 2)), int).reshape(-1, 2)
        expected = [
            len(commonprefix([suffixes[left], suffixes[right]]))
            for left, right in pairs
        ]
        assert forest.common_extensions(*pairs.T).tolist() == expected
        offset += len(suffixes)


def test_all_short_texts_over_three_word_vocabulary_match_brute_force(spark):
    rows = list(
        enumerate(
            " ".join(text) for size in range(8) for text in product("abc", repeat=size)
        )
    )
    limits = {"min_words": 1, "min_periods": 2}
    assert collect_periodic_runs(spark, rows, **limits) == [
        (doc_id, *reference_result(text, **limits)) for doc_id, text in rows
    ]


def test_nested_and_overlapping_runs_match_brute_force(spark):
    rng, texts = random.Random(0), [["a"], ["a", "b"]]
    for _ in range(12):
        texts.append(texts[-1] + texts[-2])
    for seed in range(200):
        text = generate_text(seed, rng.randrange(1, 4)).split()
        for _ in range(3):
            text = (text * rng.randrange(1, 9))[rng.randrange(3) :] + rng.choices(
                ["a", "A", "é"], k=rng.randrange(3)
            )
        texts.append(text)
    rows = list(enumerate(rng.choice([" ", "\n\t"]).join(text) for text in texts))
    expected = [(doc_id, *reference_result(text)) for doc_id, text in rows]
    assert (
        collect_periodic_runs(spark, rows) == expected
        and sum(len(row[2]) > 2 for row in expected) > 20
    )


def test_limits_are_inclusive_and_top_run_ties_resolve_to_first(spark):
    phrase = generate_text(1, 9)
    texts = [
        "x " * 23,
        "x " * 24,
        f"{phrase} " * 3,
        (f"{phrase} " * 3).rsplit(" ", 2)[0],
        "p q " * 24 + "y " * 24,
    ]
    assert [
        row[2:4] for row in collect_periodic_runs(spark, list(enumerate(texts)))
    ] == [
        ([], None),
        ([(0, 24, 1)], (0, 24, 1)),
        ([(0, 27, 9)], (0, 27, 9)),
        ([], None),
        ([(0, 48, 2), (48, 24, 1)], (0, 48, 2)),
    ]


def test_handles_edge_case_rows(spark):
    assert collect_periodic_runs(spark, EDGE_CASE_ROWS) == [
        (doc_id, *reference_result(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert (
        collect_periodic_runs(spark, [(1, None)]) == [(1, 0, [], None, "")]
        and collect_periodic_runs(spark, []) == []
    )


def test_detects_long_periods_and_long_runs_without_truncation(spark):
    rows = [(1, f"start {LONG_TEXT} {LONG_TEXT} {LONG_TEXT} end"), (2, "la " * 300_000)]
    assert [row[2::2] for row in collect_periodic_runs(spark, rows)] == [
        ([(1, 90_000, 30_000)], f"start {LONG_TEXT} end"),
        ([(0, 300_000, 1)], "la"),
    ]


def test_avoids_shuffle_and_rejects_min_periods_below_two(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert count_column_shuffles("doc_id", find_periodic_runs(docs)) == 0
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(docs, min_periods=1)
