import random
from collections import Counter
from itertools import product
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from wardloom.llm import decontamination
from wardloom.llm.decontamination import (
    calibrate,
    find_best_substring_match,
    drop_contaminated,
    find_contamination,
)
from wardloom.llm.queries import benchmark_contamination, read_table


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        previous, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return min(row), row.index(min(row))


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_substring_match(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_meets_target_recall_at_max_edit_distance_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        generate_text(n, length).split()
        for n, length in enumerate([4, 8, 15, 16, 30, 30, 60, 120])
    ]
    texts = []
    for n in range(640):
        words = list(items[n % 8])
        for pos in sorted(
            rng.sample(range(len(words)), len(words) // (4 if n < 560 else 2)),
            reverse=True,
        ):
            words[pos : pos + 1] = rng.choice(
                [[], [f"new{pos}"], [f"new{pos}", words[pos]]]
            )
        texts.append(
            " ".join(
                [
                    generate_text(100 + n, n % 3 * 9),
                    *words,
                    generate_text(900 + n, n % 5 * 5),
                ]
            ).split()
        )
    distances = {
        (n, n % 8, reference_substring_distance(items[n % 8], text)[0])
        for n, text in enumerate(texts)
    }
    expected = {
        (n, item_id, distance)
        for n, item_id, distance in distances
        if distance <= len(items[item_id]) // 4
    }

    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    benchmark = create_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    rows = find_contamination(docs, benchmark, block_bytes=1200).collect()
    actual = {
        (row.doc_id, match.item_id, match.distance)
        for row in rows
        for match in row.matches
    }
    assert (
        actual <= expected
        and len(actual) >= 0.99 * len(expected)
        and 560 <= len(expected) < 640
    )


def test_detects_all_edit_patterns_at_document_start_middle_and_end(spark):
    rng, texts, cases = random.Random(1), [], []
    items = [
        generate_text(n, length).split()
        for n, length in enumerate([5, 12, 24, 40, 64, 100, 128] * 5)
    ]
    for item, edit_type, pattern, placement in product(
        items, range(3), ("head", "tail", "run", "spread"), range(3)
    ):
        words, n_edits = list(item), len(item) // 4
        start = {"head": 0, "tail": len(item) - n_edits}.get(
            pattern, rng.randrange(len(item) - n_edits)
        )
        for pos in reversed(
            range(3, len(item), 4)
            if pattern == "spread"
            else range(start, start + n_edits)
        ):
            words[pos : pos + 1] = [[], [f"new{pos}"], [f"new{pos}", words[pos]]][
                edit_type
            ]
        padding = generate_text(1000 + len(texts), 40).split()
        texts.append(padding[: 20 * placement] + words + padding[20 * placement :])
        cases.append((pattern, placement))

    # An item cannot match a text that lacks more than a quarter of its words.
    vocabularies = list(map(set, texts))
    pairs = product(enumerate(vocabularies), enumerate(items))
    candidates = [
        (n, m)
        for (n, vocab), (m, item) in pairs
        if 4 * sum(word not in vocab for word in item) <= len(item)
    ]
    distances = {
        (n, m, find_best_substring_match(items[m], texts[n])[0]) for n, m in candidates
    }
    expected = {
        (n, m, distance)
        for n, m, distance in distances
        if 4 * distance <= len(items[m])
    }

    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    rows = find_contamination(
        docs, create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.distance)
        for row in rows
        for match in row.matches
    }
    misses = Counter(cases[n] for n, _, _ in expected - actual)
    totals = Counter(cases[n] for n, _, _ in expected)
    assert (
        actual <= expected
        and len(expected) >= len(texts)
        and all(misses[case] <= 0.01 * totals[case] for case in totals)
    )


def test_higher_target_recall_or_edit_budget_requires_more_walks():
    assert (
        calibrate(0, 0.99, 0)
        < calibrate(0.25, 0.99, 0)
        < calibrate(0.25, 0.9999, 0)
        < calibrate(0.49, 0.9999, 0)
    )


def test_multi_block_benchmark_does_not_materialize_text_column(spark):
    items = [generate_text(10 + n, 20) for n in range(9)]
    benchmark = create_benchmark_df(spark, list(enumerate(items)))
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(1, " ".join(items))] * 2, (2, items[4])]
    )
    with mock.patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as spy:
        clean_df, matches_df = (
            job(docs, benchmark, block_bytes=500)
            for job in (drop_contaminated, find_contamination)
        )
    assert spy.call_count > 4 and not any(
        "text" in call.args[0].columns for call in spy.call_args_list
    )
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text", "source"
    ) == in_order(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        matches_df.filter("contaminated"), "doc_id", "matches.item_id"
    ) == [*[(1, [*range(9)])] * 2, (2, [4])]


def test_long_item_is_matched_over_its_full_length(spark):
    words = LONG_TEXT.split()[:4000]
    edited = ["changed" if pos % 5 == 0 else word for pos, word in enumerate(words)]
    docs = create_documents_df(
        spark, [(1, " ".join(edited)), (2, " ".join(words[:2000]))]
    )
    matches_df = find_contamination(
        docs, create_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert collect_sorted_rows(matches_df, "doc_id", "matches") == [
        (1, [(7, 800, 4000)]),
        (2, []),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = generate_text(7, 20)
    tail = " ".join(LONG_TEXT.split()[-25:])
    benchmark = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, tail), (3, None), (4, ""), (5, "?!"), (6, "ÜNÏ")],
    )
    halves = [(2, " ".join(item.split()[:10])), (3, " ".join(item.split()[10:]))]
    rows = [*EDGE_CASE_ROWS, (1, item.upper().replace(" ", ",\n")), *halves]
    docs = create_documents_df(spark, rows)
    matches_df = find_contamination(docs, benchmark)
    assert matches_df.count() == len(rows)
    assert collect_sorted_rows(
        matches_df.filter("contaminated"), "doc_id", "matches"
    ) == [
        (-2, [(6, 0, 1)]),
        (1, [(1, 0, 20)]),
        (2**40, [(None, 0, 30_000)]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == in_order(
        [row[:1] for row in rows if row[0] not in (-2, 1, 2**40)]
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_documents_or_benchmark_produce_no_matches(spark, rows, items):
    matches_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(matches_df, "contaminated") == [(False,)] * len(rows)


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    items = [
        row.text.lower() for row in read_table(spark, corpus, "benchmark").collect()
    ]
    docs = read_table(spark, corpus, "documents").collect()
    expected = [
        (row.doc_id,) for row in docs if any(item in row.text.lower() for item in items)
    ]
    flagged_df = benchmark_contamination(spark, corpus).filter("contaminated")
    assert expected and collect_sorted_rows(flagged_df, "doc_id") == sorted(expected)
