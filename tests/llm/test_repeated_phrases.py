import random
import re
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    split_into_words,
)
from wardloom.llm import repeated_phrases
from wardloom.llm.queries import repeated_phrase_removal
from wardloom.llm.repeated_phrases import remove_repeated_phrases
from wardloom.sql import get_equivalent_sql

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_phrase_removal(rows, window):
    first_seen, result = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_into_words(text), set()
        for pos in range(len(words) - window + 1):
            if first_seen.setdefault(
                tuple(words[pos : pos + window]), (doc_id, pos)
            ) != (doc_id, pos):
                removed.update(range(pos, pos + window))
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for pos, w in enumerate(words) if pos not in removed),
            )
        )
    return in_order(result)


@pytest.mark.parametrize(
    ("window", "crowded_anchor"), [(1, 1000), (6, 3), (20, 1000), (20, 4)]
)
def test_removal_matches_brute_force_on_overlapping_texts(
    spark, window, crowded_anchor
):
    rng = random.Random(window)
    texts = [generate_text(0, 80).split(), ["a", "b", "ab"] * 30]
    fillers = ["a", "A", "é", "ab"]
    for _ in range(150):
        spans = (
            rng.choice(texts)[rng.randrange(30) :][: rng.randrange(60)]
            for _ in range(2)
        )
        texts.append(
            [
                word
                for span in spans
                for word in span + rng.choices(fillers, k=rng.randrange(9))
            ]
        )
    rows = list(
        zip(
            rng.sample(range(-99, 999), len(texts)),
            (rng.choice([" ", "\n\t"]).join(text) for text in texts),
        )
    )
    docs = create_documents_df(spark, rows)
    with mock.patch.object(repeated_phrases, "AUTOMATON_BYTES", 2000):
        cleaned_df = remove_repeated_phrases(
            docs, window=window, shard_bytes=6000, crowded_anchor=crowded_anchor
        )
    assert collect_sorted_rows(cleaned_df, *COLUMNS) == reference_phrase_removal(
        rows, window
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (2**50, f"new {LONG_TEXT}"), (None, generate_text(-3, 30))],
        [(1, None)],
        [],
    ],
)
def test_handles_edge_case_rows(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_phrases(create_documents_df(spark, rows)), *COLUMNS
    ) == reference_phrase_removal(rows, 20)


def test_duplicates_exceeding_shard_size_are_processed_once_and_all_returned(
    spark, at_any_size
):
    base_rows = [
        (n, f"{generate_text(n % 7, 25)} {generate_text(n, 10)}") for n in range(40)
    ]
    hot_rows = [
        base_rows[3],
        (20, generate_text(5, 25)),
        (None, generate_text(1, 30)),
        (None, None),
    ]
    rows = [*base_rows, base_rows[9], *hot_rows * 200]
    with mock.patch.object(
        repeated_phrases, "_clean_in_shards", wraps=repeated_phrases._clean_in_shards
    ) as spy:
        cleaned_df = remove_repeated_phrases(
            create_documents_df(spark, rows), shard_bytes=6000
        )
    assert spy.call_args.args[0].count() == len(set(rows)) + 1
    assert cleaned_df.columns == [
        "doc_id",
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert collect_sorted_rows(cleaned_df, *COLUMNS) == reference_phrase_removal(
        rows, 20
    )


def test_phrases_do_not_cross_document_boundaries(spark):
    rows = [(1, "a b c"), (2, "x a b c y a b c"), (3, "a b"), (4, "c")]
    removed = collect_sorted_rows(
        remove_repeated_phrases(create_documents_df(spark, rows), window=3),
        "doc_id",
        "removed",
    )
    assert removed == [(1, []), (2, [(1, 4), (5, 8)]), (3, []), (4, [])]


def test_query_matches_equivalent_sql_and_shuffles_text_once(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    result = repeated_phrase_removal(spark, corpus)
    assert collect_sorted_rows(result) == sorted(
        connection.sql(get_equivalent_sql(repeated_phrase_removal)).fetchall()
    )
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_many_shards_exceed_default_partition_count_and_reuse_text_shuffle(spark):
    rows = [
        (n, f"{generate_text(n % 40, 22)} {generate_text(n, 5)}") for n in range(400)
    ]
    cleaned_df = remove_repeated_phrases(
        create_documents_df(spark, rows), shard_bytes=250
    ).select(*COLUMNS, F.spark_partition_id())
    actual = cleaned_df.collect()
    assert in_order([row[:-1] for row in actual]) == reference_phrase_removal(rows, 20)
    assert len({row[-1] for row in actual}) > 8
    assert (
        len(
            re.findall(
                r"ReusedExchange \[doc_id#\w+, text#", get_executed_plan(cleaned_df)
            )
        )
        == 2
    )
