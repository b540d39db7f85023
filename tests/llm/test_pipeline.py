"""Tests for the corpus pipeline. The email address is synthetic test data."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_into_words,
)

BENCHMARK_ITEM = generate_text(99, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    clean_rows = [(n, generate_text(n, 80), "ab"[n % 2]) for n in range(10, 60)]
    dirty_rows = [
        (0, generate_text(10, 80).replace(" ", " | ### "), "a"),
        (1, "too short", "a"),
        (2, f"{generate_text(2, 40)} {BENCHMARK_ITEM}", "a"),
        (3, f"{generate_text(3, 80)} jo@example.com", "a"),
        (60, generate_text(10, 80).upper(), "a"),
    ]
    docs = create_documents_df(spark, clean_rows + dirty_rows).withColumn(
        "n_chars", F.length("text")
    )
    docs.write.parquet(str(path / "documents.parquet"))
    labels = create_df(
        spark, "doc_id bigint, quality int", [(0, 0), (3, 1), (60, 1), (10, 1)]
    )
    labels.write.parquet(str(path / "labels.parquet"))
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, folder):
    mixed_rows = run(spark, folder).collect()
    first_epoch = {row.doc_id: row.text for row in mixed_rows if row.epoch == 0}
    assert first_epoch.keys() == {3, *range(10, 60)}
    assert first_epoch[3].endswith(" [EMAIL]") and first_epoch[10] == generate_text(
        10, 80
    )
    assert abs(sum(row.n_words for row in mixed_rows) - 1.5 * (50 * 80 + 81)) <= 1
    assert all(
        (row.n_words, row.n_chars) == (len(split_into_words(row.text)), len(row.text))
        for row in mixed_rows
    )


@pytest.mark.parametrize(
    ("stage", "rows_out"),
    list(zip(dict(STAGES).values(), [4, 7, 11, 11, 7])),
    ids=list(dict(STAGES)),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, stage, rows_out
):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    result = stage(spark, docs, folder)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert [
        row["key"] for row in result.collect() if not row.asDict().get("epoch")
    ] == ["extra"] * rows_out
    assert stage(spark, create_documents_df(spark, []), folder).count() == 0
