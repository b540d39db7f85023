from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import configured, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    split_into_words,
)
from wardloom.llm.mixing import mix_sources, plan_mix
from wardloom.llm.queries import source_mix_plan
from wardloom.llm.rows import sampling_key

SOURCES = ["a"] * 5 + ["B", "b", "😀", "\N{FULLWIDTH LATIN SMALL LETTER Z}", None]
ROWS = (
    EDGE_CASE_ROWS
    + [(n, generate_text(n, 7 * n % 300), SOURCES[n % 10]) for n in range(300)]
    + [(999, "", "wordless")]
)
MIX_OPTIONS = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)), [5, 2, 1] * len(sizes)
        )
    )
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_each_source_meets_its_target_regardless_of_partitioning(spark):
    plan_df = plan_mix(create_documents_df(spark, ROWS), **MIX_OPTIONS)
    rows = plan_df.collect()
    targets = reference_targets(ROWS)
    assert in_order([(row.doc_id, row.size) for row in rows]) == in_order(
        [(doc_id, len(split_into_words(text))) for doc_id, text, _ in ROWS]
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_sorted_rows(
            plan_mix(
                create_documents_df(spark, ROWS[::-1]).repartition(3), **MIX_OPTIONS
            )
        ) == in_order(rows)
    assert not any(
        keyword in plan_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_mix_repeats_full_epochs_and_truncates_last_text_at_word_boundary(spark):
    text = f"\n {LONG_TEXT}"
    mixed_df = mix_sources(
        create_documents_df(spark, [(1, text, None), (2, "left out", "x")]),
        {None: 1},
        share=1.5,
        max_epochs=2,
    )
    assert collect_sorted_rows(mixed_df, "epoch", "n_words", "text", "size") == [
        (0, 30_000, text, "extra"),
        (1, 15_003, "\n " + " ".join(LONG_TEXT.split()[:15_003]), "extra"),
    ]


def test_plan_and_mix_match_sort_and_running_sum_reference(spark, tmp_path):
    rows = [*ROWS, *[(5000, generate_text(5000, 10), "zz copies")] * 900]
    docs = create_documents_df(spark, rows).withColumns(
        {"epoch": F.lit("replaced"), "n_words": F.lit("replaced")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sorted_rows = sorted(
        docs.select(sampling_key(0), "doc_id", "text", "source").collect(),
        key=lambda row: row[0],
    )
    expected = []
    for source, target in reference_targets(rows).items():
        doc_sizes = [
            (row.doc_id, len(split_into_words(row.text)))
            for row in sorted_rows
            if row.source == source
        ]
        epochs, remaining = divmod(
            int(target + 0.5), max(sum(size for _, size in doc_sizes), 1)
        )
        for doc_id, size in doc_sizes:
            expected.append((doc_id, [size] * epochs + [min(size, max(remaining, 0))]))
            remaining -= size
    plan_df = source_mix_plan(spark, str(tmp_path))
    assert collect_sorted_rows(plan_df, "doc_id", "taken") == in_order(
        [(doc_id, sum(word_counts)) for doc_id, word_counts in expected]
    )
    by_epoch = [
        (doc_id, epoch, n_words)
        for doc_id, word_counts in expected
        for epoch, n_words in enumerate(word_counts)
        if n_words
    ]
    assert collect_sorted_rows(
        mix_sources(docs, **MIX_OPTIONS), "doc_id", "epoch", "n_words"
    ) == in_order(by_epoch)


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    mixed_df = mix_sources(
        create_documents_df(spark, [(1, "a b c d", "only")] * 5), [1], share=0.5
    )
    assert collect_sorted_rows(mixed_df, "text") == [
        ("a b",),
        ("a b c d",),
        ("a b c d",),
    ]


def test_different_seeds_sample_different_documents(spark):
    docs = create_documents_df(spark, [(n, "word", "only") for n in range(200)])
    first, second = (
        set(plan_mix(docs, [1], share=0.5, seed=seed).filter("taken = 1").collect())
        for seed in (0, 1)
    )
    assert len(first) == len(second) == 100 and 30 < len(first & second) < 70


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_gets_zero_allocation(spark, rows):
    assert collect_sorted_rows(
        plan_mix(create_documents_df(spark, rows), **MIX_OPTIONS), "target", "taken"
    ) == [(0, 0)] * len(rows)
