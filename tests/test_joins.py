import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from wardloom.operators.joins import lookup
from wardloom.operators.sets import difference, intersection, same_rows
from wardloom.operators.temporal import asof_join


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have join key 7 and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, at_any_size, facts, how):
    lookup_rows = [
        (7, "a"),
        (7, "b"),
        (None, "c"),
        *((key, "d") for key in range(10, 900)),
    ]
    lookup_df = create_df(spark, "key int, label string", lookup_rows)
    assert collect_sorted_rows(
        lookup(facts, {"key": lookup_df}, how)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_lookup_avoids_partition_skew_when_joining_aggregate(spark, as_if_huge, facts):
    joined_df = lookup(facts, {"key": facts.groupBy("key").count()}, "left")
    partition_sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 6000 / 4


def test_set_operations_match_builtins(spark):
    left_df = create_df(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (None, None), (2, None), (3, "y")],
    )
    right_df = create_df(spark, "c int, d string", [(1, "x"), (None, None), (3, "Y")])
    assert collect_sorted_rows(intersection(left_df, right_df)) == collect_sorted_rows(
        left_df.intersect(right_df)
    )
    assert collect_sorted_rows(difference(left_df, right_df)) == collect_sorted_rows(
        left_df.subtract(right_df)
    )


@pytest.mark.parametrize(
    ("other", "equal"),
    [
        ([(2, 2), (1, None), (2, 2)], True),
        ([(None, 1), (2, 2), (2, 2)], False),
        ([(1, None), (1, None), (2, 2)], False),
        ([(1, None)], False),
        ([], False),
    ],
)
def test_same_rows_ignores_only_row_order(spark, other, equal):
    df = create_df(spark, "a int, b int", [(1, None), (2, 2), (2, 2)])
    assert same_rows(df, create_df(spark, "a int, b int", other)) is equal


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force_search(spark, as_if_huge, forward, strict):
    rng = random.Random(3)
    rows, history_rows = (
        [
            (row_id, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(12)]))
            for row_id in range(-5, id_limit)
        ]
        for id_limit in (150, 60)
    )
    joined_df = asof_join(
        create_df(spark, "id bigint, key int, time int", rows),
        create_df(spark, "entry bigint, key int, since int", history_rows),
        "key",
        row_id="id",
        row_time="time",
        history_time="since",
        preference=F.col("entry"),
        values=["entry"],
        forward=forward,
        strict=strict,
    )

    def find_expected_entry(key, row_time):
        if key is None or row_time is None:
            return None
        candidates = [
            (entry_id, entry_time)
            for entry_id, entry_key, entry_time in history_rows
            if entry_key == key and entry_time is not None
        ]
        time_deltas = [
            (entry_time - row_time if forward else row_time - entry_time, entry_id)
            for entry_id, entry_time in candidates
        ]
        return max(
            ((-delta, entry_id) for delta, entry_id in time_deltas if delta >= strict),
            default=(0, None),
        )[1]

    assert collect_sorted_rows(joined_df, "id", "entry") == [
        (row_id, find_expected_entry(key, row_time)) for row_id, key, row_time in rows
    ]
