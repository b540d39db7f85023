import random
from collections import Counter
from datetime import timedelta
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    parse_datetime,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)
from wardloom.operators import running
from wardloom.operators.numbering import highest_id, number_rows
from wardloom.operators.quantiles import compute_exact_stats
from wardloom.operators.running import (
    RunningMax,
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)

SCHEMA = "key string, time timestamp_ntz, id bigint, value bigint"
REFERENCE_AGGREGATES = {
    RunningSum: sum,
    RunningMax: lambda values: max(values, default=None),
    NearestNonNull: lambda values: values[-1] if values else None,
}


def generate_skewed_rows(count=600):
    """Generate rows with two hot keys (one null), many tied timestamps and long runs of null values."""
    rng = random.Random(7)
    timestamps = [
        None,
        *(parse_datetime("2023-09-03") + timedelta(microseconds=n) for n in range(6)),
    ]
    return [
        (
            rng.choice(["hot", None, str(rng.randrange(60))]),
            rng.choice(timestamps),
            n * 2**34,
            value,
        )
        for n in range(count)
        for value in [rng.randrange(-99, 99) if rng.random() < 0.06 else None]
    ]


@pytest.mark.parametrize("kind", REFERENCE_AGGREGATES)
def test_running_aggregates_match_reference_implementation(spark, at_any_size, kind):
    rows = generate_skewed_rows()
    variants = [
        (exclusive, backward)
        for exclusive in (False, True)
        for backward in (False, True)
    ]
    aggregates = {
        f"v{n}": kind(F.col("value"), *variant) for n, variant in enumerate(variants)
    }
    result_df = with_running_aggregates(
        create_df(spark, SCHEMA, rows), ["key"], ["time", "id"], aggregates
    )

    expected = []
    sorted_rows = sorted(
        rows,
        key=lambda row: (str(row[0]), row[1] or parse_datetime("0001-01-01"), row[2]),
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        for n, row in enumerate(group):
            window_frames = [
                group[n + exclusive :][::-1] if backward else group[: n + 1 - exclusive]
                for exclusive, backward in variants
            ]
            expected.append(
                (
                    row[2],
                    *(
                        REFERENCE_AGGREGATES[kind](
                            [r[3] for r in frame if r[3] is not None]
                        )
                        for frame in window_frames
                    ),
                )
            )
    assert collect_sorted_rows(result_df, "id", *aggregates) == sorted(expected)


def test_aggregation_pass_can_reference_previous_pass_columns(spark, as_if_huge):
    df = spark.range(500).withColumn("key", F.lit("only"))
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        {"n": RunningSum(F.lit(1))},
        {"sum": RunningSum(F.col("n"))},
    )
    assert collect_sorted_rows(result_df, "n", "sum") == [
        (n, n * (n + 1) // 2) for n in range(1, 501)
    ]


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark, as_if_huge):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key", "0 AS time"
    )
    result_df = with_running_aggregates(
        df, ["key"], ["time", "id"], {"n": RunningSum(F.lit(1))}
    )
    result_rows = result_df.select(
        "key", "n", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.n for row in result_rows if row.key == -1) == list(
        range(1, 18_001)
    )
    assert max(Counter(row.task for row in result_rows).values()) < 20_000 / 3


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (5000, False)])
def test_carry_over_strings_are_broadcast_only_within_size_limit(
    spark, limit, is_broadcast
):
    df = spark.range(300).selectExpr(
        "id", "IF(id < 290, NULL, id) AS key", "lpad(id, 1000, '0') AS text"
    )
    with mock.patch.object(running, "MAX_BROADCAST_BYTES", limit):
        aggregates = {"before": NearestNonNull(F.col("text"), exclusive=True)}
        result_df = with_running_aggregates(
            df, ["key"], ["id"], aggregates, min_slice_rows=20
        )
    assert ("BroadcastExchange" in get_executed_plan(result_df)) == is_broadcast
    assert collect_sorted_rows(result_df, "id", "before") == [
        (n, f"{n - 1:01000}" if 0 < n < 290 else None) for n in range(300)
    ]


def test_number_rows_is_dense_and_ordered_across_partitions(spark, at_any_size):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "string(id * 7919 % 3001) AS text"
    )
    numbered_df = number_rows(df, "n", ["text"], after=2**40)
    sorted_texts = sorted(str(n * 7919 % 3001) for n in range(3000))
    assert collect_sorted_rows(numbered_df, "n", "text") == list(
        enumerate(sorted_texts, start=2**40 + 1)
    )


def test_number_rows_can_skip_rows(spark, at_any_size):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 2) = 0 AS wanted")
    numbered_df = number_rows(
        df, "n", ["id"], after=highest_id("id", df, df.limit(0)), where=F.col("wanted")
    )
    assert collect_sorted_rows(numbered_df, "id", "n") == [
        (n, None if n % 3 else 300 + n // 3) for n in range(300)
    ]


def test_exact_percentiles_do_not_interpolate(spark, at_any_size):
    df = spark.range(1, 1002).selectExpr("'squares' AS key", "id * id AS value")
    df = df.union(
        create_df(
            spark,
            "key string, value bigint",
            [("pair", 1), ("pair", 3), ("pair", None)],
        )
    )
    stats_df = compute_exact_stats(df, ["key"], "value", {"p50": 50, "p90": 90})
    assert collect_sorted_rows(stats_df, "key", "count", "p50", "p90", "max") == [
        ("pair", 2, 1, 3, 3),
        ("squares", 1001, 501**2, 901**2, 1001**2),
    ]
