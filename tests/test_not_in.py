import random
import re
from unittest import mock

import pytest

from tests.helpers import (
    create_df,
    get_executed_plan,
    collect_sorted_rows,
    executed_plans,
    write_database,
)
from wardloom.operators import sets
from wardloom.operators.sets import not_in
from wardloom.plans.quality.staged import certainly_new_patients


def reference_not_in(rows, subquery_rows):
    def has_non_null_mismatch(row, subquery_row):
        return any(
            None not in (left, right) and left != right
            for left, right in zip(row[1:], subquery_row)
        )

    return [
        row
        for row in rows
        if all(
            has_non_null_mismatch(row, subquery_row) for subquery_row in subquery_rows
        )
    ]


@pytest.mark.parametrize(
    ("subquery", "kept"),
    [([], [1, 2, 3, 4]), ([5], [2]), ([5, 5, 7], [2]), ([None], []), ([7, None], [])],
)
def test_single_column_follows_three_valued_logic(spark, at_any_size, subquery, kept):
    df = create_df(spark, "id int, key bigint", [(1, 5), (2, 6), (3, None), (4, 5)])
    subquery_df = create_df(spark, "other int", [(value,) for value in subquery])
    assert collect_sorted_rows(not_in(df, ["key"], subquery_df), "id") == [
        (row_id,) for row_id in kept
    ]
    assert collect_sorted_rows(df.filter(~df.key.isin(subquery_df)), "id") == [
        (row_id,) for row_id in kept
    ]
    assert not_in(df.limit(0), ["key"], subquery_df).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_multi_column_matches_brute_force_without_broadcast(spark, as_if_huge, seed):
    rng = random.Random(seed)

    def generate_key(null_rate):
        return tuple(
            None if rng.random() < null_rate else rng.choice(domain)
            for domain in (range(9), "abcdef", "xyz")
        )

    rows = [
        (row_id, *(generate_key(0.2) if row_id % 3 else (1, "a", None)))
        for row_id in range(300)
    ]
    subquery_rows = [generate_key(0.1 * seed) for _ in range(15)]
    with executed_plans(spark) as plans:
        df = create_df(spark, "id int, a int, b string, c string", rows)
        subquery_schema = "x bigint, y string, z string"
        result_df = not_in(
            df, ["a", "b", "c"], create_df(spark, subquery_schema, subquery_rows)
        )
    assert collect_sorted_rows(result_df) == reference_not_in(rows, subquery_rows) != []
    assert not any(
        "Broadcast" in plan or "Cartesian" in plan
        for plan in [*plans, get_executed_plan(result_df)]
    )


def test_patients_are_not_broadcast_despite_small_file_size(spark, tmp_path):
    # These patients are synthetic test data.
    def make_patient(last_name, gender, email, **ids):
        return {"last_name": last_name, "gender": gender, "email": email, **ids}

    existing_rows = [
        make_patient("Alba", "F", "alba@example.com", patient_id=1),
        make_patient("Bosc", "M", None, patient_id=2),
    ]
    staged_rows = [
        make_patient("Alba", None, "alba@example.com", row_id=1),
        make_patient("Alba", "F", "other@example.com", row_id=2),
        make_patient(None, "M", "bosc@example.com", row_id=3),
        make_patient("Cruz", "M", None, row_id=4),
    ]
    with executed_plans(spark) as plans:
        result_df = certainly_new_patients(
            spark,
            write_database(
                tmp_path, patients=existing_rows, staged_patients=staged_rows
            ),
        )
        assert collect_sorted_rows(result_df, "row_id") == [(2,), (4,)]
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", "\n".join(plans))
    assert all("HashAggregate(keys=[_word" in node for node in broadcast_inputs)


def test_rare_null_patterns_do_not_inflate_join_key_count(spark):
    rows = [
        (1, 1, 1, 1),
        (2, None, 2, 2),
        (3, 3, None, 4),
        (4, 5, 5, None),
        (5, None, None, -1),
    ]
    subquery_df = spark.range(2000).selectExpr("id AS x", "id AS y", "id AS z")
    with mock.patch.object(sets, "lookup", wraps=sets.lookup) as lookup_spy:
        result_df = not_in(
            create_df(spark, "id int, a int, b int, c int", rows),
            ["a", "b", "c"],
            subquery_df,
        )
    assert collect_sorted_rows(result_df, "id") == [(3,), (5,)]
    assert lookup_spy.call_args_list[0].args[1]["_key"].count() < 20


@pytest.mark.parametrize("words", [1, 32, 2**18])
def test_result_is_independent_of_filter_size(spark, monkeypatch, words):
    monkeypatch.setattr(sets, "FILTER_WORDS", words)
    rng = random.Random(1)

    def generate_key(null_rate):
        return tuple(
            None if rng.random() < null_rate else rng.choice(domain)
            for domain in (range(30), "abcdef", "xyz")
        )

    rows = [(row_id, *generate_key(0.2)) for row_id in range(400)]
    subquery_rows = [generate_key(0.1) for _ in range(40)] * 2
    df = create_df(spark, "id int, a int, b string, c string", rows)
    subquery_schema = "x bigint, y string, z string"
    assert (
        collect_sorted_rows(
            not_in(
                df, ["a", "b", "c"], create_df(spark, subquery_schema, subquery_rows)
            )
        )
        == reference_not_in(rows, subquery_rows)
        != []
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [("1", "1D"), ("0D", "-0D"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_equal_values_match_regardless_of_representation(spark, ours, theirs):
    df = spark.range(3).selectExpr("id", f"{ours} AS a", "nullif(id, 0) AS b")
    subquery_df = spark.range(1, 2).selectExpr(f"{theirs} AS x", "id AS y")
    assert collect_sorted_rows(not_in(df, ["a", "b"], subquery_df), "id") == [(2,)]
