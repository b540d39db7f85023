from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import parse_datetime, create_df, collect_sorted_rows
from wardloom.functions.dates import timestamp
from wardloom.operators import changes
from wardloom.schema import APPOINTMENTS, DOCTORS, ROOMS

ROOM_VALUES_SCHEMA = "room_number string, room_type string, daily_rate decimal(10,2)"


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (None, 5), (9, 9)])
    swapped_df = changes.update(df, F.col("a") < 5, {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (9, 9)]


def test_delete_keeps_rows_whose_condition_is_null(spark):
    assert collect_sorted_rows(
        changes.delete(create_df(spark, "a int", [(1,), (None,), (9,)]), F.col("a") < 5)
    ) == [(None,), (9,)]


def test_duplicate_keys_match_each_row_once(spark):
    df = create_df(spark, "k int, v int", [(1, 1), (2, 1), (None, 1)])
    keys_df = create_df(spark, "k int", [(1,), (1,), (None,)])
    incremented_df = changes.update_matching(
        df, keys_df, F.lit(True), {"v": F.col("v") + 1}
    )
    assert collect_sorted_rows(incremented_df) == [(None, 1), (1, 2), (2, 1)]
    assert collect_sorted_rows(changes.delete_matching(df, keys_df, F.lit(True))) == [
        (None, 1),
        (2, 1),
    ]


def test_update_from_can_set_null_and_ignores_unmatched_keys(spark):
    df = create_df(spark, "k int, v int", [(1, 1), (2, 2)])
    updates_df = create_df(spark, "k int, v int", [(1, None), (3, 3)])
    assert collect_sorted_rows(changes.update_from(df, updates_df, "k")) == [
        (1, None),
        (2, 2),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    now = timestamp(parse_datetime("2023-05-06 07:08"))
    missing_columns_df = spark.range(1)
    explicit_null_df = create_df(spark, "status string", [(None,)])
    assert collect_sorted_rows(
        changes.fill_defaults(missing_columns_df, APPOINTMENTS, now),
        "status",
        "date_time",
    ) == [("Programada", None)]
    assert collect_sorted_rows(
        changes.fill_defaults(missing_columns_df, DOCTORS, now), "hire_date"
    ) == [(date(2023, 5, 6),)]
    assert collect_sorted_rows(
        changes.fill_defaults(explicit_null_df, APPOINTMENTS, now), "status"
    ) == [(None,)]


rooms_by_number = st.dictionaries(
    st.sampled_from(["a", "A", "a ", "", "b"]),
    st.tuples(
        st.sampled_from(["UCI", "General", None]),
        st.sampled_from([Decimal("0.00"), Decimal("1.50")]),
    ),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(stored=rooms_by_number, incoming=rooms_by_number)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, incoming):
    ids = {number: 10 * position for position, number in enumerate(stored, start=1)}
    stored_df = create_df(
        spark,
        f"room_id bigint, {ROOM_VALUES_SCHEMA}",
        [(ids[n], n, *values) for n, values in stored.items()],
    )
    batch_df = create_df(
        spark,
        ROOM_VALUES_SCHEMA,
        [(number, *values) for number, values in incoming.items()],
    )
    ids |= {
        n: key
        for key, n in enumerate(
            sorted(incoming.keys() - ids.keys()), start=10 * len(stored) + 1
        )
    }
    expected = sorted(
        (ids[number], number, *values) for number, values in (stored | incoming).items()
    )

    expected_outcomes = dict.fromkeys(stored, "untouched") | {
        n: (
            "inserted"
            if n not in stored
            else "confirmed" if stored[n] == new_values else "changed"
        )
        for n, new_values in incoming.items()
    }

    upserted_df = changes.upsert(stored_df, batch_df, ROOMS, on="room_number")
    assert collect_sorted_rows(upserted_df) == [
        (*row, expected_outcomes[row[1]]) for row in expected
    ]
    assert (
        collect_sorted_rows(
            changes.upsert(upserted_df, batch_df, ROOMS, on="room_number"),
            *ROOMS.columns,
        )
        == expected
    )
