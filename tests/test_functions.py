from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import parse_datetime, configured, create_df
from wardloom.functions import dates, money, text
from wardloom.functions.draws import KeyedRandom


def assert_function_cases(spark, func, input_types, cases):
    """Assert that ``func`` returns the expected value for each ``(*inputs, expected)`` case."""
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(input_types)
    )
    input_df = create_df(spark, schema, [case[:-1] for case in cases])
    results = input_df.select(func(*map(F.col, input_df.columns))).collect()
    assert [row[0] for row in results] == [case[-1] for case in cases]


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def any_zone(request, spark):
    """Set the session time zone. America/Sao_Paulo has a DST gap from 00:00 to 01:00 on 2018-11-04."""
    with configured(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_whole_days_truncates_toward_zero(spark, any_zone):
    cases = [
        (parse_datetime("2023-01-01 23:00"), parse_datetime("2023-01-02 01:00"), 0),
        (parse_datetime("2023-01-01 08:00"), parse_datetime("2023-02-15 07:00"), 44),
        (parse_datetime("2018-11-04 00:30"), parse_datetime("2018-11-05 00:30"), 1),
        (
            parse_datetime("2023-01-03 00:00"),
            parse_datetime("2023-01-01 00:00:00.000001"),
            -1,
        ),
        (None, parse_datetime("2023-01-01"), None),
    ]
    assert_function_cases(spark, dates.whole_days, ["timestamp_ntz"] * 2, cases)


def test_completed_years(spark, any_zone):
    cases = [
        (date(2004, 2, 29), date(2022, 2, 28), 17),
        (date(2004, 2, 29), date(2022, 3, 1), 18),
        (date(2018, 11, 4), date(2019, 11, 4), 1),
        (date(2024, 10, 31), date(2023, 11, 1), 0),
        (date(2024, 11, 1), date(2023, 11, 1), -1),
    ]
    assert_function_cases(spark, dates.completed_years, ["date"] * 2, cases)


def test_hour_and_day_boundaries_ignore_session_time_zone(spark, any_zone):
    assert_function_cases(
        spark,
        dates.hour_start,
        ["timestamp_ntz"],
        [(parse_datetime("2018-11-04 00:59:59.9"), parse_datetime("2018-11-04 00:00"))],
    )
    cases = [
        (parse_datetime("2018-11-04"), date(2018, 11, 4)),
        (parse_datetime("2018-11-04 00:00:00.000001"), date(2018, 11, 5)),
    ]
    assert_function_cases(spark, dates.first_midnight_from, ["timestamp_ntz"], cases)
    assert spark.range(1).select(
        dates.timestamp(parse_datetime("2018-11-04 00:30"))
    ).first()[0] == parse_datetime("2018-11-04 00:30")


def test_timestamp_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="zone"):
        dates.timestamp(parse_datetime("2023-01-01 00:00+01:00"))


def test_month_names(spark):
    assert_function_cases(
        spark, dates.month_name, ["int"], [(1, "January"), (12, "December")]
    )
    assert_function_cases(
        spark, lambda month: dates.month_name(month, "es"), ["int"], [(9, "Septiembre")]
    )


def test_format_money(spark):
    cases = [
        ("0", "$.00"),
        ("0.50", "$.50"),
        ("-0.50", "$-.50"),
        ("10.05", "$10.05"),
        ("1234567.80", "$1,234,567.80"),
    ]
    cases.append(("-123456789012345678901.23", "$-123,456,789,012,345,678,901.23"))
    assert_function_cases(
        spark,
        money.format_money,
        ["decimal(38,2)"],
        [(Decimal(amount), expected) for amount, expected in cases],
    )


def test_decimal_products_are_exact_and_round_half_away_from_zero(spark):
    cases = [
        (Decimal("100.10"), Decimal("105.11")),
        (Decimal("-100.10"), Decimal("-105.11")),
    ]
    assert_function_cases(
        spark,
        lambda rate: money.round_to_cents(rate * money.decimal_literal(1.05)),
        ["decimal(10,2)"],
        cases,
    )


def test_email_domain(spark):
    cases = [
        ("a@b@c", "b@c"),
        ("a@", ""),
        ("😀@X\n y", "X\n y"),
        ("none", None),
        (None, None),
    ]
    assert_function_cases(spark, text.email_domain, ["string"], cases)


def test_words_extracts_tokens_of_letters_and_combining_marks(spark):
    cases = [
        ("Fiebre,2ÚLCERA\ncafé_x", ["fiebre", "úlcera", "café", "x"]),
        ("", []),
        ("1 😀", []),
    ]
    assert_function_cases(spark, text.words, ["string"], cases)


def test_case_folding_trims_only_ascii_spaces(spark):
    assert_function_cases(
        spark,
        text.folded,
        ["string"],
        [("  ÁNA MARÍA ", "ána maría"), ("\tAna ", "\tana ")],
    )


def test_full_name_propagates_null(spark):
    assert_function_cases(
        spark, text.full_name, ["string"] * 2, [("A ", "B", "A  B"), ("A", None, None)]
    )


@pytest.mark.parametrize("digits", [1, 3, 4])
def test_distinct_numbers_form_pseudorandom_permutation(spark, digits):
    number_col = KeyedRandom(F.col("id"), 5).distinct_number("n", digits)
    numbers = [row[0] for row in spark.range(10**digits).select(number_col).collect()]
    assert sorted(numbers) == list(range(10**digits))
    assert digits == 1 or len({b - a for a, b in zip(numbers, numbers[1:])}) > 100


def test_random_streams_with_different_names_are_independent(spark):
    rng = KeyedRandom(F.col("id"), 0)
    pair_counts = (
        spark.range(40_000)
        .groupBy(rng.integer("a", 1, 4), rng.integer("b", 1, 4))
        .count()
        .collect()
    )
    assert len(pair_counts) == 16
    assert all(abs(row["count"] - 2500) < 250 for row in pair_counts)
