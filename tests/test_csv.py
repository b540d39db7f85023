"""Tests for CSV parsing, reading and writing. All malformed records are synthetic."""

import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    parse_datetime,
    configured,
    executed_plans,
    create_df,
    collect_sorted_rows,
    get_scan_split_conf,
)
from wardloom.schema import DATE, FLAG, ID, MONEY, TEXT, TIMESTAMP, Field
from wardloom.sources import records as record_reader
from wardloom.sources.csv import parse_records, read_csv, write_csv
from wardloom.sources.records import read_records, compute_split_offsets

MALFORMED = object()
ID_AND_TEXT = [Field("id", ID), Field("text", TEXT)]

PARSING_CASES = {
    TEXT: {
        "NULL": None,
        '"NULL"': "NULL",
        "null": "null",
        "": "",
        '""': "",
        " a\\": " a\\",
        '"a,""b"""': 'a,"b"',
    }
    | dict.fromkeys(
        ['a"b', '"a', '"a"b', ' "a"', '"a""', "a,b", '"a\nb"', "a\r"], MALFORMED
    ),
    ID: {"-007": -7, '"5"': 5, "9223372036854775807": 2**63 - 1, "NULL": None}
    | dict.fromkeys(
        ["", '"NULL"', "+1", "1 ", "1.0", "1e3", "٣", "9223372036854775808", "1 "],
        MALFORMED,
    ),
    MONEY: {
        "1": Decimal("1.00"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" * 60: Decimal("1.00"),
    }
    | dict.fromkeys(["1.", ".5", "1e2", "NaN"], MALFORMED),
    FLAG: {"True": True, "False": False} | dict.fromkeys(["true", "1", "t"], MALFORMED),
    DATE: {"0001-01-01": date(1, 1, 1), "2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(
        ["0000-01-01", "2023-02-29", "2023-1-1", "2023-01-01 00:00:00"], MALFORMED
    ),
    TIMESTAMP: {
        "2023-01-01 23:59:59.000001": parse_datetime("2023-01-01 23:59:59.000001")
    }
    | dict.fromkeys(
        [
            "2023-01-01",
            "2023-01-01 24:00:00",
            "2023-01-01 00:00:60",
            "2023-01-01 00:00:00Z",
        ],
        MALFORMED,
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES, ids=lambda kind: kind.simpleString())
def test_parses_field_values_by_data_type(spark, kind):
    records_df = create_df(
        spark, "csv_line string", [(raw_value,) for raw_value in PARSING_CASES[kind]]
    )
    parsed_rows = parse_records(records_df, [Field("value", kind)]).collect()
    assert {
        row.csv_line: MALFORMED if row.reason else row.value for row in parsed_rows
    } == PARSING_CASES[kind]


def test_reason_column_identifies_parse_error(spark):
    errors = {"1,a\n": "line_break", '1,"a': "quoting", "1": "field_count", "x,a": "id"}
    parsed_df = parse_records(
        create_df(spark, "csv_line string", [(line,) for line in errors]), ID_AND_TEXT
    )
    assert dict(collect_sorted_rows(parsed_df, "csv_line", "reason")) == {
        line: f"malformed:{error}" for line, error in errors.items()
    }


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(st.sampled_from(',"\r\n\\ NUL\x00﻿ñ😀')), min_size=30)
)
@example(
    [None, "", "NULL", '"NULL"', "\n", "\r", "a\n2,b\n", '"' * 50_000, "a,\n" * 20_000]
)
def test_text_round_trips_across_file_splits(spark, tmp_path_factory, texts):
    csv_dir = str(tmp_path_factory.mktemp("csv") / "table")
    rows = list(enumerate(texts))
    write_csv(
        create_df(spark, "id bigint, text string", rows).coalesce(2),
        ID_AND_TEXT,
        csv_dir,
    )
    total_bytes = sum(file.stat().st_size for file in Path(csv_dir).glob("part-*"))
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": str(total_bytes // 9 + 1)}
    ):
        assert collect_sorted_rows(
            read_csv(spark, ID_AND_TEXT, csv_dir), "id", "text", "reason"
        ) == [(*row, None) for row in rows]


def test_write_csv_uses_expected_dialect(spark, tmp_path):
    fields = [
        Field(name, data_type)
        for name, data_type in zip("abcde", [FLAG, MONEY, DATE, TIMESTAMP, TEXT])
    ]
    row = (
        False,
        Decimal("0.50"),
        date(987, 1, 2),
        parse_datetime("2023-01-02 03:04:05.000060"),
        "NULL",
    )
    df = create_df(
        spark,
        "a boolean, b decimal(10,2), c date, d timestamp_ntz, e string",
        [row, (None,) * 5],
    )
    write_csv(df.coalesce(1), fields, str(tmp_path / "out"))
    csv_text = next((tmp_path / "out").glob("part-*")).read_text()
    assert (
        csv_text
        == 'False,0.50,0987-01-02,2023-01-02 03:04:05.00006,"NULL"\nNULL,NULL,NULL,NULL,NULL\n'
    )


def test_read_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'1,a\r\n2,"b\r\nc"\r\n')
    assert collect_sorted_rows(
        read_csv(spark, ID_AND_TEXT, str(tmp_path)), "id", "text"
    ) == [(1, "a"), (2, "b\r\nc")]


def test_large_multiline_file_is_read_by_multiple_tasks(spark, at_any_size, tmp_path):
    rows = [(n, "a\n" * (n % 50 == 0) * 70) for n in range(1000)]
    (tmp_path / "one.csv").write_text(
        "".join(f'{key},"{text}"\n' for key, text in rows)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = (
            read_csv(spark, ID_AND_TEXT, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted((record.id, record.text) for record in records) == rows
    assert len({record.task for record in records if not record.text}) > 4


def read_text_lines(spark, input_dir):
    return spark.read.text(str(input_dir), lineSep="\n")


def reference_records(text):
    """Read the lines sequentially and return each record's starting line number and text."""
    records, in_quotes = [], False
    for line_number, line in enumerate(text.removesuffix("\n").split("\n"), start=1):
        if not in_quotes:
            records.append((line_number, []))
        records[-1][1].append(line)
        in_quotes ^= line.count('"') % 2
    return [(line_number, "\n".join(lines)) for line_number, lines in records]


@pytest.mark.parametrize(
    ("n_splits", "batch_rows", "limits"),
    [
        (1, 1000, {}),
        (48, 3, {}),
        (7, 2, {"MAX_HELD_BYTES": 0}),
        (20, 7, {"MAX_BROADCAST_SPLITS": 0}),
    ],
)
def test_record_boundaries_match_sequential_reader(
    spark, tmp_path, n_splits, batch_rows, limits
):
    rng, expected = random.Random(n_splits), []
    valid_records = [
        "a,b",
        "",
        '"x\ny",z',
        '"\n\n1,2\n""q""\n"',
        '"p\r\n","\nq"\r',
        '"' + "long\n" * 40 + '"',
    ]
    fragments = [*valid_records * 9, '"', 'a"b']
    for name in "abc":
        text = "\n".join(rng.choices(fragments, k=50)) + rng.choice(["\n", "end"])
        (tmp_path / name).write_text(text, newline="")
        for record_number, (line_number, record) in enumerate(
            reference_records(text), start=1
        ):
            is_valid = re.fullmatch(
                r'(("([^"]|"")*"|[^,"\r\n]*),)*', record.removesuffix("\r") + ","
            )
            expected.append(
                (
                    name,
                    record_number,
                    line_number,
                    record if is_valid else record.partition("\n")[0],
                    bool(is_valid),
                )
            )

    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with configured(spark, get_scan_split_conf(n_splits) | batch_conf), mock.patch.dict(
        vars(record_reader), limits
    ):
        records_df = read_records(read_text_lines(spark, tmp_path))
    files_df = records_df.selectExpr("file", "right(file, 1) AS name").distinct()
    with_offsets_df = records_df.join(
        compute_split_offsets(records_df, files_df, "name"), ["file", "split"]
    )
    actual = collect_sorted_rows(
        with_offsets_df.selectExpr("name", "before + nth_in_split", "line", "csv_line")
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, text), (*_, expected_text, is_valid) in zip(actual, expected):
        assert (text if is_valid else text.partition("\n")[0]) == expected_text


@pytest.mark.parametrize("n_splits", [4, 16])
def test_only_records_crossing_split_boundaries_are_shuffled(spark, tmp_path, n_splits):
    (tmp_path / "one.csv").write_text(
        "".join(f'{key:05},"a\nb\nc"\n' for key in range(30_000))
    )
    with configured(spark, get_scan_split_conf(n_splits)), executed_plans(
        spark
    ) as plans:
        with mock.patch.object(
            record_reader, "_gathered", wraps=record_reader._gathered
        ) as gather_spy:
            assert read_records(read_text_lines(spark, tmp_path)).count() == 30_000
    assert 0 < gather_spy.call_args.args[0].count() <= 2 * (n_splits - 1)
    (line_merge_plan,) = [plan for plan in plans if "join_continued_lines" in plan]
    assert "partitioning" not in line_merge_plan


def test_detects_split_boundary_changes_between_scans(spark, tmp_path):
    (tmp_path / "one.csv").write_text(text := '1,"a\nb"\n2,c\n' * 200)
    number_lines = record_reader._numbered
    partition_counts = iter([5, 5])

    def simulate_executor_loss(*args):
        spark.conf.set("spark.sql.files.minPartitionNum", next(partition_counts))
        return number_lines(*args)

    with configured(spark, get_scan_split_conf(8)):
        with mock.patch.object(record_reader, "_numbered", simulate_executor_loss):
            assert collect_sorted_rows(
                read_records(read_text_lines(spark, tmp_path)), "line", "csv_line"
            ) == reference_records(text)


@pytest.mark.parametrize(
    "ending", ["", '4,d"e\n'], ids=["never_closed", "closed_by_another"]
)
def test_unbalanced_quote_yields_one_malformed_record_without_merging_remaining_lines(
    spark, tmp_path, ending
):
    (tmp_path / "stray.csv").write_text('1,a\n2,"b\n' + "3,c\n" * 2000 + ending)
    with configured(spark, get_scan_split_conf(8)):
        records = collect_sorted_rows(
            read_csv(spark, ID_AND_TEXT, str(tmp_path)), "csv_line", "reason"
        )
    assert records == [("1,a", None), ('2,"b', "malformed:quoting")]
