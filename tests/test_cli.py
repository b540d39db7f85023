from decimal import Decimal

import pytest

from tests.helpers import parse_datetime, collect_sorted_rows, write_database
from wardloom import cli
from wardloom.catalog import JOBS


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser()


def test_every_job_has_help(parser, capsys):
    for arguments in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "busiest first" in capsys.readouterr().out


def test_options_are_typed_and_omitted_options_use_job_defaults(parser):
    options = parser.parse_args(
        ["cancel_for_icu_patients", "db", "--as-of", "2024-03-31T10:00"]
    )
    assert (
        options.as_of == parse_datetime("2024-03-31 10:00") and "months" not in options
    )


@pytest.mark.parametrize(
    "arguments",
    ["reprice_rooms db --factors UCI=much", "insert_rooms db --rooms N-1,UCI"],
)
def test_invalid_option_values_are_usage_errors(parser, arguments):
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(arguments.split())


def test_jobs_can_be_chained_through_target_database(spark, tmp_path, target, capsys):
    source = write_database(tmp_path / "source")
    output = str(tmp_path / "output")
    cli.main(
        [
            "insert_rooms",
            source,
            "--target",
            target,
            "--rooms",
            "N-1,UCI,100",
            "N-2,General,10.5",
        ]
    )
    assert "N-2" in capsys.readouterr().out
    cli.main(
        [
            "reprice_rooms",
            target,
            "--target",
            target,
            "--factors",
            "UCI=2",
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output), "daily_rate") == [
        (Decimal("11.03"),),
        (Decimal("200.00"),),
    ]
