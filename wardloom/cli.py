"""Command-line interface: ``python -m wardloom JOB SOURCE [--target FOLDER] [options]``.

Each job's options and help text are generated from its signature and docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from wardloom.catalog import JOBS
from wardloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardloom").setLevel(logging.INFO)
    result = run(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    hints = typing.get_type_hints(job)
    job_kwargs = {name: value for name, value in vars(args).items() if name in hints}
    return job(
        spark,
        **{
            k: dict(v) if typing.get_origin(hints[k]) is Mapping else v
            for k, v in job_kwargs.items()
        },
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardloom",
        description="Data jobs for a hospital network, on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    hints = typing.get_type_hints(job)
    parser.add_argument("source", help="the folder to read")
    if "target" in parameters:
        parser.add_argument(
            "--target",
            help="the folder to publish to (default: a new one in spark.checkpoint.dir)",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_get_argparse_kwargs(hints[name]),
            )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show (default: 20)",
    )


def _get_argparse_kwargs(hint: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type hint.

    Sequences take space-separated values, mappings take ``key=value`` pairs, and tuples take ``a,b,c``.
    """
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin in (types.UnionType, typing.Union):
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {**_get_argparse_kwargs(type_args[0]), "nargs": "+"}
    if origin is Mapping:
        return {"type": _make_tuple_parser(type_args, "="), "nargs": "+"}
    if origin is tuple:
        return {"type": _make_tuple_parser(type_args, ",")}
    return {
        "type": {
            datetime: wall_clock_time,
            date: date.fromisoformat,
            Decimal: decimal,
        }.get(hint, hint)
    }


def _make_tuple_parser(
    field_types: Sequence[type], separator: str
) -> Callable[[str], tuple]:
    def parse_field(hint: type, text: str) -> object:
        kwargs = _get_argparse_kwargs(hint)
        return (
            list(map(kwargs["type"], text.split()))
            if "nargs" in kwargs
            else kwargs["type"](text)
        )

    def compound(text: str) -> tuple:
        return tuple(
            parse_field(hint, value)
            for hint, value in zip(field_types, text.split(separator), strict=True)
        )

    return compound


def wall_clock_time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None
