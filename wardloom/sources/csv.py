"""Read and write the CSV dialect used for deliveries and exports.

Files are UTF-8 with no header. A field either contains no comma or double quote, or is fully enclosed in double quotes
with embedded quotes escaped as ``""``. Only unquoted ``NULL`` is null: ``"NULL"`` is the literal string and an empty
field is the empty string. Whitespace is not trimmed and backslash is not an escape character.

Spark's CSV source cannot distinguish those three values, and it accepts invalid quoting and loosely formatted numbers
and dates. Records therefore go through the text source and are split and cast with native expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.schema import DATE, FLAG, ID, MONEY, TEXT, TIMESTAMP, Field
from wardloom.sources.records import RECORD_COLUMN, has_odd_quotes, read_records

_RECORDS_PER_FILE = 2_000_000
_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_UNQUOTED_CELL = """IF(startswith(cell, '"'), replace(substr(cell, 2, char_length(cell) - 2), '""', '"'), cell)"""
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
# Required format for each field type. The subsequent cast rejects invalid dates and IDs that overflow 64 bits.
_TYPE_PATTERNS = {
    ID: r"-?\d+",
    MONEY: r"-?\d+(\.\d+)?",
    FLAG: r"(True|False)",
    DATE: _DAY,
    TIMESTAMP: _DAY + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
}
# Amounts are parsed into a type wider than their storage type and clamped to its range, so that an oversized amount
# reaches validation as out of range instead of being reported as malformed.
_WIDE_MONEY = "decimal(18,2)"
_LARGEST_WIDE_MONEY = "9999999999999999.99"


def has_line_break() -> Column:
    return F.col(RECORD_COLUMN).contains("\n") | F.col(RECORD_COLUMN).contains("\r")


def parse_records(
    records: DataFrame, fields: Sequence[Field], *, multiline: bool = False
) -> DataFrame:
    """Parse the ``csv_line`` column, adding a typed column per field and a ``reason`` for malformed records.

    ``reason`` is null for well-formed records. A line break makes a record malformed, unless it is inside quotes and
    ``multiline`` is enabled.
    """
    field_indexes = {field: str(index) for index, field in enumerate(fields)}
    return parse_mixed_records(
        records, field_indexes, str(len(fields)), multiline=multiline
    )


def parse_mixed_records(
    records: DataFrame,
    field_indexes: Mapping[Field, str],
    field_count: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Parse records with different layouts in a single pass, with the same output as ``parse_records``.

    ``field_count`` and the values of ``field_indexes`` are SQL expressions evaluated per record. Each index is
    zero-based, or null if the record does not have that field.
    """
    has_quotes = f"contains({RECORD_COLUMN}, '\"')"
    split_sql = f"IF({has_quotes}, regexp_extract_all({RECORD_COLUMN} || ',', r'{_FIELD_AND_COMMA}', 1), split({RECORD_COLUMN}, ','))"
    line_break_sql = (
        f"(contains({RECORD_COLUMN}, chr(10)) OR contains({RECORD_COLUMN}, chr(13)))"
    )
    if multiline:
        line_break_sql += rf""" AND regexp_replace({RECORD_COLUMN}, '"[^"]*+("|$)', '') RLIKE r'[\r\n]'"""
    error_checks = [
        (line_break_sql, "line_break"),
        (f"{has_quotes} AND array_join(_cells, ',') <> {RECORD_COLUMN}", "quoting"),
        (f"size(_cells) <> {field_count}", "field_count"),
        *(
            (f"_{f.name} IS NOT NULL AND {f.name} IS NULL", f.name)
            for f in field_indexes
            if f.type != TEXT
        ),
    ]
    reason_cases = " ".join(
        f"WHEN {condition} THEN 'malformed:{label}'"
        for condition, label in error_checks
    )
    field_names = [field.name for field in field_indexes]
    text_exprs = [
        f"IF(get(_cells, {index}) <> 'NULL', get(_texts, {index}), NULL) AS _{f.name}"
        for f, index in field_indexes.items()
    ]
    return (
        records.selectExpr("*", f"{split_sql} AS _cells")
        .selectExpr(
            "*",
            f"IF({has_quotes}, transform(_cells, cell -> {_UNQUOTED_CELL}), _cells) AS _texts",
        )
        .selectExpr("*", *text_exprs)
        .selectExpr(
            "*",
            *(
                f"{_cast_field_sql(f'_{field.name}', field)} AS {field.name}"
                for field in field_indexes
            ),
        )
        # The inline() generator blocks predicate pushdown, which would repeat the parsing for downstream filters.
        .selectExpr(
            *records.columns,
            f"inline(array(struct({', '.join(field_names)}, CASE {reason_cases} END AS reason)))",
        )
    )


def _cast_field_sql(text_sql: str, field: Field) -> str:
    if field.type == TEXT:
        return text_sql
    cast_sql = f"try_cast({text_sql} AS {field.type.simpleString()})"
    if field.type == MONEY:
        clamped_sql = f"IF(startswith({text_sql}, '-'), -{_LARGEST_WIDE_MONEY}, {_LARGEST_WIDE_MONEY})"
        cast_sql = f"coalesce(try_cast({text_sql} AS {_WIDE_MONEY}), {clamped_sql})"
    return (
        rf"IF({text_sql} RLIKE r'\A{_TYPE_PATTERNS[field.type]}\z', {cast_sql}, NULL)"
    )


def write_csv(df: DataFrame, fields: Sequence[Field], folder: str) -> None:
    """Write the given fields of ``df`` to a new folder, in files small enough for one task to read."""
    cells_sql = ", ".join(
        f"coalesce({_format_field_sql(field)}, 'NULL')" for field in fields
    )
    df.selectExpr(f"concat_ws(',', {cells_sql})").write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    ).text(folder)


def _format_field_sql(field: Field) -> str:
    name = field.name
    if field.type == TEXT:
        quoted_sql = f"'\"' || replace({name}, '\"', '\"\"') || '\"'"
        return rf"""IF({name} = 'NULL' OR {name} RLIKE r'[,"\r\n]', {quoted_sql}, {name})"""
    if field.type == FLAG:
        return f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"CAST({name} AS string)"


def read_csv(spark: SparkSession, fields: Sequence[Field], folder: str) -> DataFrame:
    """Read CSV files with multiline support, returning ``file``, ``csv_line``, the parsed fields and ``reason``."""
    scan = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    records = scan.selectExpr(
        "_metadata.file_path AS file", f"value AS {RECORD_COLUMN}"
    )
    if not records.filter(has_odd_quotes()).isEmpty():
        records = read_records(scan).select(*records.columns)
    return parse_records(
        strip_trailing_carriage_return(records), fields, multiline=True
    )


def strip_trailing_carriage_return(records: DataFrame) -> DataFrame:
    """Strip a trailing carriage return from each record to support both CRLF and LF line endings."""
    stripped_text = F.expr(
        f"IF(endswith({RECORD_COLUMN}, chr(13)), left({RECORD_COLUMN}, char_length({RECORD_COLUMN}) - 1), {RECORD_COLUMN})"
    )
    return records.withColumn(RECORD_COLUMN, stripped_text)


def with_file_position(lines: DataFrame) -> DataFrame:
    """Rename a text scan's ``value`` column to ``csv_line`` and add a ``position`` that sorts by file, then line."""
    position = F.struct(
        F.length("_metadata.file_path").alias(
            "path_length"
        ),  # Sort file 9 before file 10
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    return lines.select(position.alias("position"), "*").withColumnRenamed(
        "value", RECORD_COLUMN
    )
