"""Append CSV files with a column list to any of the six core tables. One invalid record rejects its entire load.

A run reads all its files and folders in shared passes, scans each stored key column once and commits a single
change. See ``wardloom.plans.loading.ledger`` for how each file is loaded exactly once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.plans.loading.csv_files import CsvFile, ExportFiles, parse_typed_records
from wardloom.plans.loading.ledger import Ledger
from wardloom.plans.logs import LOADED_EXPORT_RECORDS
from wardloom.schema import CORE_TABLES, DEFAULT_AS_OF, TABLES
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Source,
    create_df_from_rows,
)
from wardloom.sources.files import RemotePath, literal_path
from wardloom.sources.scratch import materialize, temporary_scope

# Input folder, target table name, and column names in CSV field order.
DropFolder = tuple[Folder, str, Sequence[str]]
_PartsByFile = dict[CsvFile, list[Row]]

_OUTCOME_SCHEMA = """line_id bigint, export_id bigint, folder string, loaded boolean, row_id bigint,
    is_active boolean, hire_date date, status string, admission_date timestamp_ntz"""


def load_drop_folders(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    folders: Sequence[DropFolder],
    as_of: datetime = DEFAULT_AS_OF,
    crlf: bool = True,
    retry: bool = False,
    reread: bool = False,
) -> DataFrame:
    """Append new CSV files from ``folders``, each given as (path, table, columns). Safe to run at any time.

    Files are processed in folder order, so list parent tables first, then in natural name order (9 before 10). Each is
    validated against the stored rows and preceding files, then loaded or rejected atomically. A subfolder is treated as
    one multipart file. Empty files and names starting with a dot or underscore are ignored, so use such a name while
    uploading. Omitted columns get their defaults, omitted ids continue after the maximum id, and ``crlf`` allows
    records to end in a carriage return.

    A rejected file is retried once it has been modified, or if ``retry`` is set. A file whose size and modification
    time match the ledger is not read unless ``reread`` is set. Returns the ledger entry for every file found, with its
    ``outcome``: ``loaded``, ``refused``, ``skipped`` or ``changed``.
    """
    database = Database(spark, source, target)
    return _load(
        "load_drop_folders",
        database,
        _find_files(spark, folders),
        as_of,
        crlf,
        retry,
        reread,
    )


def append_csv_files(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    table: str,
    columns: Sequence[str],
    files: Folder,
    as_of: datetime = DEFAULT_AS_OF,
    crlf: bool = True,
    reread: bool = False,
) -> DataFrame:
    """Atomically append a CSV file, or the new files in a folder, to a table.

    Equivalent to ``load_drop_folders`` with a single load that is retried on every run until it succeeds. Returns the
    table's ``row_count`` and whether the current version of every file is ``loaded``.
    """
    if TABLES.get(table) not in CORE_TABLES:
        raise ValueError(f"{table} is not one of the six tables")
    database = Database(spark, source, target)
    parts_by_file = _find_files(spark, [(files, table, columns)], together=True)
    report = _load(
        "append_csv_files",
        database,
        parts_by_file,
        as_of,
        crlf,
        retry=True,
        reread=reread,
    )
    return database.tables.row_counts([table]).withColumn(
        "loaded", F.lit(report.filter("NOT is_loaded").isEmpty())
    )


def append_csv_to_table(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Atomically append each folder in ``export_lines`` to its table, in export order with parent tables first.

    Each folder is validated against the stored rows and previously loaded folders. A rerun on the same target loads
    newly added files and retries a rejected folder only if it has changed. Returns one row per record with its first
    ``line_id``, its folder, whether its current version is ``loaded``, and its ``row_id`` and columns with defaults
    as stored in the target table.
    """
    database = Database(spark, source, target)
    outcomes = [create_df_from_rows(spark, [], _OUTCOME_SCHEMA)]
    export = ExportFiles(database.tables["export_lines"])
    if not export.files:
        return outcomes[0]
    records = parse_typed_records(
        materialize(export.in_order().select("file", "line_id", "value")),
        export.files,
        as_of,
    )
    join_keys = ["line_id", "record_hash", "table_name"]

    def log_row_ids(df: DataFrame) -> Change:
        return Change(append={LOADED_EXPORT_RECORDS: df.select(*join_keys, "row_id")})

    file_indices = range(len(export.files))
    Ledger(database, export.files).append(
        "append_csv_to_table", records, file_indices, retry=False, beside=log_row_ids
    )

    tables = database.tables
    output_columns = ["line_id", "export_id", "folder"]
    incoming = lookup(records, {"file": export.index})
    if LOADED_EXPORT_RECORDS not in tables:
        return outcomes[0].unionByName(
            incoming.selectExpr(*output_columns, "false AS loaded"),
            allowMissingColumns=True,
        )
    incoming = materialize(
        incoming.join(tables[LOADED_EXPORT_RECORDS], join_keys, "left").select(
            *output_columns, "row_id"
        )
    )
    outcomes.append(
        incoming.filter("row_id IS NULL").withColumn("loaded", F.lit(False))
    )
    for table in CORE_TABLES:
        columns_with_defaults = (field.name for field in table.fields if field.default)
        stored = tables[table.name].selectExpr(
            f"{table.key} AS row_id", *columns_with_defaults
        )
        appended = incoming.filter(
            (F.col("folder") == table.name) & F.col("row_id").isNotNull()
        )
        outcomes.append(
            lookup(appended, {"row_id": stored}, "left").withColumn(
                "loaded", F.lit(True)
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), outcomes
    )


def _load(
    job_name: str,
    database: Database,
    parts_by_file: _PartsByFile,
    as_of: datetime,
    crlf: bool,
    retry: bool,
    reread: bool,
) -> DataFrame:
    spark, files = database.spark, list(parts_by_file)
    ledger = Ledger(database, files)
    indices_to_read = [
        index
        for index in range(len(files))
        if reread or ledger.must_read(index, retry=retry)
    ]
    if indices_to_read:
        parts = [
            (index, part)
            for index in indices_to_read
            for part in parts_by_file[files[index]]
        ]
        paths = [literal_path(part.path) for _, part in parts]
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        parts_df = create_df_from_rows(
            spark, [(index, part.uri) for index, part in parts], "file int, path string"
        )
        with temporary_scope():
            ledger.append(
                job_name,
                parse_typed_records(lines, files, as_of, parts=parts_df, crlf=crlf),
                indices_to_read,
                retry=retry,
            )
    return ledger.report()


def _find_files(
    spark: SparkSession, folders: Sequence[DropFolder], *, together: bool = False
) -> _PartsByFile:
    """List files and their parts in load order, with one load per file, or one per folder if ``together`` is set."""
    roots = {}
    for folder, table, columns in folders:
        root = RemotePath(spark, os.fspath(folder)).canonical()
        if roots.setdefault(root, (table, tuple(columns))) != (table, tuple(columns)):
            raise ValueError(f"{root} is given twice, with different tables or columns")
    if not roots:
        return {}

    listing = spark.read.format("binaryFile").load(
        [literal_path(root) for root in roots], recursiveFileLookup=True
    )
    columns = (
        "path",
        "_metadata.file_path AS uri",
        "length",
        "unix_millis(modificationTime) AS modified",
    )
    entries = {root: defaultdict(list) for root in roots}
    for part in listing.selectExpr(*columns).collect():
        entry = root = part.path
        while root and root not in roots:
            entry, root = root, root.rpartition("/")[0]
        entries[root][entry].append(part)

    parts_by_file = {}
    for root, (table, columns) in roots.items():
        for path, parts in sorted(
            entries[root].items(), key=lambda entry: _natural_sort_key(entry[0])
        ):
            fingerprint = f"{len(parts)}-{sum(part.length for part in parts)}-{max(part.modified for part in parts)}"
            parts_by_file[
                CsvFile(path, root if together else path, table, columns, fingerprint)
            ] = parts
    return parts_by_file


def _natural_sort_key(name: str) -> tuple[list[str | int], str]:
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split(r"([0-9]+)", name))
    ], name
