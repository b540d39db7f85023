"""Parse CSV files with a column list into typed records, in one pass across all files and core tables.

``export_lines`` stores such files line by line, by export and folder. They can be read in place or written out.
Per-file metadata is collected and broadcast here; Spark already keeps a similar listing for every scan it plans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    CORE_FIELDS,
    CORE_TABLES,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    ROOMS,
    Table,
)
from wardloom.sources.csv import parse_mixed_records, strip_trailing_carriage_return
from wardloom.sources.database import create_df_from_rows
from wardloom.sources.records import RECORD_COLUMN, read_records, compute_split_offsets

_LOAD_ORDER = [
    table.name
    for table in (DEPARTMENTS, ROOMS, DOCTORS, PATIENTS, APPOINTMENTS, ADMISSIONS)
]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class CsvFile:
    """A CSV file whose fields map to a table's ``columns``. Files in one ``load`` are loaded or rejected together.

    ``stamp`` is a cheap fingerprint, such as size and modification time, that changes when the file is written to.
    """

    path: str
    load: str
    table_name: str
    columns: tuple[str | None, ...]
    stamp: str | None = None

    @property
    def table(self) -> Table | None:
        """The matching core table, or None if there is none or ``columns`` is empty or has unknown or duplicate names."""
        for table in CORE_TABLES:
            if (
                table.name == self.table_name
                and len(set(self.columns) & set(table.columns)) == len(self.columns) > 0
            ):
                return table
        return None

    @property
    def omits_id(self) -> bool:
        return self.table is not None and self.table.key not in self.columns


def parse_typed_records(
    lines: DataFrame,
    files: Sequence[CsvFile],
    as_of: datetime,
    *,
    parts: DataFrame | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Parse ``lines`` with ``read_records`` into one wide DataFrame, where ``file`` is an index into ``files``.

    Each record has its ``table_name``, that table's columns (omitted ones get their defaults at ``as_of``), a copy of
    its primary key as ``sent_id``, a ``record_hash`` of its text and line number, and a ``reason`` if it is
    malformed. A trailing carriage return is allowed only if ``crlf`` is set.
    """
    layouts = [
        (index, file.table_name, len(file.columns), _field_positions(file))
        for index, file in enumerate(files)
    ]
    layouts = create_df_from_rows(
        lines.sparkSession,
        layouts,
        "file int, table_name string, _count int, _places array<int>",
    )
    positions = {field: f"_places[{i}]" for i, field in enumerate(CORE_FIELDS)}
    defaults = {
        field.name: F.when(
            F.expr(f"{position} IS NULL"), field.default(timestamp(as_of))
        ).otherwise(F.col(field.name))
        for field, position in positions.items()
        if field.default
    }
    key_branches = " ".join(
        f"WHEN '{table.name}' THEN {table.key}" for table in CORE_TABLES
    )
    reason = F.when(F.isnull("_places"), "malformed:column_list").when(
        F.is_valid_utf8(RECORD_COLUMN), F.col("reason")
    )
    reason = reason.otherwise("malformed:encoding")
    derived_columns = defaults | {
        "sent_id": F.expr(f"CASE table_name {key_branches} END"),
        "reason": reason,
    }

    def parse(records: DataFrame) -> DataFrame:
        hashed = records.withColumn("record_hash", F.xxhash64("line", RECORD_COLUMN))
        joined = hashed.join(F.broadcast(layouts), "file", "left")
        parsed = parse_mixed_records(
            strip_trailing_carriage_return(joined) if crlf else joined,
            positions,
            "_count",
            multiline=True,
        )
        return parsed.withColumns(derived_columns).drop(
            RECORD_COLUMN, "_count", "_places"
        )

    return read_records(lines, parse, parts)


def _field_positions(file: CsvFile) -> list[int | None] | None:
    positions = {name: position for position, name in enumerate(file.columns)}
    return file.table and [positions.get(field.name) for field in CORE_FIELDS]


def with_row_ids(
    records: DataFrame, files: Sequence[CsvFile], id_offsets: dict[int, int | None]
) -> DataFrame:
    """Return records from the files in ``id_offsets`` with a ``row_id``: the supplied id or the next in their load."""
    load_ids = {files[index].load: index for index in id_offsets}
    selected_files = [
        (index, load_ids[files[index].load], offset)
        for index, offset in id_offsets.items()
    ]
    selected_files = create_df_from_rows(
        records.sparkSession, selected_files, "file int, load int, ids_after bigint"
    )
    split_offsets = compute_split_offsets(records, selected_files, "load").selectExpr(
        "file", "split", "ids_after + before AS _last_id"
    )
    joined = records.join(split_offsets, ["file", "split"])
    return joined.withColumn(
        "row_id", F.coalesce(F.expr("_last_id + nth_in_split"), "sent_id")
    ).drop("_last_id")


def select_table_rows(table: Table, records: DataFrame) -> DataFrame:
    return records.filter(F.col("table_name") == table.name).withColumn(
        table.key, F.col("row_id")
    )


class ExportFiles:
    """The ``files`` in ``export_lines``, ordered by export, table (parents first) and file id. Each folder is one load.

    ``index`` has one row per file: its position (``file``), its folder's position (``load``) and its source ids.
    ``export_ids`` holds the export id of each load.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self.files = []
        self.export_ids = []
        index_rows = []
        first_line_aggs = F.min("line_id").alias("first_line"), F.min_by(
            "column_list", "line_id"
        ).alias("column_list")
        listing = (
            lines.groupBy("export_id", "folder", "file_id")
            .agg(*first_line_aggs)
            .collect()
        )  # one row per file
        listing.sort(
            key=lambda row: (
                row.export_id,
                [*_LOAD_ORDER, row.folder].index(row.folder),
                row.folder,
                row.file_id,
            )
        )
        for load_id, ((export_id, folder), folder_files) in enumerate(
            groupby(listing, lambda file: file[:2])
        ):
            folder_files = list(folder_files)
            load_name = f"export_lines/{export_id}/{folder}"
            columns = tuple(
                min(folder_files, key=lambda file: file.first_line).column_list
            )
            self.export_ids.append(export_id)
            for file in folder_files:
                index_rows.append(
                    (
                        len(self.files),
                        load_id,
                        export_id,
                        folder,
                        file.file_id,
                        file.first_line,
                    )
                )
                self.files.append(
                    CsvFile(f"{load_name}/{file.file_id}", load_name, folder, columns)
                )
        schema = "file int, load int, export_id bigint, folder string, file_id bigint, first_line bigint"
        self.index = create_df_from_rows(lines.sparkSession, index_rows, schema)

    def in_order(self, file_filter: Column | str = "true") -> DataFrame:
        """Return the lines (``value``) of indexed files matching ``file_filter``, sorted by ``file`` and ``line_id``."""
        joined = self._lines.join(
            F.broadcast(self.index.filter(file_filter)),
            ["export_id", "folder", "file_id"],
        )
        lines = joined.selectExpr(
            "load",
            "file",
            "line_id",
            "line_id = first_line AS is_first",
            "line_text AS value",
        )
        return lines.orderBy("load", "file", "line_id")

    def lay_out(self, output_dir: str, file_filter: Column | str = "true") -> None:
        """Append the matching files to ``output_dir`` as ``load=N/file=N`` partitions, writing parts in parallel."""
        is_part_start = F.col("is_first") | (
            F.monotonically_increasing_id() % (1 << 33) == 0
        )
        # Readers strip a byte order mark at the start of a part file, so prepend another if it belongs to the data.
        bom_prefix = F.when(
            is_part_start & F.col("value").startswith(_BYTE_ORDER_MARK),
            _BYTE_ORDER_MARK,
        )
        lines = self.in_order(file_filter).select(
            "load", "file", F.concat_ws("", bom_prefix, "value").alias("value")
        )
        lines.write.partitionBy("load", "file").mode("append").text(output_dir)
