"""Sequential pure-Python CSV loader, used as a reference implementation for the set-based loaders."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from wardloom.schema import (
    CORE_TABLES,
    DATE,
    DEFAULT_AS_OF,
    FLAG,
    ID,
    MONEY,
    TEXT,
    TIMESTAMP,
)

_TABLES = {table.name: table for table in CORE_TABLES}
_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^,"\r\n]*'
_FIELD_PARSERS = {
    TEXT: (r"(?s).*", str),
    ID: (r"-?[0-9]+", int),
    MONEY: (
        r"-?[0-9]+(\.[0-9]+)?",
        lambda text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP),
    ),
    FLAG: ("True|False", "True".__eq__),
    DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TIMESTAMP: (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", datetime.fromisoformat),
}
_NOW = DEFAULT_AS_OF
_DEFAULTS = {
    "is_active": True,
    "hire_date": _NOW.date(),
    "status": "Programada",
    "admission_date": _NOW,
}
_ALLOWED_VALUES = {
    "gender": "M F O",
    "room_type": "General UCI Privada",
    "status": "Programada Completada Cancelada",
}


class ReferenceLoader:
    def __init__(self, stored: dict[str, list[tuple]]):
        self.rows = {
            table_name: list(stored.get(table_name, [])) for table_name in _TABLES
        }

    def load(
        self, table_name: str, columns: list[str], *files: list[str]
    ) -> list[int] | None:
        """Append the records from each file's lines and return their IDs, or None if the load is rejected."""
        table = _TABLES.get(table_name)
        if (
            not table
            or not columns
            or len(set(columns) & set(table.columns)) < len(columns)
        ):
            return None
        try:
            new_rows = [
                _DEFAULTS | _parse_record(table, columns, record)
                for lines in files
                for record in _assemble_records(lines)
            ]
        except ValueError:
            return None
        for surrogate_key, row in enumerate(
            new_rows, start=max(self._values(table_name, table.key), default=0) + 1
        ):
            row.setdefault(table.key, surrogate_key)
        if not all(self._keeps_rules(table, field, new_rows) for field in table.fields):
            return None
        self.rows[table_name] += [
            tuple(map(row.get, table.columns)) for row in new_rows
        ]
        return [row[table.key] for row in new_rows]

    def _values(self, table_name: str, column: str) -> set:
        return {
            row[_TABLES[table_name].columns.index(column)]
            for row in self.rows[table_name]
        }

    def _keeps_rules(self, table, field, new_rows: list[dict]) -> bool:
        column = field.name
        is_key = field.name == table.key
        values = [row[column] for row in new_rows if row.get(column) is not None]
        discharged_rows = [
            row
            for row in new_rows
            if column == "discharge_date" and row.get(column) and row["admission_date"]
        ]
        return not (
            ((field.required or is_key) and len(values) < len(new_rows))
            or (
                (field.unique or is_key)
                and len(set(values) - self._values(table.name, column)) < len(values)
            )
            or (
                field.foreign_key
                and set(values) - self._values(field.foreign_key.parent, column)
            )
            or (
                field.max_length
                and any(len(value) > field.max_length for value in values)
            )
            or (
                column in _ALLOWED_VALUES
                and set(values) - set(_ALLOWED_VALUES[column].split())
            )
            or (field.type == MONEY and any(not 0 <= value < 10**8 for value in values))
            or any(row[column] < row["admission_date"] for row in discharged_rows)
        )


def _assemble_records(lines: list[str]) -> list[str]:
    records = []
    for line in lines:
        records.append(
            f"{records.pop()}\n{line}"
            if records and records[-1].count('"') % 2
            else line
        )
    return records


def _parse_record(table, columns: list[str], record: str) -> dict:
    match = re.fullmatch(",".join([f"({_CSV_FIELD_PATTERN})"] * len(columns)), record)
    if not match:
        raise ValueError(record)
    row = dict.fromkeys(columns)
    for column, raw_value in zip(columns, match.groups()):
        if raw_value != "NULL":
            pattern, parser = _FIELD_PARSERS[table.schema[column].dataType]
            text = (
                raw_value[1:-1].replace('""', '"')
                if raw_value.startswith('"')
                else raw_value
            )
            if not re.fullmatch(pattern, text) or (
                parser is int and not -(2**63) <= int(text) < 2**63
            ):
                raise ValueError(raw_value)
            row[column] = parser(text)
    return row
