"""Validate rows against the constraints declared in ``wardloom.schema``.

Each violation has a *kind* and a column name. ``not_null``, ``bounds`` and ``check`` are row-level constraints;
``primary_key``, ``unique`` and ``foreign_key`` depend on other rows. Nulls satisfy every constraint except
``not_null`` and ``primary_key``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardloom.operators.joins import lookup
from wardloom.operators.sizes import is_broadcastable
from wardloom.schema import TEXT, Field, Table
from wardloom.sources.database import Snapshot
from wardloom.sources.scratch import materialize


class IntegrityError(ValueError):
    """Raised when a change would violate a declared constraint. The change is not published."""


class Rule(NamedTuple):
    """A validation rule for one column. ``broken`` is a SQL predicate that is true for violating rows."""

    kind: str
    column: str
    broken: str


def row_rules(table: Table, columns: Collection[str] | None = None) -> list[Rule]:
    """Return the row-level rules for ``table``, optionally restricted to ``columns``."""
    fields = [
        field for field in table.fields if columns is None or field.name in columns
    ]
    return [rule for field in fields for rule in _field_rules(field)]


def _field_rules(field: Field) -> Iterator[Rule]:
    name = field.name
    if field.required:
        yield Rule("not_null", name, f"{name} IS NULL")
    if field.max_length is not None:
        yield Rule("bounds", name, f"char_length({name}) > {field.max_length}")
    if isinstance(field.type, DecimalType):
        limit = 10 ** (field.type.precision - field.type.scale)
        yield Rule("bounds", name, f"abs(round({name}, {field.type.scale})) >= {limit}")
    if field.check:
        yield Rule("check", name, f"NOT ({field.check})")


def reason(rules: Sequence[Rule]) -> Column:
    """Build a column listing each row's violations, e.g. ``not_null:dni, check:gender``, or null if it is valid."""
    labels = ", ".join(
        f"IF({rule.broken}, '{rule.kind}:{rule.column}', NULL)" for rule in rules
    )
    return F.expr(f"IF({_any_violation_sql(rules)}, concat_ws(', ', {labels}), NULL)")


def _any_violation_sql(rules: Sequence[Rule]) -> str:
    return " OR ".join(f"({rule.broken})" for rule in rules)


def with_rejection_reason(
    rows: DataFrame, table: Table, parents: Snapshot | None = None
) -> DataFrame:
    """Add a ``reason`` column listing the rules of ``table`` that each row violates, or null for valid rows.

    Only columns present in ``rows`` are validated. Foreign keys are also validated if ``parents`` is given.
    """
    rules = row_rules(table, rows.columns)
    if parents is None:
        return rows.withColumn("reason", reason(rules))
    marked, foreign_key_rules = with_foreign_key_markers(rows, table, parents)
    return marked.select(
        *rows.columns, reason(rules + foreign_key_rules).alias("reason")
    )


def split_valid_and_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into valid and rejected rows. Only the rejected rows retain the ``reason`` column."""
    return rows.filter("reason IS NULL").drop("reason"), rows.filter(
        "reason IS NOT NULL"
    )


def with_foreign_key_markers(
    rows: DataFrame, table: Table, parents: Snapshot
) -> tuple[DataFrame, list[Rule]]:
    """Return ``rows`` with a marker column per foreign key, along with the rules that check those markers.

    When a parent table is too large to broadcast, join against the orphan keys instead. These are usually small
    enough to broadcast, which avoids shuffling ``rows``.
    """
    markers, rules = {}, []
    for column, foreign_key in table.foreign_keys.items():
        parent_keys = parents[foreign_key.parent].select(column)
        marker = f"_marker_{column}"
        if is_broadcastable(parent_keys):
            lookup_keys = parent_keys
            predicate = f"{column} IS NOT NULL AND {marker} IS NULL"
        else:
            lookup_keys = materialize(find_orphan_keys(rows, parent_keys, column))
            predicate = f"{marker} IS NOT NULL"
        markers[column] = lookup_keys.selectExpr(column, f"true AS {marker}")
        rules.append(Rule("foreign_key", column, predicate))
    return lookup(rows, markers, "left"), rules


def breaches(rows: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Return one row per violation, in a single pass, with the ``keep`` columns, ``kind`` and ``column_name``."""
    labels = ", ".join(
        f"IF({rule.broken}, named_struct('kind', '{rule.kind}', 'column_name', '{rule.column}'), NULL)"
        for rule in rules
    )
    return (
        rows.filter(_any_violation_sql(rules))
        .selectExpr(*keep, f"inline(array({labels}))")
        .filter("kind IS NOT NULL")
    )


class RuleObserver:
    """Counts row-level rule violations while ``rows`` is written, avoiding a second scan."""

    def __init__(self, rows: DataFrame, table: Table):
        self._table = table
        self._observation = Observation()
        self._rules = [_primary_key_not_null_rule(table), *row_rules(table)]
        counts = (
            F.expr(f"count_if({rule.broken}) AS rule_{index}")
            for index, rule in enumerate(self._rules)
        )
        self.rows = rows.observe(self._observation, *counts)

    def breaches(self) -> dict[tuple[str, str, str], int]:
        """Return the nonzero violation counts keyed by (table, kind, column). Call after writing ``rows``."""
        counts = zip(self._rules, self._observation.get.values())
        return {
            (self._table.name, rule.kind, rule.column): count
            for rule, count in counts
            if count
        }


def _primary_key_not_null_rule(table: Table) -> Rule:
    return Rule("primary_key", table.key, f"{table.key} IS NULL")


def find_violations(
    tables: Mapping[Table, DataFrame],
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
    *,
    only_keys: bool = False,
) -> DataFrame:
    """Validate ``tables`` against all declared constraints and return one row per violation.

    The result has the ``scope`` and ``keep`` columns, which must exist in every table, followed by ``table_name``,
    ``kind`` and ``column_name``. Keys are compared only among rows with the same ``scope`` values, so multiple
    databases can be validated at once. The primary key column may be omitted if ids have not been assigned yet.
    Foreign keys whose parent is not in ``tables`` are skipped. With ``only_keys``, row-level rules are skipped.
    """
    keep = [*scope, *keep, "table_name"]
    tables = {
        table: rows.withColumn("table_name", F.lit(table.name))
        for table, rows in tables.items()
    }
    results = []
    for table, rows in () if only_keys else tables.items():
        primary_key_rules = (
            [_primary_key_not_null_rule(table)] if table.key in rows.columns else []
        )
        results.append(breaches(rows, primary_key_rules + row_rules(table), keep))
    return reduce(
        DataFrame.unionByName,
        [*results, _find_key_violations(tables, _declared_keys(tables), keep, scope)],
    )


def checked_rules(tables: Mapping[Table, DataFrame]) -> list[tuple[str, str, str]]:
    """Return the table name, kind and column name of each rule that ``find_violations`` checks."""
    row_level_rules = [
        (table.name, rule.kind, rule.column)
        for table in tables
        for rule in row_rules(table)
    ]
    return row_level_rules + [
        (key.table.name, key.kind, key.field.name) for key in _declared_keys(tables)
    ]


def _find_key_violations(
    tables: Mapping[Table, DataFrame],
    keys: list[_KeyColumn],
    keep: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Check all primary, unique and foreign keys in one aggregation, then inspect only the flagged blocks.

    Key values are packed into bitmap blocks of 64 consecutive integers, so dense ids shrink 64x before the shuffle.
    A block may contain duplicates if its primary or unique key rows (``owners``) outnumber the bits they set
    (``owned``). A foreign key value is an orphan if its bit is set in ``used`` but not in ``owned``.
    """
    values = reduce(
        DataFrame.union,
        (
            _explode_key_values(rows, keys, table, keep)
            for table, rows in tables.items()
        ),
    )
    block_key = (*scope, "owning_key", "block")
    flagged_blocks = materialize(
        values.groupBy(*block_key)
        .agg(
            *map(
                F.expr,
                [
                    "count_if(owns) AS owners",
                    "bit_or(IF(owns, bit, 0)) AS owned",
                    "bit_or(bit) AS used",
                ],
            )
        )
        .filter("owners > bit_count(owned) OR used <> owned")
    )
    violations = values.limit(0)
    if not flagged_blocks.isEmpty():
        predicate = "IF(owns, owners > bit_count(owned), bit & owned = 0)"
        candidates = materialize(
            lookup(values, {block_key: flagged_blocks})
            .filter(predicate)
            .select(*values.columns)
        )
        value_key = (*block_key, "bit", "text")
        owners = candidates.filter("owns")
        duplicates = owners.groupBy(*value_key).count().filter("count > 1")
        violations = candidates.filter("NOT owns").unionByName(
            lookup(owners, {value_key: duplicates}, "left_semi")
        )
    labels = ", ".join(
        f"named_struct('kind', '{key.kind}', 'column_name', '{key.field.name}')"
        for key in keys
    )
    return violations.selectExpr(*keep, f"array({labels})[key] AS label").select(
        *keep, "label.*"
    )


class _KeyColumn(NamedTuple):
    """A key column of ``table``. ``owner`` names the table whose column of the same name defines its values."""

    kind: str
    table: Table
    field: Field
    owner: str


def _declared_keys(tables: Mapping[Table, DataFrame]) -> list[_KeyColumn]:
    table_names = {table.name for table in tables}
    keys = []
    for table, rows in tables.items():
        if table.key in rows.columns:
            keys.append(_KeyColumn("primary_key", table, table.fields[0], table.name))
        for field in table.fields:
            if field.unique:
                keys.append(_KeyColumn("unique", table, field, table.name))
            if field.foreign_key and field.foreign_key.parent in table_names:
                keys.append(
                    _KeyColumn("foreign_key", table, field, field.foreign_key.parent)
                )
    return keys


def _explode_key_values(
    rows: DataFrame, keys: list[_KeyColumn], table: Table, keep: Sequence[str]
) -> DataFrame:
    """Unpivot the key columns to one row per non-null value. Keys are identified by index to keep rows narrow."""
    owner_index = {
        (key.owner, key.field.name): index
        for index, key in enumerate(keys)
        if key.kind != "foreign_key"
    }
    stack_args = []
    for index, key in enumerate(keys):
        if key.table is table:
            name = key.field.name
            value_sql = (
                f"xxhash64({name}), {name}" if key.field.type == TEXT else f"{name}, ''"
            )
            stack_args.append(f"{index}, {owner_index[key.owner, name]}, {value_sql}")
    bitmap_exprs = (
        "shiftright(number, 6) AS block",
        "shiftleft(1L, int(number & 63)) AS bit",
    )
    return (
        rows.selectExpr(
            *keep,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key, owning_key, number, text)",
        )
        .filter("number IS NOT NULL AND text IS NOT NULL")
        .selectExpr(
            *keep,
            "key",
            "owning_key",
            "key = owning_key AS owns",
            *bitmap_exprs,
            "text",
        )
    )


def find_orphan_keys(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` in ``children`` that have no match in ``parents``."""
    child_keys = children.select(column).dropna().distinct()
    parents = parents.select(column)
    if is_broadcastable(child_keys) and not is_broadcastable(parents):
        parents = parents.join(
            child_keys, column, "left_semi"
        )  # avoid shuffling a large table for a small batch
    return child_keys.join(parents, column, "left_anti")
