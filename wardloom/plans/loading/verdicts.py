"""Validate many loads in one batch, with the same result as validating them sequentially.

Whether a load can be appended depends on earlier loads in three ways: they may have inserted one of its keys, they may
supply a parent row that it references, and they determine its generated ids if it supplies none. One aggregation and
one join with the existing keys reduce all key values to a graph of these conflicts and dependencies. Values that affect
the same loads in the same way collapse into a single edge. The loads are then evaluated in order against this graph.

Generated ids depend on the verdicts, but need not be known to build the graph. They always continue from an *anchor*:
the maximum existing id, or the maximum id supplied by some load. Whichever loads are accepted, they fill a prefix of
the range between two adjacent anchors, so an edge only has to stay within one range and track its min and max id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardloom.schema import CORE_TABLES, Table
from wardloom.sources.database import Snapshot, create_df_from_rows
from wardloom.sources.scratch import materialize

# Limit on the total number of load references in a graph's edges for it to be collected to the driver.
MAX_GRAPH_SIZE = 2_000_000

_MAX_ID = 2**63 - 1
# Map each primary key column and each unique column to its table.
_TABLE_BY_PRIMARY_KEY = {table.key: table for table in CORE_TABLES}
_TABLE_BY_UNIQUE_KEY = {
    column.name: table
    for table in CORE_TABLES
    for column in table.fields
    if column.unique
}
_KEY_VALUE_COLUMNS = ["key", "number", "text"]


@dataclass(frozen=True)
class Load:
    """A batch of ``size`` records from ``files`` that passed row-level checks. ``highest_id`` is None if they omit ids."""

    table: Table
    files: Sequence[int]
    size: int
    highest_id: int | None


@dataclass(frozen=True)
class Verdict:
    """A load's validation result: an example value per violated constraint or, if valid, the offset for generated ids."""

    faults: dict[str, str] = field(default_factory=dict)
    ids_after: int | None = None


def validate_loads(
    tables: Snapshot, records_df: DataFrame, loads: Sequence[Load]
) -> list[Verdict]:
    """Return the verdicts for ``loads`` in order, scanning each relevant stored key column once.

    If the graph is too large, only a prefix of the loads (at least one) is validated. Append those, then call again
    with the rest.
    """
    if not loads:
        return []
    column_names = {name for load in loads for name in load.table.columns}
    keys = [
        name
        for name in (*_TABLE_BY_PRIMARY_KEY, *_TABLE_BY_UNIQUE_KEY)
        if name in column_names
    ]
    values = materialize(_aggregate_key_values(records_df, loads, keys))
    stored = materialize(_match_stored_values(values, tables, keys))
    max_ids = {
        keys[key]: max_id
        for key, max_id in stored.groupBy("key").agg(F.max("largest")).collect()
    }

    edges_df = materialize(
        _edges(values, stored, _find_id_range_index(loads, keys, max_ids))
    )
    (graph_size,) = edges_df.agg(F.zeroifnull(F.sum(F.size("owners") + 1))).first()
    if graph_size > MAX_GRAPH_SIZE and len(loads) > 1:
        return validate_loads(tables, records_df, loads[: len(loads) // 2])
    return _evaluate_loads_in_order(loads, edges_df.collect(), keys, max_ids)


def _aggregate_key_values(
    records_df: DataFrame, loads: Sequence[Load], keys: list[str]
) -> DataFrame:
    """List the loads that insert (``owners``), duplicate (``repeaters``) or reference (``users``) each key value."""
    file_loads = [
        (file_index, load_index, keys.index(load.table.key))
        for load_index, load in enumerate(loads)
        for file_index in load.files
    ]
    file_loads = create_df_from_rows(
        records_df.sparkSession, file_loads, "file int, load int, own_key int"
    )
    unpivot_sql = f"stack({len(keys)}, {', '.join(map(_key_value_sql, range(len(keys)), keys))}) AS ({', '.join(_KEY_VALUE_COLUMNS)})"
    role_conditions = {
        "owners": "owns",
        "repeaters": "owns AND count > 1",
        "users": "NOT owns",
    }
    return (
        records_df.join(F.broadcast(file_loads), "file")
        .selectExpr("load", "own_key", unpivot_sql)
        .dropna()
        .groupBy(
            *_KEY_VALUE_COLUMNS,
            "load",
            F.expr(
                f"key = own_key OR key >= {len(_TABLE_BY_PRIMARY_KEY.keys() & keys)} AS owns"
            ),
        )
        .count()
        .groupBy(*_KEY_VALUE_COLUMNS)
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_list(IF({condition}, load, NULL))) AS {role}"
                )
                for role, condition in role_conditions.items()
            )
        )
    )


def _key_value_sql(key: int, column: str) -> str:
    return (
        f"{key}, {column}, ''"
        if column in _TABLE_BY_PRIMARY_KEY
        else f"{key}, 0L, {column}"
    )


def _match_stored_values(
    values: DataFrame, tables: Snapshot, keys: list[str]
) -> DataFrame:
    """Find the key values that already exist.

    Unmatched stored values collapse into one row per column, so that its maximum id (``largest``) is still available.
    """
    table_by_key = _TABLE_BY_PRIMARY_KEY | _TABLE_BY_UNIQUE_KEY
    stored_key_dfs = (
        tables[table_by_key[name].name].selectExpr(
            *_key_value_sql(key, name).split(", ")
        )
        for key, name in enumerate(keys)
    )
    incoming_df = values.selectExpr(*_KEY_VALUE_COLUMNS, "true AS is_stored")
    joined_df = (
        reduce(DataFrame.union, stored_key_dfs)
        .toDF(*_KEY_VALUE_COLUMNS)
        .join(incoming_df, _KEY_VALUE_COLUMNS, "left")
    )
    matched_value_columns = (
        F.expr(f"IF(is_stored, {name}, NULL) AS {name}") for name in ("number", "text")
    )
    return joined_df.groupBy("key", "is_stored", *matched_value_columns).agg(
        F.max("number").alias("largest")
    )


def _find_id_range_index(
    loads: Sequence[Load], keys: list[str], max_ids: Mapping[str, int | None]
) -> Column:
    """Count the anchors below each value using binary search. The result is 0 for columns with no generated ids."""
    range_index = F.lit(0)
    for table in {load.table for load in loads if load.highest_id is None}:
        supplied_max_ids = {
            load.highest_id for load in loads if load.table is table
        } - {None}
        anchors = sorted({max_ids.get(table.key) or 0, *supplied_max_ids})
        anchors_sql = f"array({', '.join(f'{anchor}L' for anchor in anchors)})"
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(len(anchors).bit_length()))
        )
        search_sql = f"aggregate(array({strides}), 0, (n, more) -> IF(get({anchors_sql}, n + more - 1) < number, n + more, n))"
        range_index = F.when(
            F.col("key") == keys.index(table.key), F.expr(search_sql)
        ).otherwise(range_index)
    return range_index


def _edges(values: DataFrame, stored: DataFrame, range_index: Column) -> DataFrame:
    """Build the edges of the conflict and dependency graph.

    An edge with a ``user`` is a foreign key dependency that any one of its ``owners`` can satisfy. An edge without
    one represents key values that all of its ``owners`` try to insert.
    """
    return (
        values.join(stored.filter("is_stored"), _KEY_VALUE_COLUMNS, "left")
        .withColumn("zone", range_index)
        .selectExpr(
            "*", "explode(array_append(IF(is_stored, array(), users), NULL)) AS user"
        )
        .filter("user IS NOT NULL OR size(owners) > 0")
        .groupBy("key", "zone", "is_stored", "owners", "repeaters", "user")
        .agg(
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.min("text").alias("text"),
        )
    )


def _evaluate_loads_in_order(
    loads: Sequence[Load],
    edges: list[Row],
    keys: list[str],
    max_ids: Mapping[str, int | None],
) -> list[Verdict]:
    edges.sort(key=lambda edge: (edge.key, edge.lowest, edge.text))
    owned_edges = defaultdict(list)
    required_edges = defaultdict(list)
    for edge_index, edge in enumerate(edges):
        required_edges[edge.user].append(edge_index)
        for owner in edge.owners:
            owned_edges[owner].append(edge_index)

    allocators = {name: _IdAllocator(max_ids.get(name)) for name in keys}
    accepted_edges = set()
    verdicts = []
    for load_index, load in enumerate(loads):
        violations = {}
        allocator = allocators[load.table.key]
        for edge_index in owned_edges[load_index]:
            edge, name = edges[edge_index], keys[edges[edge_index].key]
            if (
                edge.is_stored
                or load_index in edge.repeaters
                or edge_index in accepted_edges
                or allocators[name].gave_out(edge.lowest)
            ):
                kind, value = (
                    ("primary_key", str(edge.lowest))
                    if name in _TABLE_BY_PRIMARY_KEY
                    else ("unique", edge.text)
                )
                violations.setdefault(f"{kind}:{name}", value)
        for edge_index in required_edges[load_index]:
            edge, name = edges[edge_index], keys[edges[edge_index].key]
            if edge_index not in accepted_edges and not allocators[name].gave_out(
                edge.highest
            ):
                violations.setdefault(f"foreign_key:{name}", str(edge.highest))
        if load.highest_id is None and allocator.last + load.size > _MAX_ID:
            violations[f"bounds:{load.table.key}"] = str(allocator.last + load.size)
        if not violations:
            accepted_edges.update(owned_edges[load_index])
        verdicts.append(
            Verdict(violations)
            if violations
            else Verdict(ids_after=allocator.admit(load))
        )
    return verdicts


class _IdAllocator:
    """Tracks a table's maximum id (None while the table is empty) and the id ranges allocated so far."""

    def __init__(self, max_id: int | None):
        self._largest, self._bounds = max_id, []

    @property
    def last(self) -> int:
        return self._largest or 0

    def gave_out(self, row_id: int) -> bool:
        return bisect_left(self._bounds, row_id) % 2 == 1

    def admit(self, load: Load) -> int | None:
        """Register an accepted load. If it omits ids, allocate a range and return the id just before that range."""
        if load.highest_id is not None:
            self._largest = (
                load.highest_id
                if self._largest is None
                else max(self._largest, load.highest_id)
            )
            return None
        id_offset, self._largest = self.last, self.last + load.size
        self._bounds += [id_offset, self._largest]
        return id_offset
