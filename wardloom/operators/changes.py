"""Insert, update, delete and upsert as transformations that return a table's updated contents.

As in SQL, new values are computed from the old row, and rows whose condition evaluates to null are unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.numbering import highest_id, number_rows
from wardloom.operators.sizes import is_broadcastable, materialize_if_large
from wardloom.schema import Table
from wardloom.sources.scratch import materialize

_MATCHED = "_matched"


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select only the columns of ``table``, in schema order, cast to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}"
            for f in table.fields
        )
    )


def fill_defaults(
    rows: DataFrame, table: Table, now: Column, omitted: Column | None = None
) -> DataFrame:
    """Fill omitted columns with their declared default, or null if there is none. Explicit nulls are preserved.

    A column is omitted if it is missing from ``rows``, or for a single row if it is listed in the ``omitted`` array.
    ``now`` is the insert timestamp.
    """
    filled_columns = {}
    for field in table.fields[1:]:
        default = field.default(now) if field.default else F.lit(None).cast(field.type)
        if field.name not in rows.columns:
            filled_columns[field.name] = default
        elif omitted is not None:
            filled_columns[field.name] = F.when(
                F.array_contains(omitted, field.name), default
            ).otherwise(F.col(field.name))
    return rows.withColumns(filled_columns)


def with_sequential_ids(
    rows: DataFrame,
    stored: DataFrame,
    table: Table,
    order_by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Assign sequential ids to ``rows``, ordered by ``order_by`` and starting after the maximum id in ``stored``.

    If ``where`` is given, only rows that satisfy it are assigned an id.
    """
    return number_rows(
        rows, table.key, order_by, after=highest_id(table.key, stored), where=where
    )


def update(rows: DataFrame, where: Column, values: Mapping[str, Column]) -> DataFrame:
    return rows.withColumns(
        {
            name: F.when(where, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def delete(rows: DataFrame, where: Column) -> DataFrame:
    return rows.filter(~where | where.isNull())


def update_matching(
    rows: DataFrame, keys: DataFrame, where: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that satisfy ``where`` and match a row of ``keys`` on all of its columns."""
    return update(
        _mark_matches(rows, keys, where), F.col(_MATCHED) & where, values
    ).select(*rows.columns)


def delete_matching(rows: DataFrame, keys: DataFrame, where: Column) -> DataFrame:
    """Delete the rows that satisfy ``where`` and match a row of ``keys`` on all of its columns."""
    return delete(_mark_matches(rows, keys, where), F.col(_MATCHED) & where).select(
        *rows.columns
    )


def _mark_matches(rows: DataFrame, keys: DataFrame, where: Column) -> DataFrame:
    match_keys = keys.distinct().withColumn(_MATCHED, F.lit(True))
    if not is_broadcastable(match_keys):
        match_keys = materialize(
            match_keys
        )  # The actual size is often far below the estimate
    if is_broadcastable(match_keys):
        return rows.join(match_keys, keys.columns, "left")
    # The join requires a shuffle, so join only the rows that could be affected and union the rest back in.
    marked_rows = lookup(rows.filter(where), {tuple(keys.columns): match_keys}, "left")
    return marked_rows.unionByName(delete(rows, where), allowMissingColumns=True)


def update_from(rows: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite columns with values from ``updates``, which is joined on ``key`` and has at most one row per key.

    Nulls also overwrite existing values. Updates with no matching key are ignored.
    """
    columns = [name for name in updates.columns if name != key]
    joined = rows.join(
        updates.select(key, F.struct(*columns).alias("_new")), key, "left"
    )
    new_values = F.col("_new")
    return update(
        joined, new_values.isNotNull(), {name: new_values[name] for name in columns}
    ).select(*rows.columns)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        rows.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*rows.columns)
    )


def upsert(stored: DataFrame, incoming: DataFrame, table: Table, on: str) -> DataFrame:
    """Merge ``incoming``, which has one row per natural key ``on``, into ``stored``.

    Matched stored rows keep their id and take all incoming values. Unmatched incoming rows are inserted with the next
    available ids. Returns the full table with an ``effect`` column: ``inserted``, ``changed``, ``confirmed``
    (overwritten with identical values), or ``untouched``.
    """
    incoming = materialize_if_large(
        conform_to_schema(incoming.withColumn(table.key, F.lit(None)), table)
    )
    inserted = with_sequential_ids(
        lookup(incoming, {on: stored.select(on)}, "left_anti"), stored, table, [on]
    )
    return overwrite(stored, incoming, table, on).unionByName(
        inserted.withColumn("effect", F.lit("inserted"))
    )


def overwrite(
    stored: DataFrame, incoming: DataFrame, table: Table, on: str
) -> DataFrame:
    """Apply the update step of an ``upsert`` to the stored rows, without inserting new ones."""
    values = F.struct(*table.value_columns)
    new_values = F.col("_new")
    effect = (
        F.when(new_values.isNull(), "untouched")
        .when(new_values == values, "confirmed")
        .otherwise("changed")
    )
    joined = stored.join(
        incoming.select(on, values.alias("_new")), on, "left"
    ).withColumn("effect", effect)
    updated = update(
        joined,
        new_values.isNotNull(),
        {name: new_values[name] for name in table.value_columns if name != on},
    )
    return updated.select(*table.columns, "effect")
