"""Jobs that insert, upsert and reprice rooms, and project room budgets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.money import decimal_literal, round_to_cents
from wardloom.operators.changes import (
    conform_to_schema,
    latest_per_key,
    with_sequential_ids,
)
from wardloom.operators.numbering import highest_id
from wardloom.operators.validation import (
    Rule,
    reason,
    row_rules,
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.analytics.prices import split_price_list
from wardloom.plans.maintenance.refusals import reject_if_invalid
from wardloom.plans.rewrites import apply_stored_layout, upsert_by_key, with_effects
from wardloom.schema import BUDGET_PROJECTIONS, GENERAL, INTENSIVE_CARE, PRIVATE, ROOMS
from wardloom.sources.database import (
    FIRST_RUN,
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
)

# Rooms in the new wing, as (room_number, room_type, daily_rate).
NEW_WING = (
    ("F-101", GENERAL, Decimal("120.00")),
    ("F-102", GENERAL, Decimal("120.00")),
    ("F-103", PRIVATE, Decimal("250.50")),
    ("F-104", INTENSIVE_CARE, Decimal("450.00")),
    ("F-105", INTENSIVE_CARE, Decimal("450.00")),
)

# Standard price increase: a multiplier per room type, with a default for unlisted types.
PRICE_FACTORS = {INTENSIVE_CARE: Decimal("1.15"), PRIVATE: Decimal("1.10")}
DEFAULT_PRICE_FACTOR = Decimal("1.05")

STANDARD_TAX_RATE = Decimal("0.16")


def insert_rooms(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rooms: Sequence[tuple[str, str, Decimal]] = NEW_WING,
    run_id: str | None = None,
) -> DataFrame:
    """Insert ``rooms``, given as (number, type, rate), assigning the next ids in input order. Returns all rooms.

    If any room fails validation or has a duplicate number, the whole batch is rejected; see ``refused_new_rooms``.
    """
    new_df = _create_rooms_df(spark, rooms)

    def plan(snapshot: Snapshot) -> Change:
        existing_df = snapshot["rooms"]
        number_counts = (
            existing_df.select("room_number")
            .union(new_df.select("room_number"))
            .filter(F.col("room_number").isin([number for number, _, _ in rooms]))
            .groupBy("room_number")
            .agg(F.count("*").alias("holders"))
        )
        rules = [*row_rules(ROOMS), Rule("unique", "room_number", "holders > 1")]
        validated_df = new_df.join(number_counts, "room_number", "left").select(
            *ROOMS.value_columns, reason(rules).alias("reason")
        )
        inserts_df = conform_to_schema(
            new_df.withColumn(
                "room_id", F.col("room_id") + highest_id("room_id", existing_df)
            ),
            ROOMS,
        )
        return reject_if_invalid(
            snapshot,
            Change(append={"rooms": inserts_df}),
            validated_df,
            "refused_new_rooms",
        )

    return Database(spark, source, target).apply("insert_rooms", plan, run_id)["rooms"]


def upsert_rooms(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert room types and rates from the price list, using the latest valid entry per room number.

    Returns all rooms with an ``outcome`` of ``inserted``, ``updated`` or ``untouched``. Invalid entries are written to
    ``rejected_room_changes``. Only files containing changed rooms are rewritten, so a rerun is a no-op.
    """
    database = Database(spark, source, target)
    valid_df, rejected_df = split_price_list(database.tables["room_changes"])

    def plan(snapshot: Snapshot) -> Change:
        upsert = upsert_by_key(
            snapshot,
            ROOMS,
            latest_per_key(valid_df, ["room_number"], ["changed_at", "change_id"]),
        )
        return upsert | snapshot.gaining(
            "rejected_room_changes", rejected_df.distinct(), "change_id"
        )

    merged_df = with_effects(
        database.tables, database.apply("upsert_rooms", plan, run_id), ROOMS
    )
    listed_numbers = valid_df.selectExpr("room_number", "true AS is_listed").distinct()
    outcome = "CASE WHEN effect = 'inserted' THEN effect WHEN is_listed THEN 'updated' ELSE 'untouched' END AS outcome"
    return merged_df.join(listed_numbers, "room_number", "left").selectExpr(
        *ROOMS.columns, outcome
    )


def upsert_listed_rooms(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rooms: Sequence[tuple[str, str, Decimal]],
    run_id: str | None = None,
) -> DataFrame:
    """Atomically upsert ``rooms``, given as (number, type, rate), by room number.

    A duplicate number or validation failure rejects the whole batch; see ``refused_listed_rooms``. Only files
    containing changed rooms are rewritten. Returns all rooms with an ``outcome`` of ``inserted``, ``updated`` or
    ``untouched``.
    """
    incoming_df = _create_rooms_df(spark, rooms)
    number_counts = Counter(number for number, _, _ in rooms)
    is_duplicate = F.col("room_number").isin(
        [number for number, count in number_counts.items() if count > 1]
    )
    rules = [*row_rules(ROOMS), Rule("unique", "room_number", "repeats")]
    error_table = "refused_listed_rooms"
    validated_df = incoming_df.withColumn("repeats", is_duplicate).select(
        *ROOMS.value_columns, reason(rules).alias("reason")
    )

    def plan(snapshot: Snapshot) -> Change:
        change = reject_if_invalid(snapshot, Change(), validated_df, error_table)
        return (
            change
            if change.refusal
            else change | upsert_by_key(snapshot, ROOMS, incoming_df)
        )

    database = Database(spark, source, target)
    existing_df = database.tables["rooms"].filter(
        F.col("room_number").isin(list(number_counts))
    )
    after = database.apply("upsert_listed_rooms", plan, run_id)
    upserted_numbers = (
        []
        if error_table in after and after.stored(error_table).folders
        else list(number_counts)
    )
    existing_numbers = (
        [number for (number,) in existing_df.select("room_number").distinct().collect()]
        if upserted_numbers
        else []
    )
    outcome = F.when(F.col("room_number").isin(existing_numbers), "updated").when(
        F.col("room_number").isin(upserted_numbers), "inserted"
    )
    return after["rooms"].withColumn("outcome", outcome.otherwise("untouched"))


def _create_rooms_df(
    spark: SparkSession, rooms: Sequence[tuple[str, str, Decimal]]
) -> DataFrame:
    """Create a DataFrame from ``rooms``, using each room's 1-based position as its id."""
    if not rooms:
        raise ValueError("give at least one room")
    literal_rows = [
        (F.lit(position), F.lit(number), F.lit(room_type), decimal_literal(rate))
        for position, (number, room_type, rate) in enumerate(rooms, start=1)
    ]
    room_structs = F.array(
        *(
            F.struct(*(value.alias(name) for value, name in zip(row, ROOMS.columns)))
            for row in literal_rows
        )
    )
    return spark.range(1, numPartitions=1).select(F.inline(room_structs))


def reprice_rooms(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    factors: Mapping[str, Decimal] = PRICE_FACTORS,
    other_factor: Decimal = DEFAULT_PRICE_FACTOR,
    run_id: str = FIRST_RUN,
) -> DataFrame:
    """Multiply every room's rate by the factor for its type and round to cents. Returns all rooms.

    If any new rate overflows its column, the whole update is rejected; see ``refused_room_rates``.
    """

    def plan(snapshot: Snapshot) -> Change:
        factor_exprs = [
            F.when(F.col("room_type") == room_type, decimal_literal(factor))
            for room_type, factor in factors.items()
        ]
        new_rate = round_to_cents(
            F.col("daily_rate")
            * F.coalesce(*factor_exprs, decimal_literal(other_factor))
        )
        repriced_df = snapshot["rooms"].withColumn("daily_rate", new_rate)
        bounds_rules = [
            rule for rule in row_rules(ROOMS, ["daily_rate"]) if rule.kind == "bounds"
        ]
        change = Change(
            replace={
                "rooms": apply_stored_layout(
                    snapshot,
                    ROOMS,
                    conform_to_schema(repriced_df, ROOMS),
                    in_place=True,
                )
            }
        )
        return reject_if_invalid(
            snapshot,
            change,
            repriced_df.withColumn("reason", reason(bounds_rules)),
            "refused_room_rates",
        )

    return Database(spark, source, target).apply("reprice_rooms", plan, run_id)["rooms"]


def project_room_budget(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    tax_rate: Decimal,
    run_id: str = FIRST_RUN,
) -> DataFrame:
    """Append each room's base rate, tax and total to the budget table. Returns the budget table.

    Rooms whose total overflows its column are written to ``rejected_budget_rows``.
    """
    budget = BUDGET_PROJECTIONS

    def plan(snapshot: Snapshot) -> Change:
        valid_df, rejected_df = split_valid_and_rejected(
            with_rejection_reason(taxed_rates(snapshot["rooms"], tax_rate), budget)
        )
        numbered_df = with_sequential_ids(
            valid_df, snapshot[budget.name], budget, ["room_id"]
        )
        return Change(
            append={
                budget.name: conform_to_schema(numbered_df, budget),
                "rejected_budget_rows": rejected_df,
            }
        )

    return Database(spark, source, target).apply("project_room_budget", plan, run_id)[
        budget.name
    ]


def project_standard_room_budget(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Run ``project_room_budget`` at the standard VAT rate of 16%."""
    return project_room_budget(spark, source, target, tax_rate=STANDARD_TAX_RATE)


def taxed_rates(rooms: DataFrame, tax_rate: Decimal) -> DataFrame:
    """Return each room's ``base_rate``, its ``tax_amount`` rounded to cents, and their sum as ``total_estimated``."""
    return (
        rooms.selectExpr("room_id", "room_number", "daily_rate AS base_rate")
        .withColumn(
            "tax_amount", round_to_cents(F.col("base_rate") * decimal_literal(tax_rate))
        )
        .withColumn("total_estimated", F.col("base_rate") + F.col("tax_amount"))
    )
