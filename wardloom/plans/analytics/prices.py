"""Room price history, derived from the price list in ``room_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import latest_per_key
from wardloom.operators.running import NearestNonNull, with_running_aggregates
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.temporal import asof_join
from wardloom.operators.validation import (
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.stays import billed_stays
from wardloom.schema import MONEY, MONEY_TOTAL, ROOMS
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)


def split_price_list(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the price list into valid entries, with rates rounded to cents, and rejected entries with a ``reason``."""
    valid, rejected = split_valid_and_rejected(with_rejection_reason(entries, ROOMS))
    return valid.withColumn("daily_rate", F.col("daily_rate").try_cast(MONEY)), rejected


def room_rate_history(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each room's type and rate from the price list, written to ``room_rate_history``.

    Each period runs from ``valid_from`` up to ``valid_to``, which is null for the current period. Entries with the
    same room and timestamp are deduplicated, keeping the highest ``change_id``.
    """

    def plan(tables: Snapshot) -> Change:
        valid, _ = split_price_list(tables["room_changes"])
        attributes = F.struct("room_type", "daily_rate")
        has_changed = ~attributes.eqNullSafe(F.col("terms_before"))
        entries = with_running_aggregates(
            materialize_if_large(
                latest_per_key(valid, ["room_number", "changed_at"], ["change_id"])
            ),
            ["room_number"],
            ["changed_at"],
            {"terms_before": NearestNonNull(attributes, exclusive=True)},
            {
                "valid_to": NearestNonNull(
                    F.when(has_changed, F.col("changed_at")),
                    exclusive=True,
                    backward=True,
                )
            },
        )
        periods = entries.filter(has_changed).selectExpr(
            "room_number",
            "changed_at AS valid_from",
            "valid_to",
            "room_type",
            "daily_rate",
        )
        return Change(replace={"room_rate_history": periods})

    return Database(spark, source, target).apply("room_rate_history", plan)[
        "room_rate_history"
    ]


def rebill_stays_at_dated_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Price each stay that has both dates at the rate in effect on admission and at the current rate.

    A stay that began before its room's first price entry has a null ``change_id`` and falls back to the current rate.
    """
    tables = load_snapshot(spark, source)
    valid, _ = split_price_list(tables["room_changes"])
    stays = billed_stays(
        tables["admissions"], tables["rooms"], "admission_id", "admission_date"
    )
    priced_stays = asof_join(
        materialize_if_large(stays.drop("room_id", "room_type", "amount")),
        valid.withColumnRenamed("daily_rate", "listed_rate"),
        "room_number",
        row_id="admission_id",
        row_time="admission_date",
        history_time="changed_at",
        preference=F.col("change_id"),
        values=["change_id", "listed_rate"],
    ).withColumn("dated_rate", F.coalesce("listed_rate", "daily_rate"))
    return priced_stays.select(
        "admission_id",
        "billed_days",
        "change_id",
        "dated_rate",
        F.expr("billed_days * dated_rate").cast(MONEY_TOTAL).alias("dated_amount"),
        F.expr("billed_days * daily_rate").cast(MONEY_TOTAL).alias("current_amount"),
    )
