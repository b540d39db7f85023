"""Revenue and length-of-stay analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import elapsed_seconds
from wardloom.operators.joins import lookup
from wardloom.operators.quantiles import compute_exact_stats
from wardloom.plans.stays import billed_stays, billing_totals, finished_stays
from wardloom.schema import MONEY_TOTAL
from wardloom.sources.database import Source, load_snapshot


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up stay revenue by building, department and room type, with additive subtotals.

    ``detail_level`` is the number of dimensions a row is grouped by. It also distinguishes a null location from
    the grand total.
    """
    tables = load_snapshot(spark, source)
    dimensions = ["location", "department_id", "room_type"]
    measures = ["stay_count", "billed_days", "revenue"]
    # Pre-aggregate to the finest grain so that the rollup does not expand every stay into four rows.
    base_totals = (
        billed_stays(tables["admissions"], tables["rooms"], doctors=tables["doctors"])
        .groupBy("department_id", "room_type")
        .agg(*billing_totals())
        .join(tables["departments"], "department_id")
    )
    detail_level = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        base_totals.rollup(*dimensions)
        .agg(
            detail_level.alias("detail_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("detail_level", *dimensions, *measures)
    )


def stay_length_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the length in hours of finished stays by department and room type, with exact percentiles."""
    tables = load_snapshot(spark, source)
    seconds = elapsed_seconds(F.col("admission_date"), F.col("discharge_date"))
    stays = lookup(
        finished_stays(tables["admissions"]).select(
            "admission_id", "room_id", "doctor_id", seconds.alias("seconds")
        ),
        {
            "doctor_id": tables["doctors"].select("doctor_id", "department_id"),
            "room_id": tables["rooms"].select("room_id", "room_type"),
        },
    )
    group_columns = ["department_id", "room_type"]
    stats = compute_exact_stats(
        stays, group_columns, "seconds", {"median": 50, "p90": 90}
    )
    in_hours = [
        (F.col(name).cast("double") / 3600).alias(f"{name}_hours")
        for name in ("mean", "median", "p90", "max")
    ]
    return stats.select(*group_columns, F.col("count").alias("stay_count"), *in_hours)


def approx_stay_cost_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    levels: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate cost percentiles for finished stays, per room type.

    Each estimate is the cost of an actual stay, with a relative rank error of at most ``1 / accuracy``. Only
    quantile sketches are shuffled.
    """
    tables = load_snapshot(spark, source)
    estimates = F.percentile_approx(
        "amount", [level / 100 for level in levels], accuracy
    )
    return (
        billed_stays(finished_stays(tables["admissions"]), tables["rooms"])
        .groupBy("room_type")
        .agg(
            F.count("*").alias("stay_count"),
            F.map_from_arrays(F.lit(list(levels)), estimates).alias("estimates"),
        )
        .select(
            "room_type",
            "stay_count",
            F.explode("estimates").alias("percentile_level", "cost"),
        )
        .select(
            "room_type",
            "percentile_level",
            "stay_count",
            F.col("cost").cast(MONEY_TOTAL).alias("cost_estimate"),
        )
    )
