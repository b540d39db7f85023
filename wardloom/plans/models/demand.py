"""Appointment demand forecasting by department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.operators.sizes import materialize_if_large
from wardloom.sources.database import Source, load_snapshot

# Pseudo-count that smooths each department's weekday distribution towards the hospital-wide distribution.
_PRIOR_APPOINTMENTS = 500


def forecast_department_demand(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2023, 10, 1),
    days: int = 28,
    half_life_weeks: float = 6.0,
) -> DataFrame:
    """Forecast daily appointment counts per department for ``days`` days from ``start``, using earlier appointments.

    Each forecast is the department's weekly volume times its weekday share. The volume is an exponentially weighted
    mean of past weeks with a half-life of ``half_life_weeks``. Weekday shares of small departments are smoothed
    towards the hospital-wide shares. The model only needs sums, so all departments are fitted in one pass.
    """
    tables = load_snapshot(spark, source)
    start_ts = timestamp(start)
    decay = 0.5 ** (1 / half_life_weeks)
    doctor_stats = (
        tables["appointments"]
        .filter(F.col("date_time") < start_ts)
        .withColumns(
            {
                "weeks_ago": F.ceil(F.datediff(start_ts, "date_time") / 7),
                "weekday": F.weekday("date_time"),
            }
        )
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("total"),
            F.sum(F.pow(F.lit(decay), F.col("weeks_ago") - 1)).alias("discounted"),
            F.max("weeks_ago").alias("weeks"),
            *(F.expr(f"count_if(weekday = {day}) AS on_{day}") for day in range(7)),
        )
    )
    department_stats = materialize_if_large(
        doctor_stats.join(tables["doctors"], "doctor_id")
        .groupBy("department_id")
        .agg(
            F.sum("total").alias("total"),
            F.sum("discounted").alias("discounted"),
            F.max("weeks").alias("weeks"),
            F.array(*(F.sum(f"on_{day}") for day in range(7))).alias("by_weekday"),
        )
    )
    hospital_shares = department_stats.agg(
        F.array(*(F.expr(f"sum(by_weekday[{day}]) / sum(total)") for day in range(7)))
    )

    weekday = F.weekday("forecast_date")
    prior_count = _PRIOR_APPOINTMENTS * F.get(hospital_shares.scalar(), weekday)
    share = (F.get("by_weekday", weekday) + prior_count) / (
        F.col("total") + _PRIOR_APPOINTMENTS
    )
    weekly_volume = (
        F.col("discounted") * (1 - decay) / (1 - F.pow(F.lit(decay), "weeks"))
    )
    return (
        department_stats.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("forecast_date", F.date_add(start_ts, "offset"))
        .select(
            "department_id",
            "forecast_date",
            (weekly_volume * share).alias("predicted_count"),
        )
    )
