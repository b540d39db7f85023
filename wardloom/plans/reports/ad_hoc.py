"""Ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardloom.sources.database import Source, register_views


def run_sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` on a database snapshot, with each table registered as a view of the same name."""
    register_views(spark, source)
    return spark.sql(query)
