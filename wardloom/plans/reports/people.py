"""Reports on the personal details of doctors and patients."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import completed_years, timestamp
from wardloom.functions.text import email_domain
from wardloom.operators.joins import push_down_key_filter
from wardloom.operators.numbering import number_rows
from wardloom.schema import DEFAULT_AS_OF
from wardloom.sources.database import Source, load_snapshot

# Age group labels, youngest first, and the inclusive age bounds of the adult group.
CHILD = "Pediátrico"
ADULT = "Adulto"
SENIOR = "Tercera Edad (Riesgo)"
YOUNGEST_ADULT, OLDEST_ADULT = 18, 65


def people_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Build a numbered directory of distinct doctor and patient names, sorted in code point order."""
    tables = load_snapshot(spark, source)
    doctors = tables["doctors"].selectExpr(
        "first_name", "last_name", "'Doctor' AS tipo_persona"
    )
    patients = tables["patients"].selectExpr(
        "first_name", "last_name", "'Paciente' AS tipo_persona"
    )
    return number_rows(
        doctors.union(patients).distinct(),
        "sort_position",
        ["last_name", "first_name", "tipo_persona"],
    )


def patient_age_groups(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each patient's age in completed years and age group. Births after ``as_of`` give an age of 0 or less."""
    age = F.col("edad")
    age_group = (
        F.when(age < YOUNGEST_ADULT, CHILD)
        .when(age <= OLDEST_ADULT, ADULT)
        .otherwise(SENIOR)
    )
    return (
        load_snapshot(spark, source)["patients"]
        .select("patient_id", "first_name", "last_name", "birth_date")
        .withColumn("edad", completed_years(F.col("birth_date"), timestamp(as_of)))
        .withColumn("grupo_etario", age_group)
    )


def patient_email_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each patient's email domain, defined as everything after the first ``@``."""
    patients = load_snapshot(spark, source)["patients"]
    return patients.select(
        "patient_id", "email", email_domain(F.col("email")).alias("dominio")
    )


def patient_lookup(
    spark: SparkSession, source: Source, *, documents: Sequence[str] | None = None
) -> DataFrame:
    """Look up patients by the DNIs (national ids) in ``documents``, defaulting to those in the intake queue."""
    tables = load_snapshot(spark, source)
    patients = tables["patients"]
    if documents is not None:
        return patients.filter(F.col("dni").isin(list(documents)))
    lookup_keys = tables["intake_requests"].select("dni")
    return (
        push_down_key_filter(patients, "dni", lookup_keys)
        .join(lookup_keys.distinct(), "dni", "left_semi")
        .select(*patients.columns)
    )
