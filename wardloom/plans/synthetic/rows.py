"""Synthetic row generation for each table.

Every value is a function of the seed and the row ID, and parent IDs range from 1 to n. Generation therefore needs no
joins or shuffles, foreign keys are valid by construction, and the output does not depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.functions.draws import KeyedRandom
from wardloom.operators.changes import conform_to_schema, fill_defaults
from wardloom.plans.synthetic import vocabulary
from wardloom.plans.synthetic.tiers import CodeFormat, Tier
from wardloom.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    DEFAULT_AS_OF,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    ROOMS,
    Table,
)

# For detailed tiers: the start timestamp, and the ranges after it for appointments (minutes) and admissions (days).
FIRST_TIME = datetime(2023, 1, 1, 8)
APPOINTMENT_MINUTES = 525_600
ADMISSION_DAYS = 300
BUILDINGS = "ABCDE"
LOWEST_RATE, HIGHEST_RATE = 50, 500
OLDEST_AGE, LONGEST_SERVICE_YEARS = 115, 10

_FEWEST_ROWS_PER_TASK = 50_000
_MOST_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Generator:
    """Generates the synthetic tables for a ``tier``."""

    spark: SparkSession
    tier: Tier
    seed: int = 0
    as_of: datetime = DEFAULT_AS_OF

    def table(self, table: Table, tasks: int | None = None) -> DataFrame:
        row_count = self.tier.rows[table.name]
        generate_columns = {
            DEPARTMENTS: self._department,
            DOCTORS: self._doctor,
            PATIENTS: self._patient,
            ROOMS: self._room,
            APPOINTMENTS: self._appointment,
            ADMISSIONS: self._admission,
        }[table]
        rng = KeyedRandom(F.col("id"), f"{self.seed}/{table.name}")
        values = {table.key: rng.key + 1, **generate_columns(rng, row_count)}
        for column, foreign_key in table.foreign_keys.items():
            parent_count = self.tier.rows[foreign_key.parent]
            if row_count and not parent_count:
                raise ValueError(
                    f"cannot invent {table.name} without any {foreign_key.parent}"
                )
            values[column] = rng.integer(column, 1, max(parent_count, 1))
        df = self.spark.range(
            0, row_count, numPartitions=tasks or self._task_count(row_count)
        ).withColumns(values)
        return conform_to_schema(fill_defaults(df, table, timestamp(self.as_of)), table)

    def _task_count(self, row_count: int) -> int:
        target_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(row_count / _MOST_ROWS_PER_TASK),
        )
        return min(target_tasks, row_count // _FEWEST_ROWS_PER_TASK + 1)

    def _department(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        name = F.format_string(
            "Departamento %s %d", rng.choice("name", vocabulary.SPECIALTIES), rng.key
        )
        if not self.tier.detailed:
            return {"name": name, "location": rng.integer("location", 1, 9999)}
        building = F.substr(F.lit(BUILDINGS), rng.key % len(BUILDINGS) + 1, F.lit(1))
        return {"name": name, "location": F.concat(F.lit("Edificio "), building)}

    def _doctor(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        values = {
            **_name_columns(rng),
            "license_number": _generate_unique_value(
                self.tier.license_number, rng, row_count, DOCTORS
            ),
        }
        if self.tier.detailed:
            values["hire_date"] = self._day_since(
                rng, self._years_ago(LONGEST_SERVICE_YEARS)
            )
        return values

    def _patient(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        values = {
            **_name_columns(rng),
            "dni": _generate_unique_value(self.tier.dni, rng, row_count, PATIENTS),
            "birth_date": self._day_since(
                rng, self._years_ago(OLDEST_AGE + 1) + timedelta(days=1)
            ),
        }
        if not self.tier.detailed:
            return {**values, "gender": rng.choice("gender", "MF")}
        email_prefix = F.lower(
            F.concat_ws(".", values["first_name"], values["last_name"])
        )
        email = F.concat(email_prefix, rng.key.cast("string"), F.lit("@example.com"))
        return {
            **values,
            "gender": F.when(rng.key % 2 == 0, "M").otherwise("F"),
            "email": email,
        }

    def _room(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        return {
            "room_number": _generate_unique_value(
                self.tier.room_number, rng, row_count, ROOMS
            ),
            "room_type": rng.choice("room_type", self.tier.room_types),
            "daily_rate": rng.integer(
                "cents", 100 * LOWEST_RATE, 100 * HIGHEST_RATE
            ).cast("decimal(10,0)")
            / 100,
        }

    def _appointment(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        appointment_time = self._time(rng, APPOINTMENT_MINUTES, "MINUTE")
        return {
            "date_time": appointment_time,
            "status": rng.choice("status", self.tier.statuses),
        }

    def _admission(self, rng: KeyedRandom, row_count: int) -> dict[str, Column]:
        start = self._time(rng, ADMISSION_DAYS, "DAY")
        diagnosis = F.concat_ws(
            " ",
            rng.choice("condition", vocabulary.CONDITIONS),
            rng.choice("severity", vocabulary.SEVERITIES),
            rng.choice("course", [f"{course}." for course in vocabulary.COURSES]),
        )
        return {
            "admission_date": start,
            "discharge_date": start
            + rng.integer("stay", *self.tier.stay_days) * F.expr("INTERVAL 1 DAY"),
            "diagnosis": (
                diagnosis
                if self.tier.fixed_diagnosis is None
                else F.lit(self.tier.fixed_diagnosis)
            ),
        }

    def _time(self, rng: KeyedRandom, max_offset: int, unit: str) -> Column:
        """Return a random timestamp up to ``max_offset`` whole units after ``FIRST_TIME``.

        Non-detailed tiers instead pick any second from the start of the year to ``as_of``.
        """
        start = FIRST_TIME
        if not self.tier.detailed:
            start = datetime(self.as_of.year, 1, 1)
            max_offset = int((self.as_of - start).total_seconds())
            unit = "SECOND"
        return timestamp(start) + rng.integer("time", 0, max_offset) * F.expr(
            f"INTERVAL 1 {unit}"
        )

    def _day_since(self, rng: KeyedRandom, start: date) -> Column:
        return F.date_add(
            timestamp(start),
            rng.integer("day", 0, (self.as_of.date() - start).days).cast("int"),
        )

    def _years_ago(self, years: int) -> date:
        as_of_date = self.as_of.date()
        is_leap_day = (as_of_date.month, as_of_date.day) == (2, 29)
        return as_of_date.replace(
            year=as_of_date.year - years, day=28 if is_leap_day else as_of_date.day
        )


def _name_columns(rng: KeyedRandom) -> dict[str, Column]:
    return {
        "first_name": rng.choice("first_name", vocabulary.FIRST_NAMES),
        "last_name": rng.choice("last_name", vocabulary.LAST_NAMES),
    }


def _generate_unique_value(
    code_format: CodeFormat, rng: KeyedRandom, row_count: int, table: Table
) -> Column:
    """Generate a code for the table's unique column, falling back to the row index in base 36 if it is too long.

    The fallback contains no hyphen, so it cannot collide with a prefixed code.
    """
    (max_length,) = (field.max_length for field in table.fields if field.unique)
    if code_format.digits is None:
        digits = len(str(row_count - 1 + code_format.start))
        number = (rng.key + code_format.start).cast("string")
    else:
        digits = max(code_format.digits, len(str(row_count - 1)))
        number = F.lpad(rng.distinct_number("code", digits).cast("string"), digits, "0")
    code = F.concat(F.lit(code_format.prefix), number)
    if len(code_format.prefix) + digits <= max_length:
        return code
    return F.when(F.length(code) <= max_length, code).otherwise(
        F.conv(rng.key.cast("string"), 10, 36)
    )
