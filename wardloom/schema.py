"""The tables of the hospital database: column types, keys, defaults and the rules that their rows must keep.

Every reader, validator and loader works from these declarations; no schema is ever inferred.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The run time of a job that is given none. It is fixed so that a rerun gives the same result on any day.
DEFAULT_AS_OF = datetime(2023, 11, 1)

# Stored values are Spanish: appointment statuses, room types and genders.
SCHEDULED, COMPLETED, CANCELLED = STATUSES = ("Programada", "Completada", "Cancelada")
GENERAL, INTENSIVE_CARE, PRIVATE = ROOM_TYPES = ("General", "UCI", "Privada")
GENDERS = ("M", "F", "O")

ID = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)


@dataclass(frozen=True)
class ForeignKey:
    """A named rule that a column holds a primary key of ``parent``. Both columns have the same name."""

    name: str
    parent: str


@dataclass(frozen=True)
class Field:
    """A column and its rules.

    ``check`` is a SQL condition that must not be false. ``default`` maps the time of an insert to the value
    that the column takes when it is left out.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    check: str | None = None
    default: Callable[[Column], Column] | None = None
    foreign_key: ForeignKey | None = None


class Table:
    """A named list of fields, the first of which identifies a row."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields

    @classmethod
    def like(cls, name: str, schema: StructType) -> Table:
        """A table with these columns and no rules."""
        return cls(name, *(Field(column.name, column.dataType) for column in schema))

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """All columns but the key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> dict[str, ForeignKey]:
        """The foreign keys, by column name."""
        return {
            field.name: field.foreign_key for field in self.fields if field.foreign_key
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _without_constraints(*fields: Field) -> list[Field]:
    """The same columns without their rules, for inputs that have not been validated yet."""
    return [Field(field.name, field.type) for field in fields]


DEPARTMENTS = Table(
    "departments",
    Field("department_id", ID),
    Field("name", TEXT, required=True, unique=True, max_length=100),
    Field("location", TEXT, max_length=50),
    Field("is_active", FLAG, default=lambda now: F.lit(True)),
)

DOCTORS = Table(
    "doctors",
    Field("doctor_id", ID),
    Field("first_name", TEXT, required=True, max_length=50),
    Field("last_name", TEXT, required=True, max_length=50),
    Field("license_number", TEXT, required=True, unique=True, max_length=20),
    Field("hire_date", DATE, default=lambda now: now.cast(DATE)),
    Field(
        "department_id",
        ID,
        required=True,
        foreign_key=ForeignKey("fk_doctor_dept", "departments"),
    ),
)

PATIENTS = Table(
    "patients",
    Field("patient_id", ID),
    Field("dni", TEXT, required=True, unique=True, max_length=20),
    Field("first_name", TEXT, required=True, max_length=50),
    Field("last_name", TEXT, required=True, max_length=50),
    Field("birth_date", DATE, required=True),
    Field("gender", TEXT, max_length=1, check=f"gender IN {GENDERS}"),
    Field("email", TEXT, max_length=100),
)

ROOMS = Table(
    "rooms",
    Field("room_id", ID),
    Field("room_number", TEXT, required=True, unique=True, max_length=10),
    Field(
        "room_type",
        TEXT,
        required=True,
        max_length=20,
        check=f"room_type IN {ROOM_TYPES}",
    ),
    Field("daily_rate", MONEY, required=True, check="round(daily_rate, 2) >= 0"),
)

APPOINTMENTS = Table(
    "appointments",
    Field("appointment_id", ID),
    Field("date_time", TIMESTAMP, required=True),
    Field(
        "status",
        TEXT,
        max_length=20,
        check=f"status IN {STATUSES}",
        default=lambda now: F.lit(SCHEDULED),
    ),
    Field(
        "patient_id",
        ID,
        required=True,
        foreign_key=ForeignKey("fk_app_patient", "patients"),
    ),
    Field(
        "doctor_id",
        ID,
        required=True,
        foreign_key=ForeignKey("fk_app_doctor", "doctors"),
    ),
)

ADMISSIONS = Table(
    "admissions",
    Field("admission_id", ID),
    Field("admission_date", TIMESTAMP, default=lambda now: now),
    Field("discharge_date", TIMESTAMP, check="discharge_date >= admission_date"),
    Field("diagnosis", TEXT, required=True),
    Field(
        "patient_id",
        ID,
        required=True,
        foreign_key=ForeignKey("fk_adm_patient", "patients"),
    ),
    Field("room_id", ID, required=True, foreign_key=ForeignKey("fk_adm_room", "rooms")),
    Field(
        "doctor_id",
        ID,
        required=True,
        foreign_key=ForeignKey("fk_adm_doctor", "doctors"),
    ),
)

# Parents come before the tables that refer to them.
CORE_TABLES = (DEPARTMENTS, DOCTORS, PATIENTS, ROOMS, APPOINTMENTS, ADMISSIONS)

# Their columns, each once; columns of one name have one type.
CORE_FIELDS = tuple(
    {field.name: field for table in CORE_TABLES for field in table.fields}.values()
)

CANCELLATION_AUDIT = Table(
    "audit_cancelled_appointments",
    Field("audit_id", ID),
    Field("original_appt_id", ID),
    Field("cancel_date", TIMESTAMP, default=lambda now: now),
    Field("patient_full_name", TEXT, max_length=100),
    Field("doctor_full_name", TEXT, max_length=100),
    Field("scheduled_date", TIMESTAMP),
)

BUDGET_PROJECTIONS = Table(
    "budget_projections",
    Field("projection_id", ID),
    Field("room_number", TEXT),
    Field("base_rate", MONEY),
    Field("tax_amount", MONEY),
    Field("total_estimated", MONEY),
)

APPOINTMENTS_ARCHIVE = Table(
    "appointments_archive",
    *_without_constraints(*APPOINTMENTS.fields),
    Field("archived_at", TIMESTAMP, default=lambda now: now),
)

# Tables that maintenance jobs create on first use.
DERIVED_TABLES = (CANCELLATION_AUDIT, BUDGET_PROJECTIONS, APPOINTMENTS_ARCHIVE)

LOAD_LINES = Table(
    "load_lines",
    Field("line_id", ID),
    Field("load_id", ID),
    Field("target_table", TEXT),
    Field("csv_line", TEXT),
)

EXPORT_LINES = Table(
    "export_lines",
    Field("line_id", ID),
    Field("export_id", ID),
    Field("folder", TEXT),
    Field("column_list", ArrayType(TEXT)),
    Field("file_id", ID),
    Field("line_text", TEXT),
)

STAGED_PATIENTS = Table(
    "staged_patients", Field("row_id", ID), *_without_constraints(*PATIENTS.fields)
)

STAGED_ADMISSIONS = Table(
    "staged_admissions",
    Field("row_id", ID),
    *_without_constraints(*ADMISSIONS.fields),
    Field("omitted_columns", ArrayType(TEXT)),
    Field("received_at", TIMESTAMP),
)

ROOM_CHANGES = Table(
    "room_changes",
    Field("change_id", ID),
    Field("changed_at", TIMESTAMP),
    Field("room_number", TEXT),
    Field("room_type", TEXT),
    Field("daily_rate", DecimalType(18, 4)),
)

INTAKE_REQUESTS = Table(
    "intake_requests",
    Field("request_id", ID),
    Field("request_kind", TEXT),
    Field("requested_at", TIMESTAMP),
    Field("appointment_id", ID),
    *_without_constraints(*PATIENTS.fields[1:]),
    Field("room_id", ID),
    Field("room_number", TEXT),
    Field("doctor_id", ID),
)

APPOINTMENT_FEED = Table(
    "appointment_feed",
    Field("event_id", ID),
    Field("event_time", TIMESTAMP),
    Field("received_at", TIMESTAMP),
    Field("change_kind", TEXT),
    *_without_constraints(*APPOINTMENTS.fields),
)

# Data on its way in, which may break any rule.
INPUT_TABLES = (
    LOAD_LINES,
    EXPORT_LINES,
    STAGED_PATIENTS,
    STAGED_ADMISSIONS,
    ROOM_CHANGES,
    INTAKE_REQUESTS,
    APPOINTMENT_FEED,
)

TABLES = {table.name: table for table in (*CORE_TABLES, *DERIVED_TABLES, *INPUT_TABLES)}
