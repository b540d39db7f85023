"""Lookups, rejection rules and outputs for each kind of intake request.

The SQL expressions here can reference the request's own columns and the lookup columns added by the queue:

- ``stored_patient_id``, the existing patient with the request's ``dni``, and ``registered_by``, the id of the
  request that registers that dni in the same run;
- ``visit``, the appointment matching ``appointment_id``, and ``named_doctor_id``, the ``doctor_id`` if it exists;
- ``room_by_id`` and ``room_by_number``, the rooms matching ``room_id`` and ``room_number``;
- ``icu_room``, ``general_room`` and ``duty_doctor_id``, the defaults, chosen by lowest id in each category.

Each is null if the lookup finds no match. Rooms are assigned regardless of occupancy.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from wardloom.schema import ADMISSIONS, APPOINTMENTS, PATIENTS, Table

# Initial diagnosis recorded for each type of admission.
REFERRED_FROM_CONSULTATION = "Ingreso de Urgencia - Derivado de Consulta"
IN_PREFERRED_ROOM = "Observación Preferencial"
IN_FALLBACK_ROOM = "Observación Estándar (Fallback)"
IN_RESERVED_ROOM = "Ingreso Bloqueado Seguro"

# For request kinds that register a patient, these rules are evaluated before the kind's own ``obstacles``.
REGISTRATION_REJECTION_RULES = {
    "invalid_patient": "person_faults IS NOT NULL",
    "duplicate_dni": "stored_patient_id IS NOT NULL OR registered_by < request_id",
}


@dataclass(frozen=True)
class RequestKind:
    """Specification for one kind of intake request.

    ``looks_up`` lists the request columns used as lookup keys. ``obstacles`` maps rejection outcomes to SQL
    predicates; the first match rejects the request. If ``registers`` is true, the request inserts a patient. It
    inserts an admission if ``room`` is set, and an appointment otherwise.
    """

    name: str
    looks_up: tuple[str, ...]
    obstacles: Mapping[str, str]
    success: str
    doctor_id: str
    registers: bool = False
    patient_id: str = "NULL"
    room: str | None = None
    diagnosis: str = "NULL"

    @property
    def adds_to(self) -> list[Table]:
        return [
            *([PATIENTS] if self.registers else []),
            ADMISSIONS if self.room else APPOINTMENTS,
        ]


FROM_APPOINTMENT = RequestKind(
    "from_appointment",
    looks_up=("appointment_id",),
    obstacles={"unknown_appointment": "visit IS NULL", "no_room": "icu_room IS NULL"},
    success="'admitted'",
    patient_id="visit.patient_id",
    doctor_id="visit.doctor_id",
    room="icu_room",
    diagnosis=f"'{REFERRED_FROM_CONSULTATION}'",
)

WITH_FALLBACK = RequestKind(
    "with_fallback",
    looks_up=("dni", "room_id"),
    obstacles={
        "unavailable": "duty_doctor_id IS NULL OR coalesce(room_by_id, general_room) IS NULL"
    },
    success="IF(room_by_id IS NULL, 'fallback', 'preferred')",
    registers=True,
    doctor_id="duty_doctor_id",
    room="coalesce(room_by_id, general_room)",
    diagnosis=f"IF(room_by_id IS NULL, '{IN_FALLBACK_ROOM}', '{IN_PREFERRED_ROOM}')",
)

BY_NATURAL_KEY = RequestKind(
    "by_natural_key",
    looks_up=("dni", "room_number"),
    obstacles={
        "unknown_patient": "stored_patient_id IS NULL AND (registered_by < request_id) IS NOT TRUE",
        "unknown_room": "room_by_number IS NULL",
        "no_doctor": "duty_doctor_id IS NULL",
    },
    success="'admitted'",
    patient_id="stored_patient_id",
    doctor_id="duty_doctor_id",
    room="room_by_number",
    diagnosis=f"'{IN_RESERVED_ROOM}'",
)

REGISTER_AND_BOOK = RequestKind(
    "register_and_book",
    looks_up=("dni", "doctor_id"),
    obstacles={
        "missing_doctor": "doctor_id IS NULL",
        "unknown_doctor": "named_doctor_id IS NULL",
    },
    success="'booked'",
    registers=True,
    doctor_id="named_doctor_id",
)

ALL_KINDS = (FROM_APPOINTMENT, WITH_FALLBACK, BY_NATURAL_KEY, REGISTER_AND_BOOK)
