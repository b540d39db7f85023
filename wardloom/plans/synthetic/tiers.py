"""Size tiers for the synthetic database, with the row counts and value formats of each."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass, replace

from wardloom.schema import (
    COMPLETED,
    GENERAL,
    INTENSIVE_CARE,
    ROOM_TYPES,
    SCHEDULED,
    STATUSES,
)

TIER_ENV_VAR = "WARDLOOM_TIER"


@dataclass(frozen=True)
class CodeFormat:
    """Format of a unique code: ``prefix`` plus a number, sequential from ``start`` or random if ``digits`` is set."""

    prefix: str
    start: int = 0
    digits: int | None = None


@dataclass(frozen=True)
class Tier:
    """Row counts per table and settings for the generated values.

    A ``detailed`` tier has buildings, hire dates, email addresses, alternating genders, and timestamps spread over
    2023. Other tiers use defaults for optional columns and year-to-date timestamps as of the run.
    """

    rows: Mapping[str, int]
    room_number: CodeFormat
    license_number: CodeFormat
    dni: CodeFormat
    stay_days: tuple[int, int]
    room_types: tuple[str, ...] = ROOM_TYPES
    statuses: tuple[str, ...] = STATUSES
    fixed_diagnosis: str | None = None
    detailed: bool = False

    def with_rows(self, row_counts: Mapping[str, int]) -> Tier:
        return replace(self, rows={**self.rows, **row_counts})

    def scaled(self, factor: float) -> Tier:
        return self.with_rows(
            {name: math.ceil(count * factor) for name, count in self.rows.items()}
        )


LIGHT = Tier(
    rows=dict(
        departments=10,
        rooms=20,
        doctors=15,
        patients=50,
        appointments=100,
        admissions=30,
    ),
    room_number=CodeFormat("RM-", digits=3),
    license_number=CodeFormat("LIC-", digits=5),
    dni=CodeFormat("", digits=11),
    stay_days=(1, 5),
    statuses=(SCHEDULED, COMPLETED),
)

MODERATE = Tier(
    rows=dict(
        departments=20,
        rooms=100,
        doctors=50,
        patients=5_000,
        appointments=15_000,
        admissions=2_000,
    ),
    room_number=CodeFormat("R-"),
    license_number=CodeFormat("LIC-"),
    dni=CodeFormat("DNI-"),
    stay_days=(2, 2),
    room_types=(GENERAL, INTENSIVE_CARE),
    statuses=(SCHEDULED,),
    fixed_diagnosis="Obs",
)

MASSIVE = Tier(
    rows=dict(
        departments=50,
        rooms=500,
        doctors=200,
        patients=100_000,
        appointments=1_000_000,
        admissions=200_000,
    ),
    room_number=CodeFormat("H-", start=100),
    license_number=CodeFormat("LIC-", digits=5),
    dni=CodeFormat("DNI-", start=10_000),
    stay_days=(1, 15),
    detailed=True,
)

TIERS = {"leve": LIGHT, "moderado": MODERATE, "masivo": MASSIVE}


def choose_tier(tier_name: str | None) -> Tier:
    """Return the tier named by ``tier_name``, or by ``WARDLOOM_TIER`` if None. Unknown names fall back to ``LIGHT``."""
    return TIERS.get(
        os.environ.get(TIER_ENV_VAR) if tier_name is None else tier_name, LIGHT
    )
