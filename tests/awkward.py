"""Generate a small database covering the edge cases its schema allows.

It includes ids beyond 32 bits, orphaned foreign keys, ties, boundary timestamps, reversed date ranges, unusual text,
and hot keys covering a third of a table. All names, identity documents, addresses and corrupt records are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import parse_datetime

NAMES = [
    "Ana",
    "ana",
    " Ana ",
    "Anna",
    "Ána",
    "Ána",
    "Luis",
    "Luís",
    "Li",
    "",
    'O"Neil, Jr',
    "😀😀",
    "ｚ",
    "x" * 50,
]
EMAILS = [
    None,
    "",
    "a@example.com",
    " A@EXAMPLE.COM",
    "a@example.com\n",
    "a@example.com@example.com",
    "a@",
    "none",
]
BIRTH_DATES = [date(1900, 1, 1)] * 6 + [
    date.fromisoformat(day)
    for day in "2004-02-29 2005-11-01 2005-11-02 1957-11-01 1957-11-02 2024-10-31 2028-02-29".split()
]
STATUSES = ["Programada", "Completada", "Cancelada"] * 4 + [None, "completada", ""]
ROOM_TYPES = ["General", "UCI", "Privada"] * 4 + ["uci", "General "]
RATES = ["0", "0.50", "100.10", "100.10", "250.00", "333.33", "80000000.00"]
RAW_RATES = [
    None,
    "-0.0049",
    "-0.005",
    "100.005",
    "100.0149",
    "250",
    "250",
    "99999999.9949",
    "99999999.995",
]
DIAGNOSES = [
    "",
    "NULL",
    '"NULL"',
    "Fractura de cadera; FIEBRE, fiebre",
    "fiebre2fractura",
    "fracturas con fiebre",
    "fracturá y fiebre",
    'dijo "mal",\r\nluego\n\n1,2,3\rbien\\',
    "\tcon espacios ",
    "termina en retorno\r",
    "dolor 😀 " * 3000 + "fiebre fractura",
]
BOUNDARIES = [
    parse_datetime(day)
    for day in [
        "2023-01-01",
        "2023-04-01",
        "2023-06-01",
        "2023-09-03",
        "2023-10-01",
        "2023-11-01",
        "2023-12-31",
    ]
]
OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 0, 1)] + [
    timedelta(hours=n) for n in (-25, -24, 0.5, 24, 720)
]
MALFORMED_RECORDS = [
    "",
    ",",
    '"open,1',
    'a"b,c',
    '"a"b,c',
    "1,2\n3,4",
    "1\r",
    "﻿1,a,b,True",
    "NULL",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def generate_ids(count: int) -> list[int]:
        return rng.sample([*range(-3, 2 * count), *range(2**40, 2**40 + count)], count)

    def random_fk(parent_ids: list) -> object:
        return rng.choices([parent_ids[0], pick(parent_ids), 7_777_777], [35, 60, 5])[0]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def random_time() -> datetime:
        if rng.random() < 0.5:
            return pick(BOUNDARIES) + pick(OFFSETS)
        return parse_datetime("2022-12-20") + timedelta(hours=12 * rng.randrange(660))

    def random_stay() -> tuple:
        start = random_time()
        end = start + pick([*OFFSETS, *(timedelta(hours=12 * n) for n in range(1, 12))])
        diagnosis = "En AISLAMIENTO" if rng.random() < 0.01 else pick(DIAGNOSES)
        return maybe_null(start), end if rng.random() < 0.97 else None, diagnosis

    def random_patient() -> tuple:
        dni_choices = [
            "PENDIENTE",
            pick(patients)[1],
            f"N-{rng.randrange(40)}",
            "",
            "9" * 21,
        ]
        dni = rng.choices(dni_choices, [33, 20, 40, 3, 4])[0]
        names = maybe_null(pick([*NAMES, "😀" * 50, "y" * 51])), maybe_null(pick(NAMES))
        gender = pick(["M", "F", "O", None] * 4 + ["m", "", "MF"])
        return (
            maybe_null(dni),
            *names,
            maybe_null(pick(BIRTH_DATES)),
            gender,
            pick([*EMAILS, *EMAILS, "e" * 101]),
        )

    def add_duplicates(rows: list) -> list:
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    department_ids = [3, 4, 10, *range(2**33, 2**33 + 17)]
    locations = [
        "Edificio C",
        "Edificio D",
        "Edificio C",
        "edificio c",
        "Edificio D ",
        None,
        "Edificio A",
    ]
    departments = [
        (key, f"D{key}", locations[n % 7], pick([True, False, None]))
        for n, key in enumerate(department_ids)
    ]
    doctor_ids = generate_ids(25)
    patient_ids = generate_ids(120)
    room_ids = generate_ids(30)
    doctors = [
        (key, pick(NAMES), pick(NAMES), f"L{key}", None, random_fk(department_ids[:9]))
        for key in doctor_ids
    ]
    patients = []
    for n, key in enumerate(patient_ids):
        dni = ["D-{}", "d {}", " D{}-"][n % 3].format(n // 3 if n < 30 else n)
        birth_date = (
            pick(BIRTH_DATES) if n % 4 else date(1, 1, 1) + timedelta(days=n * 6000)
        )
        patients.append(
            (
                key,
                dni,
                pick(NAMES),
                pick(NAMES),
                birth_date,
                pick(["M", "F", "O", None]),
                pick(EMAILS),
            )
        )
    patients[1] = (*patients[1][:2], "x" * 50, "x" * 50, *patients[1][4:])
    rooms = [
        (key, f"R-{n}", pick(ROOM_TYPES), Decimal(pick(RATES)))
        for n, key in enumerate(room_ids)
    ]
    room_numbers = (
        ["R-0"] * 15
        + [f"R-{n}" for n in range(0, 40, 2)]
        + ["r-1", "", None, "R-123456789"]
    )

    def random_appointment() -> tuple:
        return (
            random_time(),
            pick(STATUSES),
            random_fk(patient_ids),
            random_fk(doctor_ids),
        )

    def random_admission_fks() -> tuple:
        return random_fk(patient_ids), random_fk(room_ids), random_fk(doctor_ids)

    appointment_ids = generate_ids(700)
    admission_ids = generate_ids(300)
    appointment_pool = [random_appointment() for _ in range(900)]
    appointments = [(key, *pick(appointment_pool)) for key in appointment_ids]
    admission_pool = [(*random_stay(), *random_admission_fks()) for _ in range(600)]
    admissions = [(key, *pick(admission_pool)) for key in admission_ids]
    isolation_stay = (
        parse_datetime("2023-03-25"),
        parse_datetime("2023-04-05"),
        "Aislamiento",
        patient_ids[5],
        *random_admission_fks()[1:],
    )
    admissions[0] = (admission_ids[0], *isolation_stay)

    omitted_columns = [
        None,
        [],
        [],
        ["admission_date"],
        ["discharge_date", None],
        ["diagnosis", "Admission_date"],
    ]
    staged_admissions = [
        (
            key,
            pick([None, random_fk(admission_ids)]),
            *map(maybe_null, (*random_stay(), *random_admission_fks())),
            pick(omitted_columns),
            random_time(),
        )
        for key in generate_ids(200)
    ]
    staged_patients = [
        (
            key,
            pick([None, None, random_fk(patient_ids)]),
            *(random_patient() if n % 8 else pick(patients)[1:]),
        )
        for n, key in enumerate(generate_ids(240))
    ]
    room_changes = [
        (
            key,
            random_time(),
            pick(room_numbers),
            maybe_null(pick([*ROOM_TYPES, "t" * 21])),
            rate and Decimal(rate),
        )
        for key in generate_ids(300)
        for rate in [pick(RAW_RATES)]
    ]
    request_kinds = [
        "from_appointment",
        "with_fallback",
        "by_natural_key",
        "register_and_book",
    ] * 5
    request_kinds += ["transfer", "WITH_FALLBACK"]
    intake_requests = [
        (
            key,
            pick(request_kinds),
            random_time(),
            maybe_null(random_fk(appointment_ids)),
            *random_patient(),
        )
        + (
            maybe_null(random_fk(room_ids)),
            pick(room_numbers),
            maybe_null(random_fk(doctor_ids)),
        )
        for key in generate_ids(400)
    ]
    appointment_feed = []
    for key in generate_ids(400):
        event_time = random_time()
        operation = pick(
            ["insert", "update", "update"] * 3 + ["delete", "delete", "UPDATE"]
        )
        arrival_time = event_time + timedelta(
            hours=1, microseconds=pick([-1, 0, 1, 10**12])
        )
        row = (
            (None,) * 4
            if operation == "delete"
            else tuple(map(maybe_null, random_appointment()))
        )
        appointment_feed.append(
            (
                key,
                event_time,
                arrival_time,
                operation,
                random_fk(appointment_ids[:60]),
                *row,
            )
        )

    return {
        "departments": departments,
        "doctors": doctors,
        "patients": patients,
        "rooms": rooms,
        "appointments": appointments,
        "admissions": admissions,
        "load_lines": _generate_load_lines(rng),
        "staged_patients": staged_patients,
        "staged_admissions": staged_admissions,
        "room_changes": add_duplicates(room_changes),
        "intake_requests": add_duplicates(intake_requests),
        "appointment_feed": add_duplicates(appointment_feed),
    }


def _generate_load_lines(rng: random.Random) -> list[tuple]:
    """Generate the CSV lines of five loads.

    Two are valid, two mix valid, borderline and corrupt field values, and one adds a single malformed record to
    otherwise valid data.
    """
    keys = ["1", "2", "3", '"3"', "003", "NULL"] * 8
    keys += ["-9223372036854775808", "9223372036854775808", "+1", " 1", "", "٣"]
    texts = ["a", "b", "", "NULL", '"NULL"', '"x,""y"""', " \\ ", "ñ" * 51, "😀" * 20]
    dates = ["2020-02-29", "0001-01-01", '"1582-10-10"', "NULL"] * 5 + [
        "2021-02-29",
        "0000-01-01",
        "2020-1-1",
        '"NULL"',
    ]
    timestamps = [
        "2023-09-03 00:30:00",
        "2023-01-01 23:59:59.000001",
        "9999-12-31 00:00:00.5",
        "NULL",
    ] * 7
    timestamps += [
        "2023-01-01 24:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:60",
        "2023-01-01 10:00:00.1234567",
    ]
    rates = [
        "1.5",
        "-0.004",
        "-0.005",
        "99999999.994999",
        "99999999.995",
        "9" * 45,
        "-" + "9" * 45,
        "NULL",
        "1e3",
        ".5",
    ]
    field_choices = {
        "departments": [keys, texts, texts, ["True", "False", "NULL", "true"]],
        "doctors": [keys, texts, texts, texts, dates, keys],
        "patients": [keys, texts, texts, texts, dates, ["M", "NULL", "", "XX"], texts],
        "rooms": [keys, texts, ["UCI", "General", "uci", "NULL"], rates],
        "appointments": [
            timestamps,
            ["Programada", "NULL", "", "s" * 21],
            [*keys, "99"],
            keys,
        ],
        "admissions": [timestamps, timestamps, texts, keys, [*keys, "99"], keys],
    }
    valid_lines = [
        ("departments", '1,"Uno, dos",NULL,True'),
        ("doctors", "1,Ana,Paz,L1,NULL,1"),
        ("patients", '7,"NULL",,Paz,2020-02-29,NULL,'),
        ("rooms", "1,R1,UCI,100.005"),
        ("admissions", "NULL,NULL,,7,1,1"),
        *(
            ("appointments", f"2023-09-03 00:{minute:02}:00,NULL,7,1")
            for minute in range(40)
        ),
    ]
    records = [
        (load_id, table, line) for load_id in (-1, 5) for table, line in valid_lines
    ]
    for load_id in (2, 2**35):
        for table, fields in field_choices.items():
            records += [
                (load_id, table, ",".join(map(rng.choice, fields))) for _ in range(60)
            ]
            records += [(load_id, table, line) for line in MALFORMED_RECORDS]
        records.append((load_id, "Patients", valid_lines[2][1]))
    records += [(6, table, line) for table, line in valid_lines] + [
        (6, "admissions", "NULL,NULL,a,7,1,1\nNULL,NULL,b,7,1,1")
    ]
    rng.shuffle(records)
    return [(3 * index + 2**32, *record) for index, record in enumerate(records)]
