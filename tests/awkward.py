"""A small synthetic fleet dataset covering boundary values, ties and malformed records.

Values are sampled from short lists, so equal timestamps, exact gaps and duplicate rows are common.
Keys are skewed: one driver and one truck each account for about a third of the events.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.schemas import TABLE_SCHEMAS

NAN = float("nan")
HUGE_ID = 2**63 - 1
DRIVER_IDS = [1] * 7 + [2, 3, 4, 5, 6, 7, 10, 15, 0, -5, 2**40, HUGE_ID, None]
TRUCK_IDS = [3] * 7 + [1, 2, 4, 5, 6, 8, 10, 20, 0, -5, 2**40, HUGE_ID, None]
EVENT_TYPES = ["Perfect Driving"] * 4 + ["Overspeed"] * 3
EVENT_TYPES += ["Lane drift", "perfect driving", "", "Ü", None]
ROUTES = ["A to B"] * 4 + ["a to b ", "Ærø", "C, detour", "", "x" * 101, None]
MILES = [0] * 8 + [1, 2, 3, -1, 255, 2**31 - 1, -(2**31), None]
TEXTS = [
    "Aa",
    "BB",
    " Aa\t",
    "",
    " ",
    'a,"b"',
    "c\\o\n2\r\n3\r",
    "\\N",
    "é🚚",
    "～",
    "null",
    None,
]

# Timestamps near the DST transition in Chicago, a year boundary, the Unix epoch, the days skipped
# by the Julian-to-Gregorian cutover, and the last four-digit year.
START_TIMES = [
    datetime(2024, 3, 9, 22, tzinfo=UTC),
    datetime(2024, 3, 17, 23, 30, tzinfo=UTC),
    datetime(2024, 3, 3, 1, tzinfo=UTC),
    datetime(2023, 12, 31, 23, tzinfo=UTC),
    datetime(1969, 12, 31, 23, tzinfo=UTC),
    datetime(1582, 10, 10, 23, tzinfo=UTC),
    datetime(9999, 12, 20, 23, tzinfo=UTC),
]
TIME_STEPS = [
    timedelta(seconds=seconds)
    for seconds in [0, 0, 60, 120, 120, 120.000001, 300, 600, 1800]
]

# A yard spanning four grid cells, neighbouring areas, the date line, a pole, and invalid GPS fixes.
COORDINATES = [
    (-96.0, 40.0),
    (-96.0001, 40.0),
    (-96.0001, 39.9999),
    (-96.004, 40.004),
    (-96.3, 40.0),
]
COORDINATES += [
    (-96.3, 40.3),
    (-95.7, 39.9),
    (180.0, 10.0),
    (-179.9995, 10.0),
    (20.0, 90.0),
]
COORDINATES += [
    (-160.0, 89.9995),
    (0.0005, 0.0),
    (0.0, 0.0),
    (NAN, 40.0),
    (40.0, -96.0),
    (None, 1.0),
]

BAD_NUMBERS = [
    "",
    "na",
    "+7",
    "1e3",
    "1.",
    ".5",
    "NaN",
    "\t7",
    "٣",
    "9" * 20,
    "007",
    "1.5",
]
BAD_TIMES = [
    "2024-02-30 08:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01",
    "2024-3-1 8:00:00",
    "na",
]


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(110):
        driver_id = rng.choice(DRIVER_IDS)
        truck_id = rng.choice(TRUCK_IDS)
        coordinates = rng.choice(COORDINATES)
        current_ts = rng.choice(START_TIMES) + rng.randrange(4) * timedelta(hours=5)
        is_parked = rng.random() < 0.4
        for _ in range(rng.randrange(1, 14)):
            current_ts += rng.choice(TIME_STEPS)
            coordinates = coordinates if rng.random() < 0.6 else rng.choice(COORDINATES)
            miles = 0 if is_parked else rng.choice(MILES)
            event_ts = None if rng.random() < 0.03 else current_ts
            row = (
                driver_id,
                truck_id,
                rng.choice(EVENT_TYPES),
                *coordinates,
                rng.choice(ROUTES),
                event_ts,
                miles,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    # A chain of drivers who each share one truck with the next, and two who share none.
    assignments = [
        (100 + (n + offset) * 7 % 41, 200 + n) for n in range(40) for offset in (0, 1)
    ]
    rows += [
        (*assignment, *[None] * 6)
        for assignment in [*assignments, (200, 100), (201, 101)]
    ]
    rng.shuffle(rows)
    return rows


def _corrupt_fields(rng: random.Random, fields: list[str]) -> list[str]:
    fields, random_value = list(fields), rng.random()
    if random_value < 0.12:
        fields[rng.choice([0, 1, 3, 4, 7])] = rng.choice(BAD_NUMBERS)
    elif random_value < 0.16:
        fields[6] = rng.choice(BAD_TIMES)
    elif random_value < 0.20:
        fields = fields[: rng.randrange(8)]
    elif random_value < 0.24:
        fields += rng.choice([[""], ["", ""], ["extra"], ["", "extra"]])
    return fields


def _to_strings(values: tuple) -> list[str]:
    return ["" if value is None else str(value) for value in values]


def _generate_event_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    header = ",".join(TABLE_SCHEMAS["truck_events"].names)
    lines = ["", "   ", "\t", "gateway restarted", ",,,,,,,", header]
    lines += ['1,2,a"b' + "," * 30_000 + 'c"d', '1,2,x,3,4,"a, b",,5' + " " * 21_000]
    for event in events[:300] + events[:40]:
        fields = _to_strings(event)
        if event_ts := event[6]:
            local_string = (event_ts - timedelta(hours=6)).isoformat(
                timespec="milliseconds"
            )[:23]
            utc_strings = [
                f"{event_ts:%Y-%m-%d %H:%M:%S}",
                f"{event_ts:%Y-%m-%dT%H:%M:%S}.250Z",
            ]
            fields[6] = rng.choice([*utc_strings, f"{local_string}-06:00"])
        route = fields[5]
        fields[5] = rng.choice(
            [route, f'"{route}"', f'" {route} "', '"a--b"', "na", "🚚" * 100]
        )
        padded_fields = [
            f" {field} " if rng.random() < 0.1 else field
            for field in _corrupt_fields(rng, fields)
        ]
        lines += [",".join(padded_fields)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    return [
        (line_number, f"part{line_number % 3}.csv", line)
        for line_number, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random, events: list[tuple]) -> list[tuple]:
    messages = []
    current_ts = datetime(2024, 3, 19, 22, tzinfo=UTC)
    for index in range(900):
        current_ts += timedelta(seconds=rng.choice([0, 0, 60, 60, 120, 300, 1800]))
        if index % 150 == 149:
            current_ts += timedelta(hours=10)
        delay = rng.choice([0] * 9 + [600, 601, 3600, -3600, 3601, -3601, 200_000])
        event_ts = current_ts - timedelta(seconds=delay)
        event = rng.choice(events)
        if index % 10 == 0 and event[6]:
            event_ts = event[6]
        elif rng.random() < 0.4:
            event = (1, 3, *event[2:])
        fields = _to_strings((*event[:6], f"{event_ts:%Y-%m-%d %H:%M:%S}", event[7]))
        messages += [(current_ts, ",".join(_corrupt_fields(rng, fields)))] * rng.choice(
            [1, 1, 1, 2]
        )
    messages += [
        (current_ts + timedelta(minutes=30), payload)
        for payload in (None, "", "heartbeat")
    ]
    message_ids = rng.sample(range(5000), len(messages))
    return [
        (message_id, received_at, None, payload)
        for message_id, (received_at, payload) in zip(message_ids, messages)
    ]


def _generate_driver(rng: random.Random, reference_ts: datetime) -> tuple:
    age_seconds = rng.choice(
        [0, -3600.5, 3600, 86400, 86400, 86400.000001, 10**6, 10**7]
    )
    return (
        rng.choice(DRIVER_IDS[:-5] + [HUGE_ID, 30, 31, 32, None]),
        rng.choice(TEXTS[:3] * 3 + TEXTS),
        rng.choice(
            [123456789, 123456789, 1234567, 999999, 12, 0, -123456789, 2**31 - 1, None]
        ),
        rng.choice(TEXTS),
        rng.choice(["Y", "Y", "N", "y", "", None]),
        rng.choice(["hours", "miles", None]),
        None if rng.random() < 0.08 else reference_ts - timedelta(seconds=age_seconds),
    )


def _generate_drivers(rng: random.Random, day: date, count: int) -> list[tuple]:
    rows = [
        _generate_driver(rng, datetime(*day.timetuple()[:3], tzinfo=UTC))
        for _ in range(count)
    ]
    noop_updates = [
        (*row[:6], row[6] + timedelta(seconds=1)) for row in rows[:3] if row[6]
    ]
    return rows + rows[:2] + noop_updates


def _generate_trucks(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(TRUCK_IDS[4:] + [7, 15]),
            rng.choice([150_000, 150_001, 900_000, None]),
            rng.choice(["Gasoline", "Gasoline", "Gasoline ", "Diesel", None]),
            rng.choice([29, 30, 0, -1, None]),
            rng.choice(["Hauler 1", "Hauler 1, long bed", "007", "y" * 101, None]),
            rng.choice([2010, 2020, None]),
        )
        for _ in range(30)
    ]
    return rows + rows[:4]


def _generate_truck_lines(rng: random.Random, trucks: list[tuple]) -> list[tuple]:
    lines = ["", "1,2", "1,2,3,4,5,6,7", "9,+2,Diesel,4,m,6", "9, 2,Diesel,4,m,6"]
    lines += ['9,2,"a""b",4,m,6', "9,2147483648,Diesel,4,m,6", "9,2.0,Diesel,4,m,6"]
    lines += ["9,2,na,4, m ,6", '1,2,a"b' + "," * 30_000 + 'c"d']
    for row in trucks:
        lines.append(
            ",".join(f'"{text}"' if "," in text else text for text in _to_strings(row))
        )
    rng.shuffle(lines)
    header = ",".join(TABLE_SCHEMAS["trucks"].names)
    file_lines = [
        (f"depot{file_index}.csv", line)
        for file_index in (0, 1)
        for line in [header, *lines[file_index::2]]
    ]
    return [(line_number, *entry) for line_number, entry in enumerate(file_lines)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    trucks = _generate_trucks(rng)
    load_dates = [date(2024, 3, day) for day in (20, 21, 22, 24)]
    updates = [
        (*row, load_date)
        for load_date in load_dates
        for row in _generate_drivers(rng, load_date, 9)
    ]
    # A nightly load whose only row is stale, so its delta is empty.
    updates.append((2, "Aa", 1, "", "Y", "hours", START_TIMES[2], date(2024, 3, 25)))
    contact_ids = [*range(28, 60), 1, None]
    emails = [
        "a@b.example",
        " A@B.example ",
        "a@b@c.d@e.f",
        "a@.x",
        "a@depot",
        "none",
        "é🚚@x\n.y",
    ]
    phones = [
        "(100) 200-3456",
        "100.200.3456",
        "0100 200 3457",
        "12",
        "１２３",
        "call 🚚🚚🚚 me",
        "",
    ]
    hours_and_miles = [
        (10, 5000),
        (50, 5001),
        (60, 2001),
        (61, 0),
        (-20, -7),
        (0, 0),
        (2**31 - 1, 2**31 - 1),
    ]
    return {
        "truck_events": events,
        "event_lines": _generate_event_lines(rng, events),
        "event_messages": _generate_messages(rng, events),
        "drivers": _generate_drivers(rng, date(2024, 3, 10), 25),
        "driver_updates": updates,
        "driver_contacts": [
            (rng.choice(contact_ids), *rng.choice([(email, None), (None, phone)]), age)
            for email, phone, age in zip(
                emails * 3, phones * 3, [42, -1, 0, None, 124] * 5
            )
        ],
        "timesheet": [
            (
                rng.choice(DRIVER_IDS[4:-3]),
                rng.choice([1, 9, 10, 11, 12, 52]),
                *rng.choice(hours_and_miles),
            )
            for _ in range(120)
        ],
        "trucks": trucks,
        "truck_lines": _generate_truck_lines(rng, trucks),
        "truck_breakdowns": [(truck_id, rng.randrange(2)) for truck_id in range(12)],
    }


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
