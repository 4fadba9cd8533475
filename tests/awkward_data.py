"""Small synthetic input tables that are dense in edge cases.

Values are drawn from short lists to produce duplicate keys, tied timestamps and exact threshold
matches. Every column includes nulls, and every numeric column includes extreme values.
"""

import datetime
import random

import pyarrow.parquet as pq

from flightlake.schema import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_TYPES
from tests.support import TABLE_TYPES, make_arrow_table

_BOUNDARY_VALUES = [0, -1, 2**31 - 1, -(2**31)]

_DATES = (
    [(2023, 1, day) for day in range(1, 9)] * 3
    + [
        (2023, 1, 31),
        (2023, 2, 1),
        (2023, 3, 12),
        (2023, 12, 31),
        (2024, 1, 1),
        (2024, 1, 2),
    ]
    * 2
    + [
        (2024, 2, 29),
        (2024, 3, 1),
        (2024, 3, 2),
        (1969, 12, 31),
        (1970, 1, 1),
        (2000, 2, 29),
    ]
    + [(1, 1, 2), (1582, 10, 10), (9999, 1, 31)]
    + [
        (2023, 2, 29),
        (1900, 2, 29),
        (2023, 4, 31),
        (2023, 13, 1),
        (2024, 1, 32),
        (10000, 1, 1),
    ]
)
_AIRLINES = ["AA"] * 12 + ["BB"] * 5 + ["CC", "DD", "EE", "aa", "AA ", "Z=Z", ""]
_AIRPORTS = (
    ["HUB"] * 10
    + ["BBB"] * 6
    + ["CCC", "DDD", "ÉÉÉ", "hub", " BBB ", "ééé", "10397", ""]
)
_CLOCK_TIMES = [
    0,
    5,
    29,
    30,
    100,
    300,
    301,
    600,
    630,
    745,
    800,
    900,
    1100,
    1101,
    2330,
    2359,
    2400,
]
_DELAYS = [-20, -5, 0, 0, 14, 15, 16, 16, 30, 45, 60, 61, 61, 90, 300]
_REASONS = [*"ABCDEa", " b ", "", 'snow, "heavy"', "back\\slash", "two\nlines", "✈😀"]

_COLUMN_VALUES = {
    "day_of_week": range(1, 8),
    "airline": _AIRLINES,
    "flight_number": [1, 1, 1, 2, 2, 3, 2**40],
    "tail_number": ["T1", "T1", "T2", "T3", "T4", "t1", ""],
    "origin_airport": _AIRPORTS,
    "destination_airport": _AIRPORTS,
    "scheduled_departure": _CLOCK_TIMES * 2 + [60, 1275, 2401],
    "scheduled_time": [15, 30, 60, 60, 61, 75, 120, 0, -30],
    "departure_delay": _DELAYS,
    "arrival_delay": _DELAYS,
    "cancelled": [0] * 9 + [1, 1, 2],
    "diverted": [0] * 14 + [1],
    "cancellation_reason": _REASONS,
}

_NUMERIC_STRINGS = [
    *(
        "",
        "0005",
        "15.0",
        "15.9",
        "-15.9",
        "-0.5",
        "NA",
        "--",
        "12 min",
        " 7",
        "+7",
        "7.",
        ".7",
    ),
    *(
        "1e3",
        "٣",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        '"12"',
    ),
    *('""', '"1,5"', '"open', 'mid"dle', '"a""b"c'),
]

_AIRLINE_ROWS = [
    ("AA", "Alpha"),
    ("BB", ' Beta, "the" Air '),
    ("BB", "Beta Two"),
    ("CC", "Alpha"),
    ("DD", None),
    ("DD", None),
    ("FF", "ALPHA"),
    (None, "Nameless"),
]

_AIRPORT_ROWS = [
    ("HUB", "Hub", "Central", "N", "Land", 10.0, 179.9),
    ("BBB", "Bee", "Beeton", "S", "Land", 10.0, -179.8),
    ("BBB", "Ábee", None, "E", "Land", 11.0, 0.0),
    ("CCC", None, None, None, None, float("nan"), float("inf")),
    ("CCC", None, None, None, None, float("nan"), float("inf")),
    ("ÉÉÉ", "East", "Easton", "S", "Land", None, None),
    (None, "Nowhere", "Nowhere", "X", "Land", 0.0, 0.0),
]


def _generate_flight(rng):
    row = {
        name: rng.choice(_COLUMN_VALUES.get(name, range(-1, 40)))
        for name in FLIGHT_COLUMNS
    }
    row["year"], row["month"], row["day"] = rng.choice(_DATES)
    for name, dtype in FLIGHT_TYPES.items():
        if rng.random() < 0.02:
            row[name] = None
        elif dtype == "int" and rng.random() < 0.005:
            row[name] = rng.choice(_BOUNDARY_VALUES)
    return row


def _generate_updates(rng, flights):
    timestamps = [
        datetime.datetime(year, month, 1) + datetime.timedelta(microseconds=offset)
        for year in (2023, 2024)
        for month in (1, 7)
        for offset in (-1, 0, 1)
    ]
    rows = []
    for update_id in range(-5, 500):
        row = _generate_flight(rng)
        if rng.random() < 0.4:
            existing_flight = rng.choice(flights)
            row |= {name: existing_flight[name] for name in FLIGHT_KEY}
        change_type = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        if change_type == "delete":
            row = {name: row[name] for name in FLIGHT_KEY}
        metadata = {"update_id": update_id, "issued_at": rng.choice(timestamps)}
        rows.append(row | metadata | {"change_type": change_type})
    return rows + rng.sample(rows, 50)


def _lines(rng):
    full_header = [name.upper() for name in FLIGHT_COLUMNS]
    headers = {
        "full.csv": full_header,
        "shuffled.csv": rng.sample(full_header, len(full_header)),
        "short.csv": [
            "day",
            '"Month"',
            "YEAR",
            "DISTANCE",
            "distance",
            "",
            "FLIGHT_NUMBER",
        ],
        "undated.csv": ["AIRLINE", "CANCELLED"],
    }
    csv_files = {
        "only_header.csv": ["YEAR,MONTH"],
        "blank_header.csv": ["", "1,2", "", "3"],
    }
    csv_files["widths.csv"] = [
        "A,B,C,D",
        "0005,2147483648,9223372036854775808,",
        "-1,1,1",
    ]
    for file_name, header in headers.items():
        csv_files[file_name] = [",".join(header)]
        for _ in range(120):
            row = _generate_flight(rng) | {
                "cancellation_reason": '"late, ""very"" late"'
            }
            values = [row.get(name.strip('"').lower()) for name in header]
            fields = ["" if value is None else str(value) for value in values]
            fields = [
                rng.choice(_NUMERIC_STRINGS) if rng.random() < 0.04 else text
                for text in fields
            ]
            variants = [fields] * 12 + [fields[:-1], [*fields, ""], [], header]
            csv_files[file_name].append(",".join(rng.choice(variants)))
    return [
        {"file_name": file_name, "line_no": 30_000 * index - 7, "line_text": text}
        for file_name, lines in csv_files.items()
        for index, text in enumerate(lines)
    ]


def generate_tables(seed=7):
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    flights = [_generate_flight(rng) for _ in range(2500)]
    tables = {
        "flights": flights + rng.choices(flights[:200], k=300) + [{}, {}],
        "airlines": [dict(zip(TABLE_TYPES["airlines"], row)) for row in _AIRLINE_ROWS],
        "airports": [dict(zip(TABLE_TYPES["airports"], row)) for row in _AIRPORT_ROWS],
        "flight_lines": _lines(rng),
        "flight_updates": _generate_updates(rng, flights),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_tables(data_dir, tables):
    """Write the input tables as Parquet; any table missing from `tables` is written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
