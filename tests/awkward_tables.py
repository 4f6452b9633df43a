"""Synthetic edge-case tables with many ties, boundary values, duplicates and nulls. All corruption is intentional."""

import math
import random
from datetime import timedelta
from pathlib import Path

from cabtally.schema import TRIP_FIELDS, get_fields_by_type
from tests.builders import as_line, at, line, trip, write_tables

# Covers the hours around the end of daylight saving time in New York, which also span midnight UTC.
START = at("2024-11-02 22:00")
MICROSECOND = timedelta(microseconds=1)

DURATION_MINUTES = (
    -30,
    0,
    0.5,
    1,
    5,
    5,
    10,
    10,
    15,
    20,
    20,
    25,
    30,
    35,
    45,
    59,
    60,
    65,
    80,
    125,
    360,
    1440,
    3000,
)
EDGE_CASE_FLOATS = (
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    0.125,
    -0.125,
    0.005,
    -0.004,
    1.005,
    1e9,
    999_999_936.0,
    -58.0,
)
EDGE_CASE_FLAGS = ("", "n", "N ", "Y", "Ñ", "a,b", "x" * 300)
EDGE_CASE_FLOAT_TEXTS = (" 1.5\t", ".5", "5.", "1e2", "1E-2f", "2d", "NaN", "-Infinity")
EDGE_CASE_TEXTS = {
    "int": (
        "",
        " 1",
        "1 ",
        "+2",
        "-0",
        "007",
        "2.0",
        '"1"',
        "2147483647",
        "2147483648",
        "-2147483648",
        "٢",
        "NULL",
    ),
    "float": ("", *EDGE_CASE_FLOAT_TEXTS, "inf", "nan", "0x1p3", ".", "1e", "1 2"),
    "string": EDGE_CASE_FLAGS,
    "timestamp": (
        "2024-11-3 1:5:0",
        "2024-11-03 01:30:00.123456789",
        "2024-11-03 01:30:00.1234567891",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.9999",
        "2024-11-03T01:00:00",
        "2024-11-03 01:00:00Z",
        "2024-11-03",
        "2024-11-31 01:00:00",
        "2023-02-29 01:00:00",
        "2024-11-03 24:00:00",
        "2024-11-03 01:00:60",
        "2024-11-03 01:00:00.",
    ),
}

ZONES = [
    {
        "location_id": 1,
        "district": "Quay",
        "zone_kind": "airport",
        "east_miles": 9.0,
        "north_miles": 1.0,
    },
    {
        "location_id": 2,
        "district": "Quay ",
        "zone_kind": "Airport",
        "east_miles": 1.0,
        "north_miles": 0.0,
    },
    {
        "location_id": 3,
        "district": "Hill",
        "zone_kind": "core",
        "east_miles": 0.0,
        "north_miles": math.nan,
    },
    {"location_id": 4},
    {"location_id": 2**32 + 9, "district": "Hill", "zone_kind": "airport"},
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Generate all input tables and write them to `data_dir`."""
    rng = random.Random(seed)
    trips = _trips(rng, 1500)
    trip_ids = rng.sample(range(-500, 3000), len(trips))
    return write_tables(
        data_dir,
        trips=[{**row, "trip_id": trip_id} for row, trip_id in zip(trips, trip_ids)],
        trip_feed=_generate_feed(rng, _trips(rng, 1100) + rng.sample(trips, 100)),
        trip_lines=_generate_lines(rng),
        trip_amendments=_generate_amendments(rng, trip_ids[:150] + [5000, 5001, 5002]),
        city_zones=ZONES,
        unchecked_feed=_add_clock_skew(_generate_feed(rng, _trips(rng, 900))),
    )


def _generate_trip(rng: random.Random) -> dict:
    start = rng.choices(
        [START, at("1969-12-31 20:00"), at("2024-03-10 00:00")], [30, 2, 1]
    )[0]
    pickup = start + timedelta(minutes=5 * rng.randrange(130)) + _generate_jitter(rng)
    row = trip(
        pickup,
        vendor_id=rng.choices([2, 1, -3, 2**31 - 1], [12, 5, 2, 1])[0],
        dropoff_ts=pickup
        + timedelta(minutes=rng.choice(DURATION_MINUTES))
        + _generate_jitter(rng),
        passenger_count=rng.choices(
            [1, 2, 3, 0, -1, 40, 2**31 - 1], [30, 30, 20, 3, 2, 2, 1]
        )[0],
        rate_code_id=rng.choice([1, 2, 2, 99]),
        pickup_location_id=rng.choice([1, 1, 2, 3, 4, 9]),
        dropoff_location_id=rng.choice([1, 1, 2, 3, 4, -9]),
    )
    if rng.random() < 0.3:
        row[rng.choice(get_fields_by_type("float"))] = rng.choice(EDGE_CASE_FLOATS)
    if rng.random() < 0.1:
        row["store_and_fwd_flag"] = rng.choice(EDGE_CASE_FLAGS)
    if rng.random() < 0.15:
        row.update(dict.fromkeys(rng.sample(list(TRIP_FIELDS), 2)))
    return row


def _generate_jitter(rng: random.Random) -> timedelta:
    offsets = [
        MICROSECOND,
        -MICROSECOND,
        timedelta(milliseconds=250),
        timedelta(seconds=rng.randrange(300)),
    ]
    return rng.choice([0 * MICROSECOND] * 6 + offsets)


def _trips(rng: random.Random, count: int) -> list[dict]:
    trips = [trip(START + timedelta(hours=3), 25, vendor_id=2)] * 40
    while len(trips) < count:
        row, random_value = dict(trips[-1]), rng.random()
        if random_value < 0.06:
            row["extra"] = -row["extra"] if row["extra"] == 0 else row["extra"]
        elif random_value < 0.14:
            row["total_amount"] = row["total_amount"] and -row["total_amount"]
        elif random_value < 0.4 and row["pickup_ts"] and row["dropoff_ts"]:
            for name in ("pickup_ts", "dropoff_ts"):
                row[name] += timedelta(
                    seconds=rng.choice([-31, -30, -22, -9, 0, 14, 27, 30, 30.000001])
                )
        else:
            row = _generate_trip(rng)
        trips.append(row)
    rng.shuffle(trips)
    return trips


def _generate_feed(rng: random.Random, trips: list[dict]) -> list[dict]:
    messages = []
    for message_id, row in zip(rng.sample(range(-100, 5000), len(trips)), trips):
        sent_ts = (row["pickup_ts"] or START).replace(second=0, microsecond=0)
        delay = rng.choices(
            [0, 5, 20, 65, 180, 185, 1440, 1445, 5000], [70, 8, 5, 4, 3, 2, 4, 2, 2]
        )[0]
        messages.append(
            {
                **row,
                "message_id": message_id,
                "received_ts": sent_ts + timedelta(minutes=delay),
            }
        )
    messages += rng.choices(messages, k=80)
    rng.shuffle(messages)
    return messages


def _add_clock_skew(messages: list[dict]) -> list[dict]:
    """Delay all messages by ten minutes and move a few pickup times to around or after their arrival time."""
    skew_offsets = (
        -MICROSECOND,
        0 * MICROSECOND,
        MICROSECOND,
        timedelta(hours=5),
        timedelta(days=4000),
    )
    delayed_messages = [
        {**row, "received_ts": row["received_ts"] + timedelta(minutes=10)}
        for row in messages
    ]
    for row in delayed_messages:
        if row["message_id"] % 100 < len(skew_offsets):
            row["pickup_ts"] = (
                row["received_ts"] + skew_offsets[row["message_id"] % 100]
            )
    return delayed_messages


def _generate_amendments(rng: random.Random, trip_ids: list[int]) -> list[dict]:
    amendments = [
        {
            **_generate_trip(rng),
            "amendment_id": amendment_id,
            "trip_id": rng.choice(trip_ids),
            "issued_ts": START + timedelta(days=rng.randrange(3)),
            "change_kind": rng.choice(
                ["replace", "replace", "replace", "void", "void", "VOID", "hold", None]
            ),
        }
        for amendment_id in rng.sample(range(1000), 300)
    ]
    return amendments + amendments[:20]


def _generate_lines(rng: random.Random) -> list[dict]:
    bom_line = "\N{BYTE ORDER MARK}" + line()
    lines = [as_line(row) for row in _trips(rng, 900)]
    lines += [
        line(**{name: text})
        for name, dtype in TRIP_FIELDS.items()
        for text in EDGE_CASE_TEXTS[dtype]
    ]
    lines += ["", ",".join(TRIP_FIELDS), line() + ",", line() + ",more,fields"]
    lines += [line() + "\N{LINE SEPARATOR}", line()[:-4]]
    rng.shuffle(lines)
    file_names = ["a.csv", "a.csv", "A.csv", "b (copy).csv"]
    rows = [
        {"file_name": rng.choice(file_names), "line_text": text}
        for text in [bom_line, *lines]
    ]
    return rows + [
        {"file_name": "clean.csv", "line_text": line(vendor_id=i % 2)}
        for i in range(12)
    ]
