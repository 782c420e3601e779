"""Small edge-case tables with nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed CSV lines and messages.
Values are sampled from short lists so that keys collide and edge cases occur in combination.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from curbline.schemas import (
    FEED_SCHEMA,
    FHV_CSV_SCHEMA,
    GREEN_CSV_SCHEMA,
    GREEN_TRIP_SCHEMA,
    YELLOW_TRIP_SCHEMA,
    Schema,
)

ZONES = [
    (1, "North", "Larkmoor Quay", "Boro Zone"),
    (2, "North", 'Pier "9", East/Wést', "Yellow Zone"),
    (3, "South", "Larkmoor Quay", "Boro Boro boro"),
    (4, "South", None, None),
    (5, "Unknown", "Nowhere", "N/A"),
    (6, None, " padded ", "Airports"),
    (7, "West", "Never visited", "Boro Zone"),
]

_LOCATIONS = [1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 99, None]
_AMOUNTS = [
    0.0,
    0.1,
    0.2,
    2.5,
    -2.5,
    7.25,
    1.005,
    0.123456789,
    623_259.86,
    math.nan,
    None,
]
_DURATIONS = [60, 60, 60, 61, 75, 600, 0, -30, 10_800, 86_400, 86_401, None]
_PICKUPS = [
    "2008-12-31 23:59:59",
    "2018-12-27 08:00:00",
    "2019-01-01 00:00:00",
    "2019-02-18 12:00:00",
    "2019-03-10 01:59:30",  # DST starts in the test session's time zone: the next hour is skipped
    "2019-03-10 02:30:00",
    "2019-10-15 00:00:00",
    "2019-10-15 23:59:00",
    "2019-10-16 00:00:00",
    "2019-11-03 01:59:30",  # DST ends: this hour occurs twice
    "2019-12-31 23:59:59",
    "2020-01-01 00:00:00",
    "2020-02-18 23:59:30",
    "2020-12-31 10:00:00",
    "2022-06-01 00:00:00",
    "2022-06-30 23:59:59",
    None,
]
_FILE_MONTHS = [date(2019, 1, 1), date(2019, 10, 1), date(2020, 7, 1), date(2022, 6, 1)]
_BASES = ["B001", "B001", " b001 ", "B002", "B003", "b04", "B001|", "N/A", "", None]
_COLUMN_CHOICES = {
    "vendorid": [1, 1, 2, 2, 4, None],
    "store_and_fwd_flag": ["N", "Y", None],
    "ratecodeid": [1, 1, 99, None],
    "pulocationid": _LOCATIONS,
    "dolocationid": _LOCATIONS,
    "passenger_count": [1, 1, 2, 0, -1, None],
    "trip_distance": [1.5, 1.5, 2.25, 0.0, -1.0, 9999.99, math.nan, math.inf, None],
    "payment_type": [1, 1, 2, 6, 0, 7, None],
    "trip_type": [1, 2, None],
    "file_month": _FILE_MONTHS,
    "dispatching_base_num": _BASES,
    "affiliated_base_number": [*_BASES, "", "", 'free, "quoted" text'],
    "sr_flag": ["1", "1.0", "0", "2.5", "yes", "", None],
}

_TRIP_JSON = {
    "lpep_pickup_datetime": "2019-10-08 10:00:00",
    "lpep_dropoff_datetime": "2019-10-08 10:20:00",
    "PULocationID": 1,
    "DOLocationID": 2,
    "passenger_count": 1.0,
    "trip_distance": 3.5,
    "tip_amount": 0,
}
_PAYLOAD_OVERRIDES = [
    {},
    {"DOLocationID": 3},
    {"DOLocationID": 3, "remark": "é" * 500},
    {"lpep_pickup_datetime": "2019-10-09 00:00:00"},
    {"lpep_pickup_datetime": "2019-11-31 10:00:00"},
    {"lpep_pickup_datetime": "2019-10-08T10:00:00", "PULocationID": "x"},
    {"lpep_dropoff_datetime": None},
    {"PULocationID": None},
    {"PULocationID": 1.0},
    {"DOLocationID": "2"},
    {"DOLocationID": [2], "trip_distance": {"miles": 1}},
    {"passenger_count": math.nan, "tip_amount": None},
    {"passenger_count": "NaN", "trip_distance": "3.5", "tip_amount": True},
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b'[{"DOLocationID": 2}]',
    b'{"dolocationid": 2}',
    b'{"DOLocationID": 2, "tip_am',
    b'{"DOLocationID": 2} trailing',
    b'{"DOLocationID": 2}, {"DOLocationID": 3}',
    b"{'DOLocationID': 2}",
    b'{"DOLocationID": 2, "remark": "\xc9("}',
]


def _generate_trip(rng: Random, schema: Schema, pickups: list[str | None]) -> dict:
    pickup = rng.choice(pickups)
    duration = rng.choice(_DURATIONS)
    start = datetime.fromisoformat(pickup or "2019-05-05")
    timestamps = {
        "pickup_datetime": pickup and start,
        "dropoff_datetime": (
            None if duration is None else start + timedelta(seconds=duration)
        ),
    }
    row = {}
    for name in schema:
        base_name = name.lower().removeprefix("lpep_").removeprefix("tpep_")
        row[name] = (
            timestamps[base_name]
            if base_name in timestamps
            else rng.choice(_COLUMN_CHOICES.get(base_name, _AMOUNTS))
        )
    return row


def _generate_trips(rng: Random, schema: Schema) -> list[dict]:
    rows = [_generate_trip(rng, schema, _PICKUPS) for _ in range(240)]
    redelivered_rows = [
        {**row, "file_month": rng.choice(_FILE_MONTHS)} for row in rows[:40]
    ]
    return rows + redelivered_rows + rows[:1] * 140


def _generate_csv_lines(rng: Random, file_name: str, columns: list[str]) -> list[tuple]:
    def generate_line() -> str:
        values = _generate_trip(rng, dict.fromkeys(columns), _PICKUPS).values()
        fields = [
            "" if value is None else str(value).replace("nan", "NaN")
            for value in values
        ]
        if rng.random() < 0.4:
            dirty_values = [
                "1.0",
                "1.5",
                "1d",
                " 2",
                "--",
                "2020-11-31 10:00:00",
                "2020-10-01",
            ]
            fields[rng.randrange(len(fields))] = rng.choice(dirty_values)
        return ",".join(fields)

    header = ",".join(columns)
    trips = [generate_line() for _ in range(60)]
    lines = [header, *trips, "", header, trips[0], trips[1][:30], f"{trips[2]},surplus"]
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, 1)]


def _generate_feed(rng: Random) -> list[dict]:
    start = datetime(2022, 3, 12, 23, 45)
    minute_offsets = [0, 5, 15, 25, 26, 37, 135, 150, 180, 17 * 60 + 15]
    pickups = [
        *(str(start + timedelta(minutes=n)) for n in minute_offsets),
        "2008-12-31 23:00:00",
        None,
    ]
    rows = []
    for _ in range(200):
        row = _generate_trip(rng, FEED_SCHEMA, pickups)
        delay = timedelta(seconds=rng.choice([0, 2.5, 2.5, 1800, 1800.001, -1, 70_000]))
        rows.append(
            {**row, "received_at": (row["tpep_dropoff_datetime"] or start) + delay}
        )
    short_trip = {
        **rows[0],
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=1),
        "pulocationid": 2,
        "dolocationid": 1,
    }
    return rows + rows[:20] + [short_trip] * 110


def _generate_messages(rng: Random) -> list[tuple]:
    payloads = [
        json.dumps(_TRIP_JSON | overrides).encode() for overrides in _PAYLOAD_OVERRIDES
    ]
    values = (payloads + _MALFORMED_PAYLOADS) * 3 + payloads[:1] * 30
    rng.shuffle(values)
    start = datetime(2019, 10, 8, 23, 30)
    return [
        (
            None,
            value,
            "green-trips",
            offset % 2,
            offset,
            start + timedelta(seconds=30 * offset),
            0,
        )
        for offset, value in enumerate(values)
    ]


def _generate_people(rng: Random) -> list[tuple]:
    choices = {
        "ID": [0, 0, 0, 1, 2, 3, 4, 5, 2**53 + 1, None],
        "Name": ["Ada", "Ada", "Ada", "Zoë", None],
        "Age": [30, 30, 30, 30, None],
        "City": ["Port", "Port", "Port", " port", ""],
        "Occupation": ['"Runner", \\ nights', None],
    }
    rows = []
    for record_no in rng.sample(range(1000), 70):
        load_no = rng.randint(1, 4)
        keys = [key for key in choices if load_no > 1 or key != "Occupation"]
        record = {key: rng.choice(choices[key]) for key in keys if rng.random() < 0.95}
        rows.append(
            (record_no, load_no, json.dumps(record, ensure_ascii=record_no % 2 == 0))
        )
    return [*rows, (1000, 2, "[1, 2]"), (1001, 4, "{}")]


def build_edge_case_tables() -> dict[str, list]:
    """Return deterministic test rows, keyed by table name."""
    rng = Random(7)
    green_cols = list(GREEN_CSV_SCHEMA)
    cols_without_fee = [name for name in green_cols if name != "ehail_fee"]
    return {
        "zone_lookup": ZONES,
        "green_tripdata": _generate_trips(rng, GREEN_TRIP_SCHEMA),
        "yellow_tripdata": _generate_trips(rng, YELLOW_TRIP_SCHEMA),
        "fhv_tripdata": _generate_trips(rng, {**FHV_CSV_SCHEMA, "file_month": "date"}),
        "green_csv_lines": [
            *_generate_csv_lines(rng, "green_tripdata_2020-10_0000.csv.gz", green_cols),
            *_generate_csv_lines(
                rng, "green_tripdata_2020-10_0001.csv", green_cols[::-1]
            ),
            *_generate_csv_lines(
                rng, "green_tripdata_2020-11_0000.csv", cols_without_fee
            ),
            ("green_tripdata_2020-12_0000.csv", 1, ",".join(green_cols)),
        ],
        "fhv_csv_lines": [
            *_generate_csv_lines(
                rng, "fhv_tripdata_2019-10_0000.csv", list(FHV_CSV_SCHEMA)
            ),
            (
                "fhv_tripdata_2019-10_0001.csv",
                1,
                ",".join([*FHV_CSV_SCHEMA, "remark"]).upper(),
            ),
        ],
        "trip_messages": _generate_messages(rng),
        "yellow_feed": _generate_feed(rng),
        "people_records": _generate_people(rng),
    }
