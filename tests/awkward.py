"""A small synthetic data lake covering every edge case that the table schemas allow."""

from __future__ import annotations

import math
import random
from pathlib import Path

from rimelake.functions.numbers import INT_MAX, INT_MIN
from tests.support import at, day, write_lake

NAN, INFINITY = float("nan"), float("inf")
BOUNDARY_TIMESTAMPS = [
    at("0001-01-01"),
    at("1969-12-31 23:59:59.999999"),
    at("9999-12-31 23:59:59"),
]
SKEWED_STATION_ID = "XAA99999999"
STATION_COORDINATES = {
    "ASM00094998": (-54.5, 158.95),
    "AYM00089606": (-78.45, 106.87),
    SKEWED_STATION_ID: (10.0, 20.0),
    "TWIN0000001": (10.0, 20.0),
    "TWIN0000002": (10.0, 20.0),
    "TWIN0000003": (10.0, 20.0),
    "TWIN0000004": (10.0, 20.0),
    "EAST0000001": (10.0, 20.25),
    "WEST0000001": (10.0, 19.75),
    "EDGE0000001": (10.44966, 20.0),
    "EDGE0000002": (10.44968, 20.0),
    "LINE0000001": (0.0, 180.0),
    "LINE0000002": (-0.0, -180.0),
    "LINE0000003": (0.1, 179.9),
    "LINE0000004": (0.1, -179.9),
    "POLE0000001": (90.0, 0.0),
    "POLE0000002": (90.0, 77.0),
    "POLE0000003": (89.9, -100.0),
    "POLE0000004": (89.9, 80.0),
    "LOST0000001": (NAN, 20.0),
    "LOST0000002": (10.0, None),
    "LOST0000003": (90.5, INFINITY),
    "ぬ": (10.1, 20.1),
    "": (10.2, 20.0),
}
UNREGISTERED_STATION_IDS = [
    None,
    "asm00094998",
    "ASM00094998 ",
    "AYM00089606\n",
    "😀",
    "ZZZ00000001",
]
STATION_IDS = [*STATION_COORDINATES, *UNREGISTERED_STATION_IDS]
USER_IDS = [*range(-2, 45), 2**63 - 1, -(2**63)]
MALFORMED_KEYS = [
    "user:05",
    "User:5",
    "user:5:cart",
    "user:",
    "user:+5",
    "user: 6",
    "user:-0",
]
MALFORMED_KEYS += ["", "s:1"]
FIELDS = ["country", "segment", "Country", "event_count", "", "é"]
VALUES = [
    "trial",
    "standard",
    "premium",
    "business",
    "RU",
    " RU",
    "",
    "ぬ",
    "PREMIUM",
    "x" * 500,
]


def write_edge_case_lake(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    weather = _generate_weather(rng)
    return write_lake(
        folder,
        weather=weather,
        stations=[
            (
                station,
                rng.choice(["A", None]),
                rng.choice(["XA", "XB", None]),
                *coordinates,
                NAN,
            )
            for station, coordinates in {
                **STATION_COORDINATES,
                "MUTE0000001": (-30.0, -60.0),
            }.items()
        ],
        late_reports=_duplicate_and_shuffle(rng, _generate_late_reports(rng, weather)),
        corrections=_duplicate_and_shuffle(rng, _generate_corrections(rng, weather)),
        rain_requests=_requests(rng),
        user_events=_duplicate_and_shuffle(rng, _generate_events(rng)),
        user_hashes=[
            (key, field, rng.choice(VALUES))
            for key in [
                *(f"user:{user}" for user in USER_IDS if user % 9),
                *MALFORMED_KEYS,
            ]
            for field in FIELDS
            if rng.random() < 0.6
        ],
        hash_writes=_duplicate_and_shuffle(rng, _generate_writes(rng)),
    )


def _randomly_null(
    rng: random.Random, value: object, null_probability: float = 0.05
) -> object:
    return None if rng.random() < null_probability else value


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, repeat one to fill about a third of the result, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_weather(rng: random.Random) -> list[tuple]:
    rows = []
    for station in STATION_IDS:
        n_days = {"ASM00094998": 1720, "EAST0000001": 800, "AYM00089606": 400}.get(
            station, 70
        )
        base_temp = -800 if station and station[:3] in ("AYM", "POL") else 100
        for offset in range(n_days):
            for _ in range(
                40 if station == SKEWED_STATION_ID else rng.choice([0, 2] + [1] * 15)
            ):
                temperature = round(
                    base_temp + 30 * math.sin(offset / 58) + rng.gauss(0, 15)
                )
                temperature += rng.choice([-150, 150, 700] + [0] * 60)
                rain = rng.choice([-1, 32767, 3, 3, 20] + [0] * 7)
                date = _randomly_null(rng, day("2017-11-25", offset), 0.01)
                rows.append(
                    (
                        station,
                        date,
                        _randomly_null(rng, temperature),
                        _randomly_null(rng, rain, 0.2),
                    )
                )
    rows += [
        ("AYM00089606", day("1997-07-27"), temperature, 0)
        for temperature in (-830, -830, -821, -820, -819, None)
    ]
    rows += [
        ("AYM00089606\n", day("1997-07-27"), -900, 0),
        (None, None, -900, None),
        (None, None, None, None),
        ("LOST0000001", day("0001-01-01"), INT_MIN, INT_MAX),
        ("LOST0000001", day("1582-10-10"), INT_MAX, INT_MIN),
        ("POLE0000001", day("9999-12-31"), INT_MAX, INT_MAX),
        *(("LINE0000001", day("2000-02-27", n), INT_MAX, INT_MAX) for n in range(5)),
    ]
    rng.shuffle(rows)
    return [(None if row[0] is None else row[0].encode(), *row[1:]) for row in rows]


def _select_in_range_rows(weather: list[tuple]) -> list[tuple]:
    return [row for row in weather if abs(row[2] or 0) < 10_000][:300]


def _generate_late_reports(rng: random.Random, weather: list[tuple]) -> list[tuple]:
    target_keys = [row[:2] for row in _select_in_range_rows(weather)]
    target_keys += [(b"POLE0000001", day("2022-12-25", offset)) for offset in range(14)]
    timestamps = [at("2023-01-01 23:58", 60 * minutes) for minutes in (0, 1, 2, 3000)]
    return [
        (
            report_id,
            rng.choice(timestamps * 5 + BOUNDARY_TIMESTAMPS),
            *rng.choice(target_keys),
            _randomly_null(rng, rng.choice([-900, -820, -819, 40]), 0.2),
            _randomly_null(rng, rng.choice([-1, 0, 7]), 0.2),
        )
        for report_id in range(-5, 600)
    ]


def _generate_corrections(rng: random.Random, weather: list[tuple]) -> list[tuple]:
    target_keys = [
        (None if s is None else s.decode(), date)
        for s, date, _, _ in _select_in_range_rows(weather)
    ]
    deltas = [None, 0, -40, -5, 5, 40]
    rows = [
        (
            correction_id,
            rng.choice([-1, 2, 7]),
            *rng.choice(target_keys),
            rng.choice(deltas),
            None,
        )
        for correction_id in range(500)
    ]
    return [*rows, (500, 9, None, None, 5, "a batch that changes nothing")]


def _requests(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        "",
        "2018-1-5",
        " 2018-01-05",
        "2018-01-05\n",
        "2018-02-30",
        "0000-01-01",
    ]
    malformed += [
        "２０１８-01-05",
        "2018-01-05T00:00",
        "05.01.2018",
        "+2018-01-05",
        "20180105",
    ]
    date_lists = [None, [], ["0001-01-01", "9999-12-31", "1582-10-10"]]
    date_lists += [["2018-01-05", entry] for entry in malformed]
    requests = [("LOST0000001", dates) for dates in date_lists]
    for _ in range(120):
        dates = [str(day("2017-12-28", rng.randrange(8))) for _ in range(5)]
        requests.append(
            (rng.choice([SKEWED_STATION_ID, rng.choice(STATION_IDS)]), dates)
        )
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _random_timestamp(rng: random.Random) -> object:
    """Pick from a small set of timestamps to force ties; the set spans a New York DST gap."""
    if rng.random() < 0.1:
        return rng.choice(BOUNDARY_TIMESTAMPS)
    half_hours = rng.randrange(8)
    days = rng.choice([0, 0, 1, 6, 7, 20])
    return at("2023-03-12", 1800 * half_hours + 86_400 * days)


def _generate_events(rng: random.Random) -> list[tuple]:
    edge_case_amounts = [None, NAN, INFINITY, -INFINITY, 0.0, -12.5, 0.125]
    rows = [
        (
            event_id,
            _randomly_null(
                rng, rng.choice([7, rng.choice(USER_IDS), rng.choice(USER_IDS)])
            ),
            (
                rng.choice(edge_case_amounts)
                if rng.random() < 0.2
                else rng.randrange(10_000) / 100
            ),
            _randomly_null(rng, _random_timestamp(rng)),
        )
        for event_id in range(-3, 700)
    ]
    rows = [
        row if row[2] != 0.125 else (row[0], 1000 + row[0], *row[2:]) for row in rows
    ]
    return [*rows, (700, 99, 1e300, None), (701, 98, NAN, None)]


def _generate_writes(rng: random.Random) -> list[tuple]:
    keys = [*(f"user:{user}" for user in USER_IDS), *MALFORMED_KEYS]
    return [
        (
            write_id,
            _random_timestamp(rng),
            rng.choice(["user:7", rng.choice(keys), rng.choice(keys)]),
            rng.choice(["country", "segment", rng.choice(FIELDS)]),
            _randomly_null(rng, rng.choice([*VALUES[:2], rng.choice(VALUES)]), 0.1),
        )
        for write_id in range(-3, 400)
    ]
