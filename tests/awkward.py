"""A small synthetic dataset of edge cases that are rare or absent in the sample tables.

It covers threshold values, frequent ties, timestamps with microseconds or in a daylight-saving gap,
points at the pole and on both sides of the antimeridian, and skew (one row is a third of a feed).
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import get_input_schema

POINTS = {
    "AB1 1": (179.99, 10.0),
    "AB1 2": (-179.98, 10.01),
    "AB12 3": (180.0, 10.03),
    "ab1 1": (179.99, 10.0),
    "AB1\N{NO-BREAK SPACE}1": (179.99, 10.0),
    "AB1 1 ": (179.92, 10.05),
    "NP1 1": (0.0, 90.0),
    "NP1 2": (120.0, 89.97),
    "NP2 1": (-60.0, 89.96),
    "ß1 1": (-150.0, 89.95),
    "\N{CYCLONE}9 9 (the sector behind the old mill)": (0.0, 0.0),
    "\N{REPLACEMENT CHARACTER}7": (200.0, 10.0),
    "": (10.0, None),
}
SECTORS = list(POINTS)
DAYS = [
    datetime(*start_date) + timedelta(days=offset)
    for start_date, n_days in [
        ((2023, 12, 30), 4),
        ((2024, 2, 20), 28),
        ((2024, 3, 30), 3),
    ]
    for offset in range(n_days)
]
SPEEDS = [
    "-1",
    "0",
    "3",
    "4",
    "8",
    "10.99",
    "10.99",
    "11",
    "28",
    "28.5",
    "29",
    "29.99",
    "49.01",
]
VISIBILITIES = [-1, 0, 499, 500, 999, 1000, 10000, 10001, 10001, 25000, 25000, 999999]
BEARINGS = [-10, 0, 22, 23, 67, 68, 180, 250, 337, 338, 360, 400]
WEATHER = [
    (1, "Clear"),
    (2, "Partly Cloudy"),
    (2, "Partly cloudy"),
    (3, None),
    (4, "Clear " * 9),
]


def generate_edge_case_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "forecast_daily": _generate_daily_rows(rng),
        "forecast_hourly": _generate_hourly_rows(rng),
        "forecast_three_hourly": _generate_three_hourly_rows(rng),
        "company_sites": _generate_sites(rng),
        "road_links": _generate_road_links(rng),
        "truck_legs": _generate_truck_legs(rng),
    }
    non_null_columns = {
        "delivered_at",
        "site_id",
        "link_id",
        "leg_id",
        "trip_id",
        "leg_no",
    }
    for table, rows in tables.items():
        columns = get_input_schema(table).names
        rows = [
            {
                k: v
                for k, v in zip(columns, row)
                if k in non_null_columns or rng.random() > 0.02
            }
            for row in rows
        ]
        if table not in ("company_sites", "road_links"):
            rows += rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        tables[table] = rows
    return tables


def _random_temperature(rng, baseline):
    spike = rng.choice([0] * 12 + [-15, 15])
    return baseline + spike + Decimal(rng.choice(["0", "0", "0.01", "-1.01", "3.5"]))


def _generate_issues(rng, sector, valid_at, max_issues):
    """Yield between 1 and ``max_issues`` tuples of (issue time, point, delivery time)."""
    for _ in range(rng.randint(1, max_issues)):
        issued_at = valid_at - timedelta(
            hours=rng.choice([-1.5, 1.5, 22.5, 48, 48, 72])
        )
        delay = timedelta(
            hours=rng.choice([-0.5, 0, 3, 48, 500]), microseconds=rng.randint(0, 1)
        )
        is_relocated = sector == "AB1 2" and rng.random() < 0.1
        yield issued_at, (
            (-179.5, 10.0) if is_relocated else POINTS[sector]
        ), issued_at + delay


def _sample_sector_days(rng, fraction):
    return [
        (sector, day) for sector in SECTORS for day in DAYS if rng.random() < fraction
    ]


def _generate_daily_rows(rng):
    for sector, day in _sample_sector_days(rng, 0.9):
        for issued_at, point, delivered_at in _generate_issues(rng, sector, day, 4):
            night_temp = 0 if day.day % 7 == 0 else 7
            max_temp = 18 if sector == "NP1 2" else _random_temperature(rng, 17)
            temps = [
                max_temp,
                *[
                    _random_temperature(rng, baseline)
                    for baseline in (night_temp, 15, 3)
                ],
            ]
            conditions = [
                *rng.choices(VISIBILITIES, k=2),
                *rng.choice(WEATHER),
                *rng.choice(WEATHER),
            ]
            winds = [rng.choice(values) for values in (SPEEDS, BEARINGS) * 2]
            yield sector, day.date(), issued_at, *temps, *conditions, *winds, point, delivered_at


def _generate_hourly_rows(rng):
    for sector, day in _sample_sector_days(rng, 0.7):
        hours = rng.sample(range(24), rng.choice([1, 2, 2, 5, 24]))
        for hour in hours + [hour + 0.50000001 for hour in hours if rng.random() < 0.1]:
            valid_at = day + timedelta(hours=hour)
            for issued_at, point, delivered_at in _generate_issues(rng, sector, day, 2):
                yield sector, valid_at, issued_at, _random_temperature(
                    rng, day.day % 3 * 3 - 3
                ), point, delivered_at


def _generate_three_hourly_rows(rng):
    for sector, day in _sample_sector_days(rng, 0.8):
        for hour in rng.sample([0, 1.5, 3, 6, 12, 18, 21, 22.25], 3):
            valid_at = day + timedelta(hours=hour)
            for issued_at, point, delivered_at in _generate_issues(rng, sector, day, 2):
                measures = (
                    _random_temperature(rng, 1),
                    rng.choice(SPEEDS),
                    rng.choice(VISIBILITIES),
                )
                yield sector, valid_at, issued_at, *measures, point, delivered_at


def _generate_sites(rng):
    locations = [
        *POINTS.values(),
        (-179.9, 10.1),
        (33.0, 89.9),
        (179.8, 10.0),
        (float("nan"), 1.0),
    ]
    for site_id in range(40):
        site_type = rng.choice(
            ["warehouse", "office", "office", "shop", "shop", "Warehouse"]
        )
        yield site_id, site_type, f"site {site_id}", rng.choice(
            [*SECTORS, "ZZ9 9"]
        ), rng.choice(locations)


def _generate_road_links(rng):
    for link_id in range(30):
        endpoints = rng.choices([*SECTORS, "ZZ9 9"], k=2)
        yield link_id, *endpoints, rng.choice(
            [-5, 0, 900, 4000, 25000, 2**31 - 1]
        ), rng.random() < 0.5


def _generate_truck_legs(rng):
    for trip_id in range(150):
        enter_at = rng.choice(DAYS) + timedelta(
            hours=rng.choice([0.5, 4.99, 5, 13, 20.99, 21, 23])
        )
        planned_at = enter_at - timedelta(hours=rng.choice([0.5, 21, 45.5]))
        is_high_sided = rng.random() < 0.5
        for leg_index in range(rng.randint(1, 4)):
            leave_at = enter_at + timedelta(hours=rng.choice([-1, 0, 0.4001, 2.5, 50]))
            sector = rng.choice([*SECTORS, "ZZ9 9"])
            yield trip_id * 10 - leg_index, trip_id, leg_index // 2 + 1, 1, is_high_sided, sector, planned_at, enter_at, leave_at
            enter_at = leave_at
