"""Test the star schema and its reports on a small dataset with hand-calculated results."""

from pathlib import Path

import pytest
from sectorcast.lookups.storage import run_star_column_fill
from sectorcast.sources.tables import read_daily
from sectorcast.star import reports
from sectorcast.star.dimensions import DIMENSIONS, FACT_TABLE
from sectorcast.star.fact import build_live_forecast_view
from sectorcast.star.refresh import (
    run_fact_preview,
    run_refresh_restart,
    staging_for_restarts,
)
from tests.builders import make_daily_df, make_hourly_df
from tests.support import collect_rows

WEATHER_TYPES = {
    1: "Clear",
    2: "Partly Cloudy",
    3: "Partly cloudy",
    4: "Fog",
    5: "Rain",
    6: "Snow",
}

# Columns: sector, date, issue time, four temperatures, two visibilities, two weather codes
# and two wind speed/direction pairs.
DAILY_ROWS = """
A 02-28 02-26T06:00  5  0   3    -2  5000 5000 6 6 60    180 60    180
A 02-28 02-27T22:30 10  2   8     0 15000  400 2 1 10.99   0  5     23
A 02-29 02-27T22:30 18  6.5 17.25 5 10000  500 1 1  5    338  5     45
A 03-01 03-01T05:30 20  8   20    7 20000 1000 5 5 28.5   90 29     90
A 03-02 03-01T05:30  -  1   4     0 12000  300 - 4 11    200  -      -
A 03-04 03-01T05:30 -2 -6  -5    -9 11000 9000 3 1  3    270 49    300
B 02-28 02-27T00:00 12  3   10.9  1  8000 2000 5 5 28    135 49.01 225
- 06-01 05-31T00:00 12  3   10.9  1  8000 2000 5 5 28    135 49.01 225
"""
HOURLY_ROWS = [
    ("A", "2024-02-28 00:00", "2024-02-26 06:00", "99"),
    ("A", "2024-02-28 00:00", "2024-02-27 22:30", "1"),
    ("A", "2024-02-28 12:00", "2024-02-26 06:00", "1.01"),
    ("A", "2024-02-29 12:00", "2024-02-27 22:30", "4.51"),
    ("A", "2024-03-02 12:00", "2024-03-01 05:30", "9"),
    ("A", "2024-03-04 12:00", "2024-03-01 05:30", "-4"),
    ("B", "2024-02-28 12:00", "2024-02-27 00:00", "7"),
    ("B", "2024-02-29 12:00", "2024-02-27 00:00", "8"),
]


def _parse_daily_row(line):
    sector, day, issued_at, *measures = [
        None if token == "-" else token for token in line.split()
    ]
    midday_visibility, midnight_visibility, day_code, night_code = [
        token and int(token) for token in measures[4:8]
    ]
    conditions = (
        midday_visibility,
        midnight_visibility,
        day_code,
        WEATHER_TYPES.get(day_code),
        night_code,
        WEATHER_TYPES.get(night_code),
    )
    winds = (
        measures[8],
        measures[9] and int(measures[9]),
        measures[10],
        measures[11] and int(measures[11]),
    )
    point = (-1.5, 52.25) if sector == "A" else (0.5, 51.0)
    return (
        sector,
        f"2024-{day}",
        f"2024-{issued_at}",
        *measures[:4],
        *conditions,
        *winds,
        point,
    )


@pytest.fixture(scope="module")
def feeds(spark):
    rows = map(_parse_daily_row, DAILY_ROWS.strip().splitlines())
    return make_daily_df(spark, *rows), make_hourly_df(spark, *HOURLY_ROWS)


def list_staging_folders(spark):
    return list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))


def test_refresh_restart_exposes_only_complete_snapshots(spark, awkward_dir):
    actual = {
        (run, table): n
        for run, table, n in collect_rows(run_refresh_restart(spark, awkward_dir))
    }
    daily_df = read_daily(spark, awkward_dir)
    pre_cutoff_df = daily_df.filter("delivered_at < TIMESTAMP_NTZ '2024-03-01'")
    expected = {}
    for runs, source_df in [
        (("first", "stopped"), pre_cutoff_df),
        (("restarted",), daily_df),
    ]:
        counts = {
            dimension.name: dimension.members(source_df).count()
            for dimension in DIMENSIONS
        }
        counts[FACT_TABLE] = build_live_forecast_view(source_df).count()
        expected |= {(run, table): n for run in runs for table, n in counts.items()}
    assert actual == expected
    assert actual["stopped", FACT_TABLE] < actual["restarted", FACT_TABLE]
    assert not list_staging_folders(spark)


def test_staging_is_reused_only_for_same_sources_and_cleaned_up_on_failure(
    spark, feeds
):
    with pytest.raises(OSError), staging_for_restarts() as staging:
        for sources in (feeds, (make_daily_df(spark), make_hourly_df(spark)), feeds):
            with staging(spark, *sources) as staged:
                assert [df.count() for df in staged] == [df.count() for df in sources]
        assert len(list_staging_folders(spark)) == 2
        raise OSError("made-up failure of the restart")
    assert not list_staging_folders(spark)
