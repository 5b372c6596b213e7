"""Test that the skew-handling code paths return the same rows as the cross-check SQL."""

import random

from sectorcast.operators.latest import SECTOR_DAY_KEYS, drop_null_keys
from sectorcast.plans import outliers, revisions, sites
from sectorcast.sources.tables import read_daily, read_table
from sectorcast.streaming.alerts import fog_alert_changes
from tests.builders import forecast, write_data_folder
from tests.support import assert_matches_sql


def test_version_history_matches_sql_with_hourly_bucketing(spark, awkward_dir):
    history_df = revisions.build_version_history(
        read_daily(spark, awkward_dir), max_window_rows=10
    )
    assert assert_matches_sql(history_df, awkward_dir, "forecast_version_history")


def test_forecast_at_planning_time_matches_sql_with_hourly_bucketing(
    spark, awkward_dir
):
    legs_df = read_table(spark, awkward_dir, "truck_legs")
    daily_df = read_daily(spark, awkward_dir)
    as_of_df = revisions.forecast_at_planning_time(
        legs_df, daily_df, max_window_rows=10
    )
    assert assert_matches_sql(as_of_df, awkward_dir, "forecast_at_planning_time")


def test_fog_alert_changes_match_sql_with_hourly_bucketing(spark, awkward_dir):
    daily_df = drop_null_keys(read_daily(spark, awkward_dir), SECTOR_DAY_KEYS)
    changes_df = fog_alert_changes(daily_df, max_window_rows=10)
    assert assert_matches_sql(changes_df, awkward_dir, "fog_alert_changes")


def test_pruning_dense_areas_preserves_all_outliers(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        forecast(
            f"S{sector}",
            f"2024-01-0{day}",
            max_temperature_day=round(rng.gauss(0, temperature_stddev), 2),
            point=(rng.gauss(0, coord_stddev), rng.gauss(50, coord_stddev)),
        )
        for day, temperature_stddev in [(1, 2), (2, 4), (3, 9)]
        for sector, coord_stddev in enumerate([0] * 60 + [0.003] * 200 + [0.15] * 200)
    ]
    data_dir = write_data_folder(tmp_path, {"forecast_daily": rows})
    outliers_df = outliers.spatial_temperature_outliers(
        read_daily(spark, data_dir), max_patch_rows=50
    )
    assert (
        assert_matches_sql(outliers_df, data_dir, "spatial_temperature_outliers") > 100
    )


def test_site_interpolation_uses_all_sources_in_dense_areas_across_years(
    spark, tmp_path
):
    rng = random.Random(4)
    coord_stddevs = [0] * 70 + [0.003] * 1200 + [0.4] * 100
    points = [(rng.gauss(1, stddev), rng.gauss(50, stddev)) for stddev in coord_stddevs]
    tables = {
        "company_sites": [
            (n, "shop", "", None, point) for n, point in enumerate(points)
        ],
        "forecast_daily": [
            forecast(f"S{n}", day, max_temperature_day=rng.randrange(20), point=point)
            for n, point in enumerate(points[-130:])
            for day in ("2023-12-31", "2024-01-01")
        ],
    }
    data_dir = write_data_folder(tmp_path, tables)
    interpolated_df = sites.run_site_forecast_interpolation(spark, data_dir)
    assert (
        assert_matches_sql(interpolated_df, data_dir, "site_forecast_interpolation")
        == 2740
    )
