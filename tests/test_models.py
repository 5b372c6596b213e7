"""Test models and estimates for held-out accuracy and against NumPy reference results."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sectorcast.crosscheck import build_crosscheck_sql
from sectorcast.models import early_forecasts as early
from sectorcast.models.imputation import impute_daily_means
from sectorcast.models.local_climates import OFFSETS, sector_climate_clusters
from sectorcast.models.unusual_days import MEASURES, unusual_weather_scores
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.plans.feed_health import run_feed_coverage
from sectorcast.sources.tables import read_daily
from tests.builders import make_daily_df, forecast, make_hourly_df, write_data_folder
from tests.support import run_duckdb_query, collect_rows, format_rows


def test_fog_model_meets_auc_and_brier_thresholds_on_held_out_dates(spark, sample_dir):
    held_out = early.run_fog_probability_model(spark, sample_dir).toPandas()
    labels = held_out.fog.to_numpy()
    probs = held_out.fog_probability.to_numpy()
    assert ((probs >= 0) & (probs <= 1)).all()
    assert (probs[labels][:, None] > probs[~labels]).mean() > 0.9
    assert np.mean((probs - labels) ** 2) < 0.75 * np.var(labels)


def make_biased_history(later_warming):
    """Yield forecasts whose early maximum is biased by +2 degrees in sector A and -1 in B.

    Early fog forecasts always match the final forecast.
    """
    rng = random.Random(5)
    for sector, revision in [("A", -2), ("B", 1), (None, 50)]:
        for day in (date(2023, 11, 1) + timedelta(days=n) for n in range(160)):
            early_max = rng.randint(0, 20)
            visibility = rng.choice([200, 20_000])
            final_max = (
                early_max
                + revision
                + (later_warming if day >= date(2024, 3, 15) else 0)
            )
            for issued_at, max_temp in [
                (day - timedelta(days=2), early_max),
                (day, final_max),
                (None, 99),
            ]:
                yield forecast(
                    sector,
                    day,
                    issued_at,
                    max_temperature_day=max_temp,
                    visibility_approx_local_midnight=visibility,
                )


@pytest.mark.parametrize("later_warming", [0, 30])
def test_temperature_correction_learns_bias_without_data_leakage(
    spark, tmp_path, later_warming
):
    data_dir = write_data_folder(
        tmp_path, {"forecast_daily": make_biased_history(later_warming)}
    )
    rows = early.run_max_temperature_correction(spark, data_dir).collect()
    residuals = [float(row.final_max) - row.predicted_max for row in rows]
    assert residuals == pytest.approx([later_warming] * 50, abs=0.5)


def test_fog_model_learns_synthetic_signal(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, {"forecast_daily": make_biased_history(0)})
    rows = early.run_fog_probability_model(spark, data_dir).collect()
    assert [row.fog_probability - row.fog for row in rows] == pytest.approx(
        [0] * 50, abs=0.05
    )


@pytest.mark.parametrize(
    "past_days, predicted, chance", [(0, 10, 0.5), (1, 8, 2 / 3), (3, 8, 0.8)]
)
def test_models_handle_little_or_no_training_data(
    spark, tmp_path, past_days, predicted, chance
):
    days = [f"2024-03-0{day + 1}" for day in range(past_days)] + ["2024-03-20"]
    rows = [
        forecast(
            "A",
            day,
            issued_at,
            max_temperature_day=max_temp,
            visibility_approx_local_midnight=visibility,
        )
        for day in days
        for issued_at, max_temp, visibility in [("2024-01-01", 10, None), (day, 8, 100)]
    ]
    data_dir = write_data_folder(tmp_path, {"forecast_daily": rows})
    (corrected,) = early.run_max_temperature_correction(spark, data_dir).collect()
    (scored,) = early.run_fog_probability_model(spark, data_dir).collect()
    assert (corrected.predicted_max, scored.fog_probability) == pytest.approx(
        (predicted, chance)
    )


def test_clusters_are_compact_and_assign_sectors_to_nearest_centroid(spark, sample_dir):
    sectors = sector_climate_clusters(read_daily(spark, sample_dir)).toPandas()
    features, labels = sectors[list(OFFSETS)].to_numpy(), sectors.cluster.to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


def test_clustering_recovers_four_synthetic_climates_with_constant_feature(spark):
    rng = random.Random(4)
    rows = [
        forecast(
            f"{base_temp}/{temp_range} {sector}",
            f"2024-01-{day:02}",
            max_temperature_day=base_temp + rng.randint(-1, 1),
            min_temperature_night=base_temp - temp_range if day > 1 else None,
            wind_speed_approx_local_midday=day,
        )
        for base_temp, temp_range in [(5, 2), (5, 12), (15, 2), (15, 12)]
        for sector in range(11)
        for day in range(1, 16 if sector else 15)
    ]
    assignments = sector_climate_clusters(
        make_daily_df(spark, *rows, *rows[:50])
    ).collect()
    assert len(assignments) == 40 and {row.cluster for row in assignments} == {
        0,
        1,
        2,
        3,
    }
    assert len({(row.pc_sect.split()[0], row.cluster) for row in assignments}) == 4


@pytest.mark.parametrize("folder, seasons", [("sample_dir", 4), ("awkward_dir", 2)])
def test_anomaly_scores_match_numpy_squared_mahalanobis_distances(
    spark, request, folder, seasons
):
    daily_df = read_daily(spark, request.getfixturevalue(folder))
    complete_df = current_daily(daily_df, *MEASURES).dropna()
    scored_days = (
        unusual_weather_scores(daily_df)
        .join(complete_df, SECTOR_DAY_KEYS, "full")
        .toPandas()
    )
    assert scored_days.season.nunique(dropna=False) == seasons
    for _, season_days in scored_days.groupby("season"):
        values = season_days[MEASURES].to_numpy(dtype=float)
        centred = values - values.mean(axis=0)
        expected = (centred @ np.linalg.inv(np.cov(values.T)) * centred).sum(axis=1)
        assert season_days.score.to_numpy() == pytest.approx(expected)


def test_anomaly_scores_are_null_when_measures_are_collinear(spark, awkward_dir):
    collinear_col = expr("max_temperature_day - min_temperature_night + 0.07")
    daily_df = read_daily(spark, awkward_dir).withColumn(
        "wind_speed_approx_local_midnight", collinear_col
    )
    assert set(format_rows(unusual_weather_scores(daily_df), "score")) == {"-"}


@pytest.mark.parametrize("lows, estimate", [([0, 5, 1], 16.0), ([0.1, 2.1, 4.1], None)])
def test_imputation_recovers_linear_relationship_unless_inputs_are_collinear(
    spark, lows, estimate
):
    daily_rows = [
        ("A", f"2024-01-0{i + 1}", None, 10 + 2 * i, low) for i, low in enumerate(lows)
    ]
    hourly_rows = [
        ("A", f"{day} {hour:02}:00", None, 1 + (high + low) / 2)
        for _, day, _, high, low in daily_rows
        for hour in range(24)
    ]
    daily_df = make_daily_df(spark, *daily_rows, ("B", "2024-01-01", None, 20, 10))
    (row,) = impute_daily_means(daily_df, make_hourly_df(spark, *hourly_rows)).collect()
    assert (row.estimated_mean, row.training_rows) == (pytest.approx(estimate), 3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_coverage_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = sorted(
        collect_rows(
            run_duckdb_query(data_dir, build_crosscheck_sql("exact_feed_coverage"))
        )
    )
    estimated = sorted(collect_rows(run_feed_coverage(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)
