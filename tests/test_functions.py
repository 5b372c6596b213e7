"""Test business rules at their boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, expr

from sectorcast.functions import clock, numeric, wind
from tests.support import collect_rows


def evaluate(spark, expression, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(
        zip(values, [result for (result,) in collect_rows(df.select(expression))])
    )


def test_compass_points_include_lower_bound_and_do_not_wrap(spark):
    expected = {
        **dict.fromkeys([-10.0, 0.0, 22.49, 337.5, 360.0, 400.0], "N"),
        **{22.5: "NE", 67.5: "E", 112.5: "SE", 157.5: "S", 202.5: "SW", 247.5: "W"},
        **{292.5: "NW", 337.49: "NW", None: "Unknown"},
    }
    wind.register_wind_functions(spark)
    for expression in (wind.compass_point("x"), expr("get_wind_direction(x)")):
        assert evaluate(spark, expression, "double", expected) == expected


def test_wind_category_defaults_to_gale_for_band_gaps_and_nulls(spark):
    expected = {
        **dict.fromkeys([-1.0, 10.99], "Light"),
        **dict.fromkeys([11.0, 28.0], "Moderate"),
        **dict.fromkeys([29.0, 49.0], "Strong"),
        **dict.fromkeys([28.01, 28.99, 49.01, None], "Gale"),
    }
    wind.register_wind_functions(spark)
    for expression in (wind.wind_category("x"), expr("get_wind_category(x)")):
        assert evaluate(spark, expression, "double", expected) == expected
    expected_risky = {
        speed: category in ("Strong", "Gale") for speed, category in expected.items()
    }
    assert (
        evaluate(spark, wind.is_risky_wind("x"), "double", expected_risky)
        == expected_risky
    )


def test_reregistering_sql_functions_replaces_them(spark):
    wind.register_wind_functions(spark, wind.WindScale(strong_from=30))
    assert spark.sql("SELECT get_wind_category(29.5)").first()[0] == "Gale"
    wind.register_wind_functions(spark)
    assert spark.sql("SELECT get_wind_category(29.5)").first()[0] == "Strong"


def test_wind_scale_rejects_decreasing_thresholds():
    with pytest.raises(ValueError, match="must not decrease"):
        wind.WindScale(strong_from=20)


def test_seasons_follow_month_boundaries_with_december_in_next_years_winter(spark):
    expected = {
        date(2023, 12, 1): "Winter 2024 20231201",
        date(2024, 2, 29): "Winter 2024 20240229",
        date(2024, 3, 1): "Spring 2024 20240301",
        date(2024, 8, 31): "Summer 2024 20240831",
        date(2024, 11, 30): "Autumn 2024 20241130",
        None: "Autumn",
    }
    label = concat_ws(
        " ", clock.season("x"), clock.season_year("x"), clock.date_key("x")
    )
    assert evaluate(spark, label, "date", expected) == expected


def test_timestamp_arithmetic_ignores_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 1, 30)
    times_df = spark.createDataFrame(
        [(dst_gap_time, date(2024, 4, 1))], "t timestamp_ntz, d date"
    )
    result_df = times_df.select(
        clock.hour_start("t"),
        clock.lead_hours("t", "d"),
        clock.seconds_between(col("t"), clock.day_start("d")),
    )
    assert collect_rows(result_df) == [(datetime(2024, 3, 31, 1), 23, 22.5 * 3600)]


def test_rounded_mean_avoids_double_rounding(spark):
    # 10,000 of 20,001 values are 0.01, so the mean is 0.0049997...
    values_df = spark.range(20_001).selectExpr(
        "CAST(id % 2 / 100 AS DECIMAL(6, 2)) AS x"
    )
    rounded_once, rounded_twice = values_df.select(
        numeric.rounded_mean("x"), F.round(avg("x"), 2)
    ).first()
    assert (rounded_once, rounded_twice) == (Decimal("0.00"), Decimal("0.01"))


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(0, 999, 1, 7).selectExpr(
        "0.1D AS flat", "id", "3 - 2 * id AS falling"
    )
    correlations = [
        numeric.correlation(col(name), col("id")) for name in ("flat", "falling")
    ]
    assert tuple(df.select(correlations).first()) == (None, pytest.approx(-1))
