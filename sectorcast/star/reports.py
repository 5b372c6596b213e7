"""The ten dashboard reports.

Each report takes the forecast view, built from either a stored star schema (``forecast_view``) or
the current feeds (``build_live_forecast_view``). Duplicate fact rows are not removed, and nulls
sort last. When ``target`` is set, a report job reads the star schema there instead of the feeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    min_by,
    struct,
    when,
)

from sectorcast import schemas
from sectorcast.functions import weather
from sectorcast.functions.clock import lead_hours, day_start
from sectorcast.functions.numeric import rounded_mean
from sectorcast.operators.stacking import row_counts
from sectorcast.sources.tables import read_daily, read_hourly
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.fact import forecast_view, build_live_forecast_view
from sectorcast.star.refresh import read_star, refresh_from_folder


def drop_null_dates(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts with a null date, which cannot be plotted on a time axis."""
    return forecasts.filter("date IS NOT NULL")


def forecast_lead_time(forecasts: DataFrame) -> DataFrame:
    """Compute the hours from each forecast's issue time to the start of its day, longest first."""
    lead_time = lead_hours("forecast_issued_at", "date").alias(
        "forecast_lead_time_hours"
    )
    return (
        drop_null_dates(forecasts)
        .select("postcode", "forecast_issued_at", "date", lead_time)
        .orderBy(desc("forecast_lead_time_hours"), "postcode", "date")
    )


def outdoor_work_days(
    forecasts: DataFrame,
    fair_weather: Sequence[str] = weather.FAIR_WEATHER,
    visibility_above: int = weather.GOOD_VISIBILITY_THRESHOLD_M,
) -> DataFrame:
    """Return the sectors and dates with fair, calm and clear midday weather, ordered by date."""
    description = col("weather_description_midday")
    wind = col("wind_category_midday")
    is_suitable = weather.is_fit_for_outdoor_work(
        description, wind, col("visibility_midday"), fair_weather, visibility_above
    )
    return (
        drop_null_dates(forecasts)
        .filter(is_suitable)
        .select(
            "postcode",
            "date",
            "avg_temperature_day",
            wind.alias("wind_speed_category"),
            description.alias("weather_description"),
        )
        .orderBy("date", "postcode")
    )


def regional_volatility(forecasts: DataFrame, min_rows: int = 4) -> DataFrame:
    """Sort sectors with at least ``min_rows`` facts by mean daily temperature delta, descending."""
    weather_type = when(
        col("weather_code_midday").isNotNull(),
        struct("weather_code_midday", "weather_description_midday"),
    )
    return (
        forecasts.groupBy("postcode")
        .agg(
            rounded_mean("past_day_temperature_delta").alias("avg_instability_index"),
            count_distinct(weather_type).alias("unique_weather_types_seen"),
            F.max("past_day_temperature_delta").alias("peak_temperature_swing"),
            count("*").alias("facts"),
        )
        .filter(col("facts") >= min_rows)
        .drop("facts")
        .orderBy(desc("avg_instability_index"), "postcode")
    )


def fog_risk(
    forecasts: DataFrame,
    fog_below: int = weather.FOG_THRESHOLD_M,
    dense_below: int = weather.DENSE_FOG_THRESHOLD_M,
) -> DataFrame:
    """Return foggy nights. Despite its name, ``fog_probability_pct`` is a level (1 or 2)."""
    visibility = col("visibility_midnight")
    level = weather.fog_level(
        visibility, col("wind_category_midnight"), fog_below, dense_below
    )
    foggy_df = drop_null_dates(forecasts).filter(visibility < fog_below)
    return foggy_df.select(
        "postcode",
        "date",
        visibility,
        "wind_speed_midnight",
        level.alias("fog_probability_pct"),
    )


def temperature_amplitude(forecasts: DataFrame) -> DataFrame:
    """Compute the daytime maximum minus the night minimum; negative if the night is warmer."""
    max_temp = col("max_temperature_day")
    min_temp = col("min_temperature_night")
    amplitude = (max_temp - min_temp).alias("temp_amplitude")
    return drop_null_dates(forecasts).select(
        "postcode", "date", max_temp, min_temp, amplitude
    )


def visibility_by_region(forecasts: DataFrame) -> DataFrame:
    """Average midday visibility per date and sector, latest date and lowest visibility first."""
    return (
        drop_null_dates(forecasts)
        .groupBy("date", "postcode")
        .agg(rounded_mean("visibility_midday", places=0).alias("avg_visibility_meters"))
        .orderBy(desc("date"), asc_nulls_last("avg_visibility_meters"), "postcode")
    )


def daily_chill_factor(forecasts: DataFrame) -> DataFrame:
    """Average the actual minus feels-like maximum temperature across all sectors per date."""
    chill = col("max_temperature_day") - col("max_feels_like_temperature_day")
    return (
        drop_null_dates(forecasts)
        .groupBy("date")
        .agg(rounded_mean(chill, places=1).alias("daily_chill_factor"))
        .orderBy("date")
    )


def temperature_shocks(
    forecasts: DataFrame, above: float = weather.TEMPERATURE_SHOCK_THRESHOLD_C
) -> DataFrame:
    """Return sector-days whose mean rises or falls by more than ``above`` degrees, in date order."""
    delta = col("past_day_temperature_delta")
    return (
        drop_null_dates(forecasts)
        .filter(delta > above)
        .select(
            day_start("date").alias("date_x"), "postcode", "avg_temperature_day", delta
        )
        .orderBy("date_x", "postcode")
    )


def day_night_instability(forecasts: DataFrame) -> DataFrame:
    """Compute, per date, 1 plus the fraction of forecasts whose day and night weather differ.

    A null description always counts as different. ``main_day_weather`` is the most frequent
    daytime description, with ties broken by ascending sort order.
    """
    day_weather = col("weather_description_midday")
    night_weather = col("weather_description_midnight")
    description_counts_df = (
        drop_null_dates(forecasts)
        .filter("weather_code_midday IS NOT NULL AND weather_code_midnight IS NOT NULL")
        .groupBy("date", day_weather)
        .agg(
            count("*").alias("facts"),
            count_if(day_weather == night_weather).alias("steady"),
        )
    )
    sort_key = when(day_weather.isNotNull(), struct(-col("facts"), day_weather))
    return (
        description_counts_df.groupBy("date")
        .agg(
            expr("sum(2 * facts - steady) / sum(facts) AS daily_instability_index"),
            min_by(day_weather, sort_key).alias("main_day_weather"),
        )
        .orderBy("date")
    )


def heating_degree_days(
    forecasts: DataFrame, base: int = weather.HEATING_BASE_C
) -> DataFrame:
    """Compute how many degrees each day's maximum falls below ``base``, coldest first."""
    degree_days = weather.degree_days("max_temperature_day", base).cast(
        schemas.MEASURE_DIFFERENCE
    )
    return (
        drop_null_dates(forecasts)
        .select(
            "postcode",
            "date",
            degree_days.alias("heating_degree_days"),
            "past_day_temperature_delta",
        )
        .orderBy(desc("heating_degree_days"), "postcode", "date")
    )


REPORTS = {
    report.__name__: report
    for report in (
        forecast_lead_time,
        outdoor_work_days,
        regional_volatility,
        fog_risk,
        temperature_amplitude,
        visibility_by_region,
        daily_chill_factor,
        temperature_shocks,
        day_night_instability,
        heating_degree_days,
    )
}


def refresh_dashboard(warehouse: Warehouse, report: str | None = None) -> DataFrame:
    """Write all reports, or the named one, from the stored star schema and return row counts."""
    if report is not None and report not in REPORTS:
        raise ValueError(
            f"there is no report {report!r}; choose from {', '.join(REPORTS)}"
        )
    forecasts = forecast_view(read_star(warehouse))
    report_dfs = {
        name: build(forecasts)
        for name, build in REPORTS.items()
        if report in (None, name)
    }
    with warehouse.release() as release:
        return row_counts(release.replace_all(report_dfs), "report")


def get_daily_forecast_view(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the stored forecast view if ``target`` is set, else a live view without daily means."""
    if target:
        return forecast_view(read_star(Warehouse(spark, target)))
    return build_live_forecast_view(read_daily(spark, data_dir))


def get_full_forecast_view(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the stored forecast view if ``target`` is set, else a live view of both feeds."""
    if target:
        return forecast_view(read_star(Warehouse(spark, target)))
    return build_live_forecast_view(
        read_daily(spark, data_dir), read_hourly(spark, data_dir)
    )


def run_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    report: str | None = None,
    rebuild_star: bool = True,
) -> DataFrame:
    """Optionally rebuild the star schema, then write all dashboard reports or the named one."""
    warehouse = Warehouse(spark, target)
    if rebuild_star:
        refresh_from_folder(warehouse, data_dir)
    return refresh_dashboard(warehouse, report)


def run_forecast_lead_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the lead time of each forecast to help detect a stalled feed."""
    return forecast_lead_time(get_daily_forecast_view(spark, data_dir, target))


def run_outdoor_work_days(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report where and when to schedule outdoor work."""
    return outdoor_work_days(get_full_forecast_view(spark, data_dir, target), **options)


def run_regional_volatility(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report which sectors have the most volatile weather."""
    return regional_volatility(
        get_full_forecast_view(spark, data_dir, target), **options
    )


def run_fog_risk(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report where fog is likely to affect morning traffic."""
    return fog_risk(get_daily_forecast_view(spark, data_dir, target), **options)


def run_temperature_amplitude(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the night-to-day temperature range, which affects roads, crops and heating."""
    return temperature_amplitude(get_daily_forecast_view(spark, data_dir, target))


def run_visibility_by_region(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report midday visibility, listing the highest-risk sectors first for each date."""
    return visibility_by_region(get_daily_forecast_view(spark, data_dir, target))


def run_daily_chill_factor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the gap between actual and feels-like temperature, which reduces retail footfall."""
    return daily_chill_factor(get_daily_forecast_view(spark, data_dir, target))


def run_temperature_shocks(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report sudden changes in the daily mean, which cause condensation and demand spikes."""
    return temperature_shocks(
        get_full_forecast_view(spark, data_dir, target), **options
    )


def run_day_night_instability(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report how often day and night weather differ on each date."""
    return day_night_instability(get_daily_forecast_view(spark, data_dir, target))


def run_heating_degree_days(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report heating demand for each sector and date."""
    return heating_degree_days(
        get_full_forecast_view(spark, data_dir, target), **options
    )
