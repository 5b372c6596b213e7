"""Queries that join forecasts to the star schema's dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sectorcast.functions.wind import register_wind_functions
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.operators.skew import salted_join
from sectorcast.plans.wind import get_latest_wind_readings
from sectorcast.sources.tables import read_daily
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.dimensions import LOCATION, WEATHER_TYPE, WIND_TYPE
from sectorcast.star.fact import WEATHER_ROLES
from sectorcast.star.refresh import read_or_load_star
from sectorcast.star.reports import get_daily_forecast_view


def run_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current maximum temperature to every location recorded for its sector."""
    daily = read_daily(spark, data_dir)
    max_temperatures_df = current_daily(daily, "max_temperature_day").withColumnRenamed(
        "pc_sect", "postcode"
    )
    return salted_join(max_temperatures_df, LOCATION.members(daily), ["postcode"])


def run_decoded_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast's day and night weather codes to every description recorded for them."""
    daily = read_daily(spark, data_dir)
    forecasts_df = current_daily(
        daily, "significant_weather_day", "significant_weather_night"
    ).toDF(*SECTOR_DAY_KEYS, "weather_code_midday", "weather_code_midnight")
    for role in WEATHER_ROLES:
        forecasts_df = forecasts_df.join(
            role.view_of(WEATHER_TYPE.members(daily)), role.lookup, "left"
        )
    return forecasts_df.select(
        *SECTOR_DAY_KEYS, "weather_description_midday", "weather_description_midnight"
    )


def run_night_to_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per combination of midnight and midday weather description."""
    return (
        get_daily_forecast_view(spark, data_dir)
        .filter("weather_code_midday IS NOT NULL AND weather_code_midnight IS NOT NULL")
        .groupBy("weather_description_midnight", "weather_description_midday")
        .agg(count("*").alias("facts"))
    )


def run_wind_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current readings per wind type, with 0 for types found only in superseded issues."""
    daily = read_daily(spark, data_dir)
    register_wind_functions(spark)
    return spark.sql(
        """
        SELECT wind_direction, wind_speed_category, coalesce(sum(count), 0) AS readings
        FROM {types} LEFT JOIN {winds}
            ON wind_direction = get_wind_direction(wind_degrees)
            AND wind_speed_category = get_wind_category(wind_speed)
        GROUP BY wind_direction, wind_speed_category
        """,
        types=WIND_TYPE.members(daily),
        winds=get_latest_wind_readings(daily)
        .groupBy("wind_degrees", "wind_speed")
        .count(),
    )


def run_seasonal_weather_mix(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count fact rows and distinct sectors by season, midday weather and wind speed category."""
    return spark.sql(
        """
        SELECT season, weather_description, wind_speed_category,
            count(*) AS facts, count(DISTINCT postcode) AS sectors
        FROM {fact_weather_forecast}
        JOIN {dim_date} ON date_key = dim_date_key
        JOIN {dim_location} ON location_key = dim_location_key
        JOIN {dim_weather_type} ON weather_type_key = dim_weather_type_key_midday
        JOIN {dim_wind_type} ON wind_type_key = dim_wind_type_key_midday
        GROUP BY ALL
        """,
        **read_or_load_star(Warehouse(spark, target), data_dir),
    )
