"""Planning reports for growers, road services and outdoor crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, row_number, unix_date, when

from sectorcast.functions.clock import season, season_year
from sectorcast.functions.numeric import rounded_mean
from sectorcast.functions.weather import FROST_THRESHOLD_C, is_fit_for_outdoor_work
from sectorcast.functions.wind import is_windy, wind_category
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.sources.tables import read_daily

GREENHOUSE = "greenhouse"
OPEN_GROUND = "open_ground"

_MAX_TEMP_COL = "max_temperature_day"
_MIN_TEMP_COL = "min_temperature_night"
_WIND_SPEED_COL = "wind_speed_approx_local_midday"


def _sector_date_window() -> WindowSpec:
    return Window.partitionBy("pc_sect").orderBy(unix_date("validity_date"))


def freeze_thaw_days(daily: DataFrame) -> DataFrame:
    """Return days above freezing that follow a night below it, with a running count per sector."""
    max_temp = col(_MAX_TEMP_COL)
    min_temp = col(_MIN_TEMP_COL)
    return (
        current_daily(daily, _MIN_TEMP_COL, _MAX_TEMP_COL)
        .filter((min_temp < FROST_THRESHOLD_C) & (max_temp > FROST_THRESHOLD_C))
        .withColumn("temp_amplitude", max_temp - min_temp)
        .withColumn(
            "cycles_so_far", row_number().over(_sector_date_window()).cast("long")
        )
    )


def find_outdoor_work_windows(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive dates that are suitable for outdoor work."""
    weather_col = "significant_weather_type_day"
    visibility_col = "visibility_approx_local_midday"
    is_workable = is_fit_for_outdoor_work(
        col(weather_col), wind_category(_WIND_SPEED_COL), col(visibility_col)
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    run_id = unix_date("validity_date") - row_number().over(_sector_date_window())
    return (
        current_daily(daily, weather_col, visibility_col, _WIND_SPEED_COL)
        .filter(is_workable)
        .withColumn("run", run_id)
        .groupBy("pc_sect", "run")
        .agg(
            F.min("validity_date").alias("first_date"),
            F.max("validity_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.max(_WIND_SPEED_COL).alias("peak_wind_speed"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def compute_seasonal_sector_profile(daily: DataFrame) -> DataFrame:
    """Aggregate temperature, frost and wind by sector and season. December is in next year's winter."""
    is_frost = col(_MIN_TEMP_COL) < FROST_THRESHOLD_C
    return (
        current_daily(daily, _MAX_TEMP_COL, _MIN_TEMP_COL, _WIND_SPEED_COL)
        .groupBy(
            "pc_sect",
            season_year("validity_date").alias("season_year"),
            season("validity_date").alias("season"),
        )
        .agg(
            count("*").alias("days"),
            rounded_mean(_MAX_TEMP_COL).alias("mean_max"),
            rounded_mean(_MIN_TEMP_COL).alias("mean_min"),
            F.min(_MIN_TEMP_COL).alias("lowest_min"),
            count_if(is_frost).alias("frost_nights"),
            F.max(when(is_frost, col("validity_date"))).alias("last_frost"),
            count_if(is_windy(_WIND_SPEED_COL)).alias("windy_days"),
        )
    )


def plan_crop_shelter_moves(
    daily: DataFrame, mild_above: float = 5, mild_nights: int = 3
) -> DataFrame:
    """Schedule crop moves: outdoors after ``mild_nights`` consecutive mild nights, indoors on frost.

    Crops start in the greenhouse. Their location is always the most recent destination, so a move
    is any row whose destination differs from the previous one.
    """
    date_window = _sector_date_window()
    rolling_mild_count = count_if(col(_MIN_TEMP_COL) > mild_above).over(
        date_window.rangeBetween(1 - mild_nights, Window.currentRow)
    )
    destination = when(col(_MIN_TEMP_COL) < FROST_THRESHOLD_C, GREENHOUSE).when(
        rolling_mild_count == mild_nights, OPEN_GROUND
    )
    return (
        current_daily(daily, _MIN_TEMP_COL)
        .withColumn("destination", destination)
        .filter("destination IS NOT NULL")
        .withColumn(
            "standing_in", lag("destination", default=GREENHOUSE).over(date_window)
        )
        .filter("destination != standing_in")
        .withColumn("move_no", row_number().over(date_window))
        .select(*SECTOR_DAY_KEYS, "destination", "move_no", _MIN_TEMP_COL)
    )


def run_freeze_thaw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sector's freeze-thaw cycles, which damage road surfaces."""
    return freeze_thaw_days(read_daily(spark, data_dir))


def run_outdoor_work_windows(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find periods of good weather long enough for multi-day outdoor work."""
    return find_outdoor_work_windows(read_daily(spark, data_dir), **options)


def run_seasonal_sector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sector's weather by season, to support crop selection."""
    return compute_seasonal_sector_profile(read_daily(spark, data_dir))


def run_crop_shelter_moves(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Plan the dates on which crops leave the greenhouse and return to it."""
    return plan_crop_shelter_moves(read_daily(spark, data_dir), **options)
