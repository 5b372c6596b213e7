"""Business rules for fog, frost, heating demand and outdoor work suitability."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

from sectorcast.functions.wind import LIGHT

# Thresholds shared by reports and alerts. Visibility is in metres, temperature in degrees Celsius.
FOG_THRESHOLD_M = 1000
DENSE_FOG_THRESHOLD_M = 500
GOOD_VISIBILITY_THRESHOLD_M = 10000
FROST_THRESHOLD_C = 0
HEATING_BASE_C = 18
TEMPERATURE_SHOCK_THRESHOLD_C = 3.5

# Substrings that classify a weather description as fair. Matching is case-sensitive.
FAIR_WEATHER = ("Clear", "Partly Cloudy")

# Sentinel value that the feeds send for missing visibility. Negative readings are also invalid.
VISIBILITY_SENTINEL = 999_999


def clean_visibility(visibility_col: str) -> Column:
    """Replace sentinel and out-of-range visibility readings with null."""
    return when(
        col(visibility_col).between(0, VISIBILITY_SENTINEL - 1), col(visibility_col)
    )


def clean_wind_speed(speed_col: str) -> Column:
    """Replace invalid (negative) wind speeds with null."""
    return when(col(speed_col) >= 0, col(speed_col))


def fog_level(
    visibility: Column,
    wind_category: Column,
    fog_below: int = FOG_THRESHOLD_M,
    dense_below: int = DENSE_FOG_THRESHOLD_M,
) -> Column:
    """Return 2 for dense fog with too little wind to clear it, 1 for any other fog, otherwise 0."""
    is_persistent = (visibility < dense_below) & (wind_category == LIGHT)
    return when(visibility < fog_below, when(is_persistent, 2).otherwise(1)).otherwise(
        0
    )


def degree_days(max_temp_col: str, base: int = HEATING_BASE_C) -> Column:
    """Return heating degree days from the daily maximum temperature, or 0 if it is null."""
    return greatest(base - col(max_temp_col), lit(0))


def is_fit_for_outdoor_work(
    description: Column,
    wind_category: Column,
    visibility: Column,
    fair_weather: Sequence[str] = FAIR_WEATHER,
    visibility_above: int = GOOD_VISIBILITY_THRESHOLD_M,
) -> Column:
    """Return whether a day has fair weather, light wind and good visibility."""
    is_fair = reduce(or_, map(description.contains, fair_weather))
    return is_fair & (wind_category == LIGHT) & (visibility > visibility_above)
