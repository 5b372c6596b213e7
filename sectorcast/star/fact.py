"""The fact table and the denormalized forecast view that joins it to its dimensions.

A fact row is the latest forecast for a sector and date. Rows fan out for every point the sector has
had and every description of its day and night weather codes, because the lookups join only on the
sector and the code. ``run_dimension_conflicts`` lists the keys that cause this fan-out.

The joins here use no broadcast hints. Spark broadcasts a dimension when its size statistics allow
it and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, when
from pyspark.sql.types import StructType

from sectorcast import schemas
from sectorcast.functions.clock import date_key, season
from sectorcast.functions.wind import compass_point_sql, wind_category_sql
from sectorcast.operators.latest import (
    SECTOR_DAY_KEYS,
    get_latest_records,
    get_ranking_columns,
)
from sectorcast.operators.skew import salted_join
from sectorcast.operators.stacking import TIMES_OF_DAY, WIND_COLUMNS
from sectorcast.plans.forecasts import with_daily_mean, with_temperature_delta
from sectorcast.sources.scratch import materialize
from sectorcast.star.dimensions import (
    DATE,
    FACT_TABLE,
    LOCATION,
    WEATHER_TYPE,
    WIND_TYPE,
    Dimension,
    extract_dimension_members,
)

# Fact id = location key * _IDS_PER_LOCATION + row number within the location.
_IDS_PER_LOCATION = 2**31


@dataclass(frozen=True)
class DimensionRole:
    """A role that a dimension plays in the fact table, identified by its foreign key.

    ``attributes`` maps dimension columns to their names in the forecast view, and ``lookup`` lists
    the view columns used as join keys between forecasts and the dimension.
    """

    foreign_key: str
    dimension: Dimension
    attributes: Mapping[str, str]
    lookup: list[str]

    def view_of(self, dim_df: DataFrame) -> DataFrame:
        """Select the dimension's key and attributes, aliased to this role's column names."""
        aliases = {self.dimension.key: self.foreign_key, **self.attributes}
        return dim_df.selectExpr(
            [f"{name} AS {aliases[name]}" for name in dim_df.columns if name in aliases]
        )


def _weather_role(time: str) -> DimensionRole:
    code = f"weather_code_{time}"
    description = f"weather_description_{time}"
    attributes = {"weather_type_code": code, "weather_description": description}
    return DimensionRole(
        f"dim_weather_type_key_{time}", WEATHER_TYPE, attributes, [code]
    )


def _wind_role(time: str) -> DimensionRole:
    compass = f"wind_compass_{time}"
    category = f"wind_category_{time}"
    attributes = {"wind_direction": compass, "wind_speed_category": category}
    return DimensionRole(
        f"dim_wind_type_key_{time}", WIND_TYPE, attributes, [compass, category]
    )


LOCATION_ROLE = DimensionRole(
    "dim_location_key",
    LOCATION,
    {"postcode": "postcode", "latitude": "latitude", "longitude": "longitude"},
    ["postcode"],
)
DATE_ROLE = DimensionRole(
    "dim_date_key", DATE, {"date": "date", "season": "season"}, ["date"]
)
WEATHER_ROLES = tuple(map(_weather_role, TIMES_OF_DAY))
WIND_ROLES = tuple(map(_wind_role, TIMES_OF_DAY))
ROLES = (LOCATION_ROLE, DATE_ROLE, *WEATHER_ROLES, *WIND_ROLES)

VIEW_COLUMNS = [
    *[name for role in ROLES for name in role.attributes.values()],
    *[
        name
        for name in schemas.FACT.names
        if name != "id" and not name.startswith("dim_")
    ],
]


def build_fact(
    daily_df: DataFrame, hourly_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the fact table from both feeds and the dimensions derived from the daily feed."""
    df = build_enriched_forecasts(daily_df, hourly_df)
    for role in (*WEATHER_ROLES, *WIND_ROLES):
        df = df.join(role.view_of(dimensions[role.dimension.name]), role.lookup, "left")
    # Number rows before the location join fans them out, reusing the delta's sector partitioning.
    sector_window = Window.partitionBy("postcode").orderBy(
        "date", *[role.foreign_key for role in WEATHER_ROLES]
    )
    numbered_df = df.withColumn("place", row_number().over(sector_window))
    fact_id = col("dim_location_key") * _IDS_PER_LOCATION + col("place")
    keyed_df = _join_locations(numbered_df, dimensions[LOCATION.name]).withColumns(
        {"id": fact_id, "dim_date_key": date_key("date")}
    )
    return schemas.conform_to_schema(keyed_df, schemas.FACT)


def forecast_view(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per fact row, with foreign keys replaced by their dimension attributes."""
    df = star[FACT_TABLE]
    for role in ROLES:
        # Keys are already unique, but dropDuplicates lets Catalyst prune joins a query doesn't use.
        dim_df = role.view_of(star[role.dimension.name]).dropDuplicates(
            [role.foreign_key]
        )
        df = df.join(dim_df, role.foreign_key, "left")
    return df.selectExpr(VIEW_COLUMNS)


def build_live_forecast_view(
    daily_df: DataFrame, hourly_df: DataFrame | None = None
) -> DataFrame:
    """Build ``forecast_view`` rows from the feeds, without surrogate keys or stored star tables.

    Without ``hourly_df`` the means and deltas are null, which suits reports that do not use them.
    """
    df = build_enriched_forecasts(daily_df, hourly_df)
    locations_df, weather_types_df = extract_dimension_members(
        daily_df, [LOCATION, WEATHER_TYPE], materialize
    )
    for role in WEATHER_ROLES:
        df = df.join(role.view_of(weather_types_df), role.lookup, "left")
    season_or_null = when(col("date").isNotNull(), season("date"))
    df = _join_locations(df, locations_df).withColumn("season", season_or_null)
    fields = {field.name: field for field in [*df.schema, *schemas.FACT]}
    return schemas.conform_to_schema(
        df, StructType([fields[name] for name in VIEW_COLUMNS])
    )


def _join_locations(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    return salted_join(df, LOCATION_ROLE.view_of(locations_df), LOCATION_ROLE.lookup)


def build_enriched_forecasts(
    daily_df: DataFrame, hourly_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest forecast per non-null sector and date, with all measures and join keys."""
    measures = get_ranking_columns(schemas.DAILY, WIND_COLUMNS)
    df = get_latest_records(
        daily_df.filter("pc_sect IS NOT NULL"), schemas.DAILY, SECTOR_DAY_KEYS, measures
    )
    if hourly_df is None:
        df = df.selectExpr(
            "*", "NULL AS daily_avg", "NULL AS past_day_temperature_delta"
        )
    else:
        df = with_temperature_delta(with_daily_mean(df, hourly_df))
    aliases = {
        "pc_sect": "postcode",
        "validity_date": "date",
        "issued_at": "forecast_issued_at",
        "daily_avg": "avg_temperature_day",
        "significant_weather_day": "weather_code_midday",
        "significant_weather_night": "weather_code_midnight",
    }
    df = df.toDF(
        *[aliases.get(name, name.replace("_approx_local", "")) for name in df.columns]
    )
    wind_exprs = [
        f"{expr} AS wind_{label}_{time}"
        for time in TIMES_OF_DAY
        for label, expr in [
            ("compass", compass_point_sql(f"double(wind_direction_{time})")),
            ("category", wind_category_sql(f"wind_speed_{time}")),
        ]
    ]
    return df.selectExpr("*", *wind_exprs)
