"""The location, date, weather type and wind type dimensions.

Members are extracted from all daily rows, including superseded forecasts, and deduplicated on all
attributes: a sector with two points, or a weather code with two descriptions, yields two members.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorcast import schemas
from sectorcast.functions.clock import date_key, season
from sectorcast.functions.wind import compass_point_sql, wind_category_sql
from sectorcast.operators.keys import with_surrogate_key
from sectorcast.operators.stacking import TIMES_OF_DAY
from sectorcast.sources.tables import read_daily
from sectorcast.sources.warehouse import Warehouse


def _build_date_members(observed: DataFrame) -> DataFrame:
    """Derive the calendar attributes of each date. ``week_day`` is not populated."""
    return observed.select(
        date_key("date").alias("date_key"),
        "date",
        *[
            F.expr(f"{part}(date) AS {part}")
            for part in ("day", "month", "year", "quarter")
        ],
        season("date").alias("season"),
    )


def _unpivot_day_night(
    first_col: str, second_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that unpivots the day and night column pairs into distinct rows."""
    return lambda df: df.selectExpr(
        f"stack(2, {', '.join(df.columns)}) AS ({first_col}, {second_col})"
    ).distinct()


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table and how to extract its members.

    The first column of ``schema`` is the primary key. ``drawn_from`` maps aliases to SQL
    expressions over the daily feed, and ``derive`` turns their distinct combinations into members.
    """

    name: str
    schema: StructType
    drawn_from: Mapping[str, str]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def drawn(self) -> list[str]:
        return [f"{expr} AS {alias}" for alias, expr in self.drawn_from.items()]

    def rows_for(
        self, members_df: DataFrame, keys_above: Column | int = 0
    ) -> DataFrame:
        """Conform distinct members to the schema, adding surrogate keys if they have no key."""
        if self.key not in members_df.columns:
            members_df = with_surrogate_key(members_df, self.key, keys_above)
        return schemas.conform_to_schema(members_df, self.schema)

    def members(self, daily_df: DataFrame) -> DataFrame:
        """Extract the distinct members from the daily feed."""
        return self.derive(daily_df.selectExpr(self.drawn).distinct())

    def build(self, daily_df: DataFrame) -> DataFrame:
        """Build the full dimension table from the daily feed."""
        return self.rows_for(self.members(daily_df))


_LOCATION_EXPRS = {
    "postcode": "pc_sect",
    "latitude": "point.lat",
    "longitude": "point.lon",
}
_WEATHER_EXPRS = {
    name: name for name in schemas.DAILY.names if name.startswith("significant_weather")
}
_WIND_EXPRS = {
    f"{label}_{time}": expr
    for time in TIMES_OF_DAY
    for label, expr in [
        ("compass", compass_point_sql(f"double(wind_direction_approx_local_{time})")),
        ("category", wind_category_sql(f"wind_speed_approx_local_{time}")),
    ]
}

LOCATION = Dimension("dim_location", schemas.DIM_LOCATION, _LOCATION_EXPRS)
DATE = Dimension(
    "dim_date", schemas.DIM_DATE, {"date": "validity_date"}, _build_date_members
)
WEATHER_TYPE = Dimension(
    "dim_weather_type",
    schemas.DIM_WEATHER_TYPE,
    _WEATHER_EXPRS,
    _unpivot_day_night("weather_type_code", "weather_description"),
)
WIND_TYPE = Dimension(
    "dim_wind_type",
    schemas.DIM_WIND_TYPE,
    _WIND_EXPRS,
    _unpivot_day_night("wind_direction", "wind_speed_category"),
)
DIMENSIONS = (LOCATION, DATE, WEATHER_TYPE, WIND_TYPE)
FACT_TABLE = "fact_weather_forecast"


def extract_dimension_members(
    daily_df: DataFrame,
    dimensions: Sequence[Dimension],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Extract the members of several dimensions from one materialized grouping-sets aggregation."""
    source_df = daily_df.selectExpr(
        [column for dimension in dimensions for column in dimension.drawn]
    )
    grouping_sets = [list(dimension.drawn_from) for dimension in dimensions]
    flag_cols = [
        F.expr(f"grouping({cols[0]}) = 0 AS {dim.name}")
        for dim, cols in zip(dimensions, grouping_sets)
    ]
    grouped_df = materialize_fn(
        source_df.groupingSets(grouping_sets, *source_df.columns).agg(*flag_cols)
    )
    return [
        dim.derive(grouped_df.filter(dim.name).selectExpr(*dim.drawn_from))
        for dim in dimensions
    ]


def write_dimension(
    warehouse: Warehouse, dimension: Dimension, daily_df: DataFrame
) -> DataFrame:
    """Rebuild and overwrite a single dimension, and return the stored table.

    Raises ``ValueError`` if a fact table exists, as its foreign keys would point to wrong members.
    """
    if FACT_TABLE in warehouse.snapshot():
        raise ValueError(
            f"{FACT_TABLE} depends on {dimension.name}; refresh the whole star"
        )
    return warehouse.replace(dimension.name, dimension.build(daily_df))


def run_dim_location(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the location dimension of sectors and their coordinates."""
    return write_dimension(
        Warehouse(spark, target), LOCATION, read_daily(spark, data_dir)
    )


def run_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the date dimension of forecast dates and their seasons."""
    return write_dimension(Warehouse(spark, target), DATE, read_daily(spark, data_dir))


def run_dim_weather_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the weather type dimension of codes and their descriptions."""
    return write_dimension(
        Warehouse(spark, target), WEATHER_TYPE, read_daily(spark, data_dir)
    )


def run_dim_wind_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the wind type dimension of directions and speed categories."""
    return write_dimension(
        Warehouse(spark, target), WIND_TYPE, read_daily(spark, data_dir)
    )
