"""Wind classification by compass point and strength category.

Each rule is generated as a SQL expression, so the DataFrame jobs and the SQL functions used by
analysts share one definition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

# Compass points are ordered clockwise from north, and categories from weakest to strongest.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
UNKNOWN_DIRECTION = "Unknown"
CATEGORIES = LIGHT, MODERATE, STRONG, GALE = ("Light", "Moderate", "Strong", "Gale")


@dataclass(frozen=True)
class WindScale:
    """Wind speed bands in km/h, with inclusive bounds.

    Speeds below the moderate band are Light. As a conservative default, any other speed outside the
    bands is Gale: speeds above them, speeds in the gap between them (e.g. 28.5), and nulls.
    """

    moderate_from: float = 11
    moderate_to: float = 28
    strong_from: float = 29
    strong_to: float = 49

    def __post_init__(self) -> None:
        if (
            not self.moderate_from
            <= self.moderate_to
            <= self.strong_from
            <= self.strong_to
        ):
            raise ValueError(f"wind thresholds must not decrease: {self}")


STANDARD_SCALE = WindScale()


def compass_point_sql(degrees: str) -> str:
    """Return the SQL expression for ``compass_point``."""
    arc_width = 360 / len(COMPASS_POINTS)
    cases = " ".join(
        f"WHEN {degrees} < {(index + 0.5) * arc_width} THEN '{point}'"
        for index, point in enumerate(COMPASS_POINTS)
    )
    north = COMPASS_POINTS[0]
    return f"CASE WHEN {degrees} IS NULL THEN '{UNKNOWN_DIRECTION}' {cases} ELSE '{north}' END"


def wind_category_sql(speed: str, scale: WindScale = STANDARD_SCALE) -> str:
    """Return the SQL expression for ``wind_category``."""
    conditions = {
        LIGHT: f"< {scale.moderate_from}",
        MODERATE: f"<= {scale.moderate_to}",
        STRONG: f"BETWEEN {scale.strong_from} AND {scale.strong_to}",
    }
    cases = " ".join(
        f"WHEN {speed} {cond} THEN '{label}'" for label, cond in conditions.items()
    )
    return f"CASE {cases} ELSE '{GALE}' END"


def compass_point(degrees: str) -> Column:
    """Map a bearing to a compass point. Bearings outside 0 to 360 map to north without wrapping."""
    return expr(compass_point_sql(f"double({degrees})"))


def wind_category(speed: str, scale: WindScale = STANDARD_SCALE) -> Column:
    """Map a wind speed to its strength category. The result is never null."""
    return expr(wind_category_sql(speed, scale))


def is_windy(speed_col: str, scale: WindScale = STANDARD_SCALE) -> Column:
    """Return whether a speed is above the moderate band, or null if the speed is null."""
    return col(speed_col) > scale.moderate_to


def is_risky_wind(speed_col: str, scale: WindScale = STANDARD_SCALE) -> Column:
    """Return whether a speed is Strong or Gale. Null speeds count as Gale."""
    return coalesce(is_windy(speed_col, scale), lit(True))


def register_wind_functions(
    spark: SparkSession, scale: WindScale = STANDARD_SCALE, schema: str | None = None
) -> None:
    """Create or replace the SQL functions ``get_wind_direction`` and ``get_wind_category``.

    These are SQL UDFs, which Catalyst inlines into the calling query. If ``schema`` is given, they
    are persisted in the catalog; otherwise they are temporary and scoped to the session.
    """
    definitions = {
        "get_wind_direction(degrees DOUBLE)": compass_point_sql("degrees"),
        "get_wind_category(speed DOUBLE)": wind_category_sql("speed", scale),
    }
    prefix = f"FUNCTION {schema}." if schema else "TEMPORARY FUNCTION "
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE {prefix}{signature} RETURNS STRING RETURN {body}")
