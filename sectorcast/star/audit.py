"""Data quality checks for the star schema. Without a ``target`` they are computed from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from sectorcast.functions.numeric import precise_mean
from sectorcast.functions.weather import HEATING_BASE_C
from sectorcast.operators.latest import current_daily
from sectorcast.operators.stacking import union_all
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star.dimensions import DIMENSIONS, FACT_TABLE, LOCATION, WEATHER_TYPE
from sectorcast.star.fact import LOCATION_ROLE, ROLES
from sectorcast.star.refresh import Star, read_or_load_star
from sectorcast.star.reports import (
    drop_null_dates,
    get_full_forecast_view,
    get_daily_forecast_view,
)

# Failing these checks makes the star schema unusable. The rest only report on feed quality.
FATAL_CHECKS = ("duplicate_primary_keys", "dangling_foreign_keys")


class StarIntegrityError(RuntimeError):
    """Raised when the star schema has duplicate primary keys or dangling foreign keys."""


def load_summary(facts: DataFrame) -> DataFrame:
    """Count all fact rows and those with a positive temperature delta."""
    return facts.agg(
        F.count("*").alias("total_rows"),
        count_if(col("past_day_temperature_delta") > 0).alias("rows_with_change"),
    )


def delta_listing(forecasts: DataFrame) -> DataFrame:
    """Return the temperature deltas, ordered by sector and date."""
    deltas_df = drop_null_dates(forecasts).select(
        "date", "postcode", "past_day_temperature_delta"
    )
    return deltas_df.orderBy("postcode", "date")


def mean_heating_gap(facts: DataFrame, base: int = HEATING_BASE_C) -> DataFrame:
    """Average ``base`` minus the daily maximum over all facts. Warm days contribute negatively."""
    return facts.agg(precise_mean(base - col("max_temperature_day")).alias("avg_hdd"))


def compute_integrity_checks(star: Star) -> DataFrame:
    """Return one row per integrity check, with the number of rows it flags."""
    summary_dfs = (
        _check_fact_table(star),
        _count_surplus_rows(star),
        _check_keys(star),
    )
    return union_all(
        df.unpivot([], None, "check_name", "row_count") for df in summary_dfs
    )


def audit_star(star: Star) -> DataFrame:
    """Return the integrity check results, or raise ``StarIntegrityError`` on a fatal failure."""
    checks_df = materialize(compute_integrity_checks(star))
    fatal_df = checks_df.filter(
        col("check_name").isin(*FATAL_CHECKS) & (col("row_count") > 0)
    )
    if failures := fatal_df.collect():
        raise StarIntegrityError(
            ", ".join(f"{check}: {count}" for check, count in sorted(failures))
        )
    return checks_df


def _check_fact_table(star: Star) -> DataFrame:
    fact_df = star[FACT_TABLE]
    has_dangling_key = lit(False)
    for role in ROLES:
        key = role.foreign_key
        match_col = f"found_{role.foreign_key}"
        dim_keys_df = role.view_of(star[role.dimension.name]).select(key).distinct()
        fact_df = fact_df.join(
            dim_keys_df.withColumn(match_col, lit(True)), key, "left"
        )
        has_dangling_key |= F.expr(f"{key} IS NOT NULL AND {match_col} IS NULL")
    null_checks = {
        "null_date_key": "dim_date_key",
        "null_midday_weather_key": "dim_weather_type_key_midday",
        "null_midnight_weather_key": "dim_weather_type_key_midnight",
        "null_mean": "avg_temperature_day",
    }
    return fact_df.agg(
        count_if(has_dangling_key).alias("dangling_foreign_keys"),
        *[
            count_if(isnull(column)).alias(check)
            for check, column in null_checks.items()
        ],
    )


def _count_surplus_rows(star: Star) -> DataFrame:
    locations_df = LOCATION_ROLE.view_of(star[LOCATION.name]).dropDuplicates(
        ["dim_location_key"]
    )
    return (
        star[FACT_TABLE]
        .join(locations_df, "dim_location_key", "left")
        .groupBy("postcode", "dim_date_key")
        .count()
        .selectExpr("coalesce(sum(count - 1), 0) AS surplus_fact_rows")
    )


def _check_keys(star: Star) -> DataFrame:
    """Count duplicate and unreferenced keys in one aggregation over primary and foreign keys."""
    key_exprs = [f"'{FACT_TABLE}', id, true"]
    key_exprs += [
        f"'{role.dimension.name}', bigint({role.foreign_key}), false" for role in ROLES
    ]
    fact_keys_df = star[FACT_TABLE].selectExpr(
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (owner, key, defines)"
    )
    dim_key_dfs = [
        star[dim.name].selectExpr(
            f"'{dim.name}' AS owner", f"{dim.key} AS key", "true AS defines"
        )
        for dim in DIMENSIONS
    ]
    key_usage_df = (
        union_all([fact_keys_df, *dim_key_dfs])
        .groupBy("owner", "key")
        .agg(
            count_if("defines").alias("holders"),
            F.expr("any(NOT defines AND key IS NOT NULL) AS is_used"),
        )
    )
    checks = {"duplicate_primary_keys": "greatest(holders - 1, 0)"}
    for dimension in DIMENSIONS:
        check = f"unused_{dimension.name.removeprefix('dim_')}s"
        checks[check] = f"if(owner = '{dimension.name}' AND NOT is_used, holders, 0)"
    return key_usage_df.selectExpr(
        [f"coalesce(sum({expr}), 0) AS {name}" for name, expr in checks.items()]
    )


def find_dimension_conflicts(daily_df: DataFrame) -> DataFrame:
    """Find sectors with multiple points and weather codes with multiple descriptions.

    Both cause join fan-out in the fact table. ``affected_forecasts`` counts the current forecasts
    that reference the sector or code.
    """
    members_df = LOCATION.members(daily_df).selectExpr(
        "'location' AS kind", "postcode AS natural_key"
    )
    members_df = members_df.union(
        WEATHER_TYPE.members(daily_df).selectExpr(
            "'weather_type'", "string(weather_type_code)"
        )
    )
    conflicts_df = (
        members_df.filter("natural_key IS NOT NULL")
        .groupBy("kind", "natural_key")
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    usage_df = (
        current_daily(daily_df, "significant_weather_day", "significant_weather_night")
        .selectExpr(
            "stack(3, 'location', pc_sect, 'weather_type', string(significant_weather_day),"
            " 'weather_type', string(nullif(significant_weather_night, significant_weather_day)))"
            " AS (kind, natural_key)"
        )
        .groupBy("kind", "natural_key")
        .agg(F.count("*").alias("affected_forecasts"))
    )
    return conflicts_df.join(usage_df, ["kind", "natural_key"], "left").fillna(
        0, "affected_forecasts"
    )


def run_load_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count all fact rows and those with a positive temperature delta."""
    return load_summary(get_full_forecast_view(spark, data_dir, target))


def run_delta_listing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List each sector's temperature deltas in date order for manual review."""
    return delta_listing(get_full_forecast_view(spark, data_dir, target))


def run_mean_heating_gap(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Compute the national mean gap to the heating base, as a baseline for comparing sectors."""
    return mean_heating_gap(get_daily_forecast_view(spark, data_dir, target), **options)


def run_star_integrity_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Audit the star schema for duplicates, nulls and unused members; fail on key violations."""
    return audit_star(read_or_load_star(Warehouse(spark, target), data_dir))


def run_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sectors and weather codes that cause fact rows to fan out."""
    return find_dimension_conflicts(read_daily(spark, data_dir))
