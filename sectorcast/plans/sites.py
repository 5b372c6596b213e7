"""Join company sites to forecasts: heating budgets, nearest sectors and interpolation."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    struct,
    year,
)

from sectorcast.functions.clock import month_start
from sectorcast.functions.geo import is_valid_point
from sectorcast.functions.numeric import precise_mean
from sectorcast.functions.weather import degree_days, clean_wind_speed
from sectorcast.operators.latest import current_daily
from sectorcast.operators.skew import salted_join
from sectorcast.operators.spatial import find_nearest, with_tile, join_within_distance
from sectorcast.parallel import shuffle_partitions
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_table
from sectorcast.sources.warehouse import Warehouse

HEATED_KINDS = ("warehouse", "office")
BUDGET_SHARES = "heating_budget_shares"
UNBUDGETED_SITES = "unbudgeted_sites"

# Approximate limit on estimates aggregated per task, so that the aggregation fits in memory.
_ESTIMATES_PER_TASK = 500_000


def compute_monthly_degree_days(daily: DataFrame) -> DataFrame:
    """Return the number of forecast dates and total heating degree days per sector and month."""
    total_degree_days = F.sum(degree_days("max_temperature_day")).cast("decimal(12,2)")
    return (
        current_daily(daily, "max_temperature_day")
        .groupBy("pc_sect", month_start("validity_date").alias("valid_month"))
        .agg(count("*").alias("days"), total_degree_days.alias("degree_days"))
    )


def filter_heated_sites(sites: DataFrame) -> DataFrame:
    """Return the sites covered by the heating budget."""
    return sites.filter(col("site_kind").isin(*HEATED_KINDS))


def heating_budget_shares(sites: DataFrame, sector_months: DataFrame) -> DataFrame:
    """Return each heated site's share of the degree days from ``compute_monthly_degree_days``."""
    site_months = filter_heated_sites(sites).join(sector_months, "pc_sect")
    monthly_totals = site_months.groupBy("valid_month").agg(
        F.sum("degree_days").alias("total")
    )
    # The totals have one row per month, so they are small enough to broadcast.
    return site_months.join(broadcast(monthly_totals), "valid_month").selectExpr(
        "site_id",
        "valid_month",
        "days",
        "degree_days",
        "try_divide(double(degree_days), double(total)) AS budget_share",
    )


def unbudgeted_sites(sites: DataFrame, sector_months: DataFrame) -> DataFrame:
    """Return heated sites that get no share because their manually entered sector has no forecast."""
    unmatched = filter_heated_sites(sites).join(
        sector_months.select("pc_sect"), "pc_sect", "anti"
    )
    return unmatched.select("site_id", "site_kind", "site_name", "pc_sect")


def match_sites_to_nearest_sector(
    sites: DataFrame, daily: DataFrame, max_km: float = 25
) -> DataFrame:
    """Match each site to the nearest sector within ``max_km``, using all historical sector points."""
    sectors = daily.filter(col("pc_sect").isNotNull() & is_valid_point())
    candidates = sectors.selectExpr("point", "pc_sect AS nearest_sect").distinct()
    matches = find_nearest(
        sites.filter(is_valid_point()), candidates, "nearest_sect", max_km
    )
    return sites.join(matches, "point", "left").selectExpr(
        "site_id",
        "nearest_sect",
        "distance_km",
        "(nearest_sect = pc_sect) IS TRUE AS matches_typed",
    )


def site_forecast_interpolation(
    sites: DataFrame, daily: DataFrame, radius_km: float = 10, least_km: float = 0.1
) -> DataFrame:
    """Interpolate each site's daily temperatures and wind from the forecasts within ``radius_km``.

    Uses inverse distance weighting (power 2), with distances clamped to at least ``least_km``.
    Distances are computed once per pair of distinct points, not per date, site or sector. A point's
    forecasts are shuffled once to each tile of sites that needs them, and are exploded to individual
    site locations only within the task that aggregates them.
    """
    speed_col = "wind_speed_approx_local_midday"
    measures = {
        name: col(name) for name in ("max_temperature_day", "min_temperature_night")
    }
    current = current_daily(daily, *measures, speed_col, "point").filter(
        is_valid_point()
    )
    measures["wind_speed_midday"] = clean_wind_speed(speed_col)
    point_forecasts = materialize(
        current.groupBy(col("point").alias("other_point"), "validity_date").agg(
            count("*").alias("sectors"),
            *[precise_mean(value).alias(name) for name, value in measures.items()],
            *[count(value).alias(f"n_{name}") for name, value in measures.items()],
        )
    )
    site_points = sites.filter(is_valid_point()).select("site_id", "point")
    tiled_points = with_tile(site_points.select("point").distinct(), 4 * radius_km)
    tile_weights = materialize(
        join_within_distance(
            tiled_points, point_forecasts.select("other_point").distinct(), radius_km
        )
        .withColumn("weight", F.pow(greatest("distance_km", lit(least_km)), -2))
        .groupBy("tile", "other_point")
        .agg(expr("collect_list((point.lon, point.lat, weight)) AS served"))
    )
    yearly_series = point_forecasts.groupBy(
        "other_point", year("validity_date").alias("year")
    ).agg(
        collect_list(struct(point_forecasts.drop("other_point").columns)).alias(
            "series"
        )
    )
    max_estimates = (
        site_points.count() * point_forecasts.select("validity_date").distinct().count()
    )
    num_partitions = max(
        ceil(max_estimates / _ESTIMATES_PER_TASK),
        shuffle_partitions(sites.sparkSession),
    )

    def weighted_mean(name: str) -> Column:
        """Return the weighted mean, clamped to the input range to guard against rounding errors."""
        mean_sql = (
            f"try_divide(sum(weight * n_{name} * {name}), sum(weight * n_{name}))"
        )
        return expr(f"least(greatest({mean_sql}, min({name})), max({name})) AS {name}")

    estimates = (
        tile_weights.join(yearly_series, "other_point")
        .repartition(num_partitions, "tile", "year")
        .selectExpr("tile", "year", "series", "inline(served)")
        .selectExpr("tile", "year", "lon", "lat", "weight", "inline(series)")
        .groupBy("tile", "year", "lon", "lat", "validity_date")
        .agg(F.sum("sectors").alias("sectors"), *map(weighted_mean, measures))
        .select(
            struct("lon", "lat").alias("point"), "validity_date", "sectors", *measures
        )
    )
    site_estimates = salted_join(estimates, site_points, ["point"])
    return site_estimates.select("site_id", "validity_date", "sectors", *measures)


def run_heating_budget_shares(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Allocate each month's heating budget by degree days; write the shares and unbudgeted sites."""
    sites = read_table(spark, data_dir, "company_sites")
    sector_months = materialize(
        compute_monthly_degree_days(read_daily(spark, data_dir))
    )
    tables = {
        BUDGET_SHARES: heating_budget_shares(sites, sector_months),
        UNBUDGETED_SITES: unbudgeted_sites(sites, sector_months),
    }
    with Warehouse(spark, target).release() as release:
        return release.replace_all(tables)[BUDGET_SHARES]


def run_site_nearest_sector(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each site's sector from its coordinates, and flag manually entered sectors that differ."""
    sites = read_table(spark, data_dir, "company_sites")
    return match_sites_to_nearest_sector(sites, read_daily(spark, data_dir), **options)


def run_site_forecast_interpolation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Interpolate daily temperatures and wind at the coordinates of every company site."""
    sites = read_table(spark, data_dir, "company_sites")
    return site_forecast_interpolation(sites, read_daily(spark, data_dir), **options)
