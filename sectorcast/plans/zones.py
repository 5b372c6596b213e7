"""Cluster sectors with bad weather into zones and episodes using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lag, struct

from sectorcast.functions.geo import is_valid_point
from sectorcast.functions.weather import FOG_THRESHOLD_M
from sectorcast.functions.wind import is_windy
from sectorcast.operators.components import with_connected_component
from sectorcast.operators.latest import current_daily
from sectorcast.operators.spatial import build_proximity_graph
from sectorcast.sources.tables import read_daily


def find_fog_zones(daily: DataFrame, radius_km: float = 10) -> DataFrame:
    """Assign each foggy sector and date to a connected component, linking within ``radius_km``.

    Each component is a zone, identified by its first sector in sort order.
    """
    visibility_col = "visibility_approx_local_midnight"
    current = current_daily(daily, visibility_col, "point")
    foggy = current.filter((col(visibility_col) < FOG_THRESHOLD_M) & is_valid_point())
    members = with_connected_component(
        *build_proximity_graph(foggy, radius_km, on=["validity_date"])
    )
    zones = members.groupBy("component").agg(
        F.min("pc_sect").alias("zone_sect"),
        count("*").alias("zone_size"),
        F.min(visibility_col).alias("zone_min_visibility"),
    )
    sector_days = members.select("component", "validity_date", "pc_sect")
    return sector_days.join(zones, "component").drop("component")


def find_storm_episodes(daily: DataFrame, radius_km: float = 10) -> DataFrame:
    """Cluster windy middays, linking sectors within ``radius_km`` and a sector's consecutive days."""
    speed_col = "wind_speed_approx_local_midday"
    windy = current_daily(daily, speed_col, "point").filter(
        is_windy(speed_col) & is_valid_point()
    )
    nodes, spatial_edges = build_proximity_graph(windy, radius_km, on=["validity_date"])
    date_window = Window.partitionBy("pc_sect").orderBy("validity_date")
    temporal_edges = (
        nodes.select(
            lag("node").over(date_window).alias("src"),
            col("node").alias("dst"),
            datediff("validity_date", lag("validity_date").over(date_window)).alias(
                "days_apart"
            ),
        )
        .filter("days_apart = 1")
        .drop("days_apart")
    )
    onset = F.min(struct("validity_date", "pc_sect"))
    return (
        with_connected_component(nodes, spatial_edges.union(temporal_edges))
        .groupBy("component")
        .agg(
            onset["validity_date"].alias("first_date"),
            onset["pc_sect"].alias("first_sect"),
            F.max("validity_date").alias("last_date"),
            count_distinct("pc_sect").alias("sectors"),
            count("*").alias("sector_days"),
            F.max(speed_col).alias("peak_wind_speed"),
        )
        .drop("component")
    )


def run_fog_zones(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Identify each night's connected fog zones, so that traffic can be routed around them."""
    return find_fog_zones(read_daily(spark, data_dir), **options)


def run_storm_episodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarise the date range, extent and peak speed of each episode of strong wind."""
    return find_storm_episodes(read_daily(spark, data_dir), **options)
