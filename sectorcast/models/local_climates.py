"""Cluster sectors by how their weather deviates from the national average."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit, stddev_pop

from sectorcast.functions.numeric import precise_mean
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.parallel import in_parallel
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily

_INPUT_COLS = [
    "max_temperature_day",
    "min_temperature_night",
    "wind_speed_approx_local_midday",
]
OFFSETS = {
    "warmth_offset": "max_temperature_day",
    "range_offset": "max_temperature_day - min_temperature_night",
    "wind_offset": "wind_speed_approx_local_midday",
}

# A standard deviation below this is rounding noise, so the offset is treated as constant.
_MIN_SPREAD = 1e-9


def compute_climate_offsets(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute each sector's mean temperature, diurnal range and wind offsets.

    Offsets are relative to the mean of all sectors on the same date.
    """
    sector_days = (
        current_daily(daily, *_INPUT_COLS)
        .dropna()
        .selectExpr(
            *SECTOR_DAY_KEYS, *[f"{expr} AS {name}" for name, expr in OFFSETS.items()]
        )
    )
    daily_means = sector_days.groupBy("validity_date").agg(
        *[precise_mean(name).alias(f"usual_{name}") for name in OFFSETS]
    )
    offset_aggs = [F.expr(f"avg({name} - usual_{name}) AS {name}") for name in OFFSETS]
    # The daily means have one row per date, so they are small enough to broadcast.
    return (
        sector_days.join(broadcast(daily_means), "validity_date")
        .groupBy("pc_sect")
        .agg(*offset_aggs, count("*").alias("days"))
        .filter(col("days") >= min_days)
        .drop("days")
    )


def sector_climate_clusters(
    daily: DataFrame, clusters: int = 4, attempts: int = 4
) -> DataFrame:
    """Return the output of ``compute_climate_offsets`` with a k-means ``cluster`` column.

    Offsets are scaled to unit variance for clustering. K-means can converge to a poor local
    optimum, so it runs with ``attempts`` different seeds and the lowest-cost model is used.
    """
    offsets = materialize(compute_climate_offsets(daily))
    stddevs = offsets.select([stddev_pop(name).alias(name) for name in OFFSETS]).first()
    scaled = [
        col(name) / stddevs[name]
        for name in OFFSETS
        if (stddevs[name] or 0) > _MIN_SPREAD
    ]
    if not scaled:
        return offsets.withColumn("cluster", lit(0))
    features = offsets.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster")
        for seed in range(attempts)
    ]
    models = in_parallel(
        daily.sparkSession, lambda kmeans: kmeans.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def run_sector_climate_clusters(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Cluster sectors into local climates (four by default) for per-climate planning."""
    return sector_climate_clusters(read_daily(spark, data_dir), **options)
