"""Maximum temperature correction and fog probability models, trained on revised early forecasts.

Both models use only features of the early forecast row, so it can be scored as soon as it arrives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, zeroifnull

from sectorcast.functions.clock import hours, day_start
from sectorcast.functions.weather import FOG_THRESHOLD_M
from sectorcast.models.linear import LinearModel
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily
from sectorcast.sources.warehouse import Snapshot, Warehouse

EARLY_LEAD_HOURS = 48
CORRECTION_WEIGHTS = "max_correction_weights"
CORRECTION_OFFSETS = "max_correction_sector_offsets"
FOG_WEIGHTS = "fog_probability_weights"

# Shrinkage prior: with this many examples, a sector's offset is half its mean residual.
_OFFSET_PRIOR_EXAMPLES = 8


def _clipped_features(
    name: str, value_expr: str, lower: float, upper: float
) -> dict[str, str]:
    """Return SQL for two features: the value clipped to a plausible range, and a null indicator."""
    return {
        name: f"nvl2({value_expr}, least(greatest({value_expr}, {lower}), {upper}), 0)",
        f"{name}_missing": f"int(({value_expr}) IS NULL)",
    }


CORRECTION_FEATURES = {
    "lead_days": "least(datediff(validity_date, date(issued_at)), 14)",
    **_clipped_features("maximum", "max_temperature_day", -50, 60),
    **_clipped_features(
        "day_range", "max_temperature_day - min_temperature_night", -30, 40
    ),
    **_clipped_features(
        "chill", "max_temperature_day - max_feels_like_temperature_day", -30, 40
    ),
    **_clipped_features("wind", "wind_speed_approx_local_midday", 0, 150),
}
CORRECTION_INPUTS = [
    "max_temperature_day",
    "min_temperature_night",
    "max_feels_like_temperature_day",
    "wind_speed_approx_local_midday",
]

# ln() returns null for the negative sentinel value that marks a failed visibility reading.
FOG_FEATURES = {
    **_clipped_features(
        "night_visibility", "ln(visibility_approx_local_midnight + 1D)", 4, 11
    ),
    **_clipped_features(
        "day_visibility", "ln(visibility_approx_local_midday + 1D)", 4, 11
    ),
    **_clipped_features("night_wind", "wind_speed_approx_local_midnight", 0, 40),
    **_clipped_features("minimum", "min_temperature_night", -30, 30),
}
FOG_INPUTS = [
    "min_temperature_night",
    "visibility_approx_local_midday",
    "visibility_approx_local_midnight",
    "wind_speed_approx_local_midnight",
]


def select_early_forecasts(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest forecast per sector-day issued at least two days before the day starts."""
    is_early = col("issued_at") <= day_start("validity_date") - hours(EARLY_LEAD_HOURS)
    return current_daily(daily.filter(is_early), "issued_at", *columns)


def select_revised_forecasts(
    daily: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return the reissued early forecasts with the non-null ``final`` value of ``label_col``."""
    final_df = current_daily(daily, "issued_at", label_col).toDF(
        *SECTOR_DAY_KEYS, "final_issue", "final"
    )
    return (
        select_early_forecasts(daily, columns)
        .join(final_df, SECTOR_DAY_KEYS)
        .filter("final_issue > issued_at AND final IS NOT NULL")
        .drop("final_issue")
    )


def train_max_correction(warehouse: Warehouse, training_df: DataFrame) -> None:
    """Fit a ridge regression on the revision and save it with per-sector residual offsets."""
    revision = col("final") - col("max_temperature_day")
    model = LinearModel()
    if not training_df.isEmpty():
        estimator = LinearRegression(regParam=0.01, solver="normal")
        model = LinearModel.fit(estimator, training_df, CORRECTION_FEATURES, revision)
    residual_sum = F.sum(revision - model.score(CORRECTION_FEATURES))
    offsets_df = training_df.groupBy("pc_sect").agg(
        (residual_sum / (count("*") + _OFFSET_PRIOR_EXAMPLES)).alias("sector_offset")
    )
    with warehouse.release() as release:
        release.replace_all(
            {
                CORRECTION_WEIGHTS: model.to_table(warehouse.spark),
                CORRECTION_OFFSETS: offsets_df,
            }
        )


def with_corrected_max(forecasts_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``predicted_max`` to early daily forecasts using the saved model."""
    predicted_revision = LinearModel.from_table(
        snapshot.read(CORRECTION_WEIGHTS)
    ).score(CORRECTION_FEATURES)
    predicted_max = (
        col("max_temperature_day") + predicted_revision + zeroifnull("sector_offset")
    )
    joined_df = forecasts_df.join(snapshot.read(CORRECTION_OFFSETS), "pc_sect", "left")
    return joined_df.select(*forecasts_df.columns, predicted_max.alias("predicted_max"))


def train_fog_model(warehouse: Warehouse, training_df: DataFrame) -> None:
    """Fit and save a logistic regression on ``fog``, or a smoothed rate if a class is absent."""
    fog_count, clear_count = training_df.selectExpr(
        "count_if(fog)", "count_if(NOT fog)"
    ).first()
    if fog_count and clear_count:
        estimator = LogisticRegression(regParam=1 / (fog_count + clear_count), tol=1e-5)
        model = LinearModel.fit(estimator, training_df, FOG_FEATURES, col("fog"))
    else:
        model = LinearModel(intercept=math.log((fog_count + 1) / (clear_count + 1)))
    warehouse.replace(FOG_WEIGHTS, model.to_table(warehouse.spark))


def with_fog_probability(forecasts_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``fog_probability`` to early daily forecasts using the saved model."""
    log_odds = LinearModel.from_table(snapshot.read(FOG_WEIGHTS)).score(FOG_FEATURES)
    return forecasts_df.withColumn("fog_probability", 1 / (1 + exp(-log_odds)))


def run_max_temperature_correction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    learn_before: str = "2024-03-15",
) -> DataFrame:
    """Train and save the maximum temperature correction model, then score the holdout dates."""
    label_col = "max_temperature_day"
    revised_df = select_revised_forecasts(
        read_daily(spark, data_dir), CORRECTION_INPUTS, label_col
    )
    labeled_df = materialize(revised_df.filter("max_temperature_day IS NOT NULL"))
    is_training = col("validity_date") < lit(learn_before).cast("date")
    warehouse = Warehouse(spark, target)
    train_max_correction(warehouse, labeled_df.filter(is_training))
    return with_corrected_max(
        labeled_df.filter(~is_training), warehouse.snapshot()
    ).selectExpr(
        *SECTOR_DAY_KEYS,
        "max_temperature_day AS early_max",
        "final AS final_max",
        "predicted_max",
    )


def run_fog_probability_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    learn_before: str = "2024-03-15",
) -> DataFrame:
    """Train and save the fog probability model, then score the holdout dates."""
    label_col = "visibility_approx_local_midnight"
    revised_df = select_revised_forecasts(
        read_daily(spark, data_dir), FOG_INPUTS, label_col
    )
    labeled_df = materialize(
        revised_df.withColumn("fog", col("final") < FOG_THRESHOLD_M)
    )
    is_training = col("validity_date") < lit(learn_before).cast("date")
    warehouse = Warehouse(spark, target)
    train_fog_model(warehouse, labeled_df.filter(is_training))
    scored_df = with_fog_probability(
        labeled_df.filter(~is_training), warehouse.snapshot()
    )
    return scored_df.select(*SECTOR_DAY_KEYS, "fog", "fog_probability")
