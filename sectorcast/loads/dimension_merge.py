"""Insert-only merge into the dimension tables, which keeps existing surrogate keys stable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from sectorcast import schemas
from sectorcast.loads.deliveries import load_pending_batches
from sectorcast.parallel import in_parallel
from sectorcast.sources.tables import read_daily
from sectorcast.sources.warehouse import Release, Warehouse
from sectorcast.star.dimensions import DIMENSIONS, LOCATION, Dimension

FIRST_BATCH_FIELD = StructField("first_batch", schemas.INT)


def build_new_dimension_rows(
    dimension: Dimension, daily: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Build rows for members missing from ``existing_df``, using a null-safe anti join.

    New surrogate keys start above the current maximum.
    """
    members = dimension.members(daily)
    join_condition = [
        members[name].eqNullSafe(existing_df[name]) for name in members.columns
    ]
    max_key = existing_df.select(coalesce(F.max(dimension.key), lit(0))).scalar()
    return dimension.rows_for(
        members.join(existing_df, join_condition, "anti"), keys_above=max_key
    )


def merge_dimensions(release: Release, batch: int, daily: DataFrame) -> None:
    """Append a batch's new members to all four dimensions without rewriting existing files."""

    def merge_dimension(dimension: Dimension) -> None:
        if dimension.name in release:
            release.add_column(dimension.name, FIRST_BATCH_FIELD)
            new_rows = build_new_dimension_rows(
                dimension, daily, release.read(dimension.name)
            )
        else:
            new_rows = dimension.build(daily)
        release.append(
            dimension.name, new_rows.withColumn(FIRST_BATCH_FIELD.name, lit(batch))
        )

    in_parallel(release.spark, merge_dimension, DIMENSIONS)


def run_dimension_insert_only_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[str] = ("2024-03-01", "2024-03-15"),
) -> DataFrame:
    """Insert each delivery batch's new members into the dimensions and return the location dimension.

    Members loaded by a full refresh have ``first_batch`` 0.
    """
    warehouse = Warehouse(spark, target)
    load_pending_batches(
        warehouse,
        LOCATION.name,
        merge_dimensions,
        [read_daily(spark, data_dir)],
        cutoffs,
    )
    schema = StructType([*LOCATION.schema, FIRST_BATCH_FIELD])
    return schemas.conform_to_schema(warehouse.read(LOCATION.name), schema).fillna(
        0, FIRST_BATCH_FIELD.name
    )
