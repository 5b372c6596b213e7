"""Sector-day facts partitioned by month, so that any month can be backfilled independently."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sectorcast import schemas
from sectorcast.functions.clock import to_calendar_date
from sectorcast.loads.deliveries import filter_delivered_between
from sectorcast.operators.latest import SECTOR_DAY_KEYS, current_daily
from sectorcast.plans.forecasts import with_daily_mean, with_temperature_delta
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_hourly
from sectorcast.sources.warehouse import Partitioning, Warehouse

MONTHLY_FACTS_TABLE = "sector_days_by_month"
_MONTHLY_PARTITIONING = Partitioning("validity_date", "month")


def sector_day_facts(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row per known sector and date with its issue time and max, mean and delta temperature."""
    forecasts = current_daily(daily, "issued_at", "max_temperature_day")
    facts = with_temperature_delta(with_daily_mean(forecasts, hourly))
    return facts.drop("prev_avg").withColumnRenamed("daily_avg", "avg_temperature_day")


def load_all_months(warehouse: Warehouse, daily: DataFrame, hourly: DataFrame) -> None:
    """Run a full load of the table."""
    warehouse.replace(
        MONTHLY_FACTS_TABLE, sector_day_facts(daily, hourly), _MONTHLY_PARTITIONING
    )


def reload_month(
    warehouse: Warehouse, daily: DataFrame, hourly: DataFrame, month: str
) -> None:
    """Overwrite the partition for ``month`` (``yyyy-mm``) without rewriting any other partition.

    Besides the month's own rows, only each sector's latest earlier date is processed, because its
    mean is needed to compute the first delta of the month.
    """
    month_start = date.fromisoformat(f"{month}-01")
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    date_col = col("validity_date")
    time_col = col("validity_date_and_time")

    lookback_days = materialize(
        daily.filter(date_col < month_start)
        .groupBy("pc_sect")
        .agg(F.max(date_col).alias("validity_date"))
    )
    lookback_hours = (
        hourly.filter(time_col < _midnight_literal(month_start))
        .withColumn("validity_date", to_calendar_date("validity_date_and_time"))
        .join(lookback_days, SECTOR_DAY_KEYS, "semi")
        .drop("validity_date")
    )
    month_days = daily.filter((date_col >= month_start) & (date_col < next_month_start))
    month_hours = hourly.filter(
        (time_col >= _midnight_literal(month_start))
        & (time_col < _midnight_literal(next_month_start))
    )
    facts = sector_day_facts(
        month_days.unionByName(lookback_days, allowMissingColumns=True),
        month_hours.unionByName(lookback_hours),
    ).filter(date_col >= month_start)
    with warehouse.release() as release:
        release.replace_partitions(
            MONTHLY_FACTS_TABLE, facts, _MONTHLY_PARTITIONING, {month_start.isoformat()}
        )


def _midnight_literal(day: date) -> Column:
    return lit(day).cast(schemas.TIME)


def run_backfill_month(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str = "2024-02",
    first_load_before: str = "2024-02-27",
) -> DataFrame:
    """Backfill one month of sector-day facts to pick up late-arriving data.

    If the table does not exist, it is first loaded from the deliveries before ``first_load_before``.
    """
    warehouse = Warehouse(spark, target)
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    if MONTHLY_FACTS_TABLE not in warehouse.snapshot():
        load_all_months(
            warehouse,
            *[filter_delivered_between(f, None, first_load_before) for f in feeds],
        )
    reload_month(warehouse, *feeds, month)
    return warehouse.read(MONTHLY_FACTS_TABLE)
