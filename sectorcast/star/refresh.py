"""Full refresh of the stored star schema from the daily and hourly feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import (
    AbstractContextManager,
    ExitStack,
    contextmanager,
    nullcontext,
    suppress,
)
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sectorcast import schemas
from sectorcast.loads.deliveries import filter_delivered_between
from sectorcast.operators.stacking import row_counts, union_all
from sectorcast.sources.scratch import ScratchScope
from sectorcast.sources.tables import (
    DAILY_FEED,
    HOURLY_FEED,
    Source,
    read_daily,
    read_hourly,
    table_path,
)
from sectorcast.sources.warehouse import Release, Warehouse
from sectorcast.star.dimensions import (
    DIMENSIONS,
    FACT_TABLE,
    LOCATION,
    extract_dimension_members,
)
from sectorcast.star.fact import LOCATION_ROLE, build_fact, forecast_view
from sectorcast.star.staging import staged_feeds

log = logging.getLogger(__name__)

# The five star schema tables from a single load, keyed by table name.
Star = dict[str, DataFrame]
ProgressCallback = Callable[[str], None]
StagingFactory = Callable[
    [SparkSession, Source, Source], AbstractContextManager[list[DataFrame]]
]

STAR_TABLES = {**{dim.name: dim.schema for dim in DIMENSIONS}, FACT_TABLE: schemas.FACT}

FEEDS_STAGED = "feeds staged"
DIMENSIONS_WRITTEN = "dimensions written"
FACT_WRITTEN = "fact written"


def reset_star(warehouse: Warehouse) -> Star:
    """Overwrite all five tables with empty, typed tables without reading the feeds."""
    empty_tables = {
        name: schemas.create_empty_df(warehouse.spark, schema)
        for name, schema in STAR_TABLES.items()
    }
    with warehouse.release() as release:
        return release.replace_all(empty_tables)


def load_star(
    warehouse: Warehouse,
    daily: DataFrame,
    hourly: DataFrame,
    on_progress: ProgressCallback = log.info,
) -> Star:
    """Write the dimensions, then the fact table, and publish all five tables atomically.

    Readers see the previous version until the release is published, so a load that fails at any
    point is safe to rerun. ``on_progress`` is called after each completed step.
    """
    with warehouse.release() as release:
        return write_star(release, daily, hourly, on_progress)


def write_star(
    release: Release,
    daily: DataFrame,
    hourly: DataFrame,
    on_progress: ProgressCallback = log.info,
) -> Star:
    """Write the dimension and fact tables as part of a release."""
    with ScratchScope() as scratch:
        dimension_members = zip(
            DIMENSIONS,
            extract_dimension_members(daily, DIMENSIONS, scratch.materialize),
        )
        dimensions = release.replace_all(
            {dim.name: dim.rows_for(members) for dim, members in dimension_members}
        )
    on_progress(DIMENSIONS_WRITTEN)
    fact_df = release.replace(FACT_TABLE, build_fact(daily, hourly, dimensions))
    on_progress(FACT_WRITTEN)
    return {**dimensions, FACT_TABLE: fact_df}


def refresh_star(
    warehouse: Warehouse,
    daily: Source,
    hourly: Source,
    on_progress: ProgressCallback = log.info,
    staging: StagingFactory = staged_feeds,
) -> Star:
    """Stage both sources, load the star schema from the staging tables, then drop them."""
    with staging(warehouse.spark, daily, hourly) as staged_dfs:
        on_progress(FEEDS_STAGED)
        return load_star(warehouse, *staged_dfs, on_progress)


@contextmanager
def staging_for_restarts() -> Iterator[StagingFactory]:
    """Yield a staging factory for ``refresh_star`` that keeps its tables until this context exits.

    A refresh restarted with the same sources reuses the rows staged by the first attempt instead
    of copying the feeds again. An incomplete copy is redone from scratch.
    """
    with ExitStack() as stack:

        @cache
        def stage_once(spark: SparkSession, daily: Source, hourly: Source):
            return nullcontext(stack.enter_context(staged_feeds(spark, daily, hourly)))

        yield stage_once


def read_star(warehouse: Warehouse) -> Star:
    """Read the five tables from the latest completed refresh."""
    snapshot = warehouse.snapshot()
    return {table: snapshot.read(table) for table in STAR_TABLES}


def refresh_from_folder(warehouse: Warehouse, data_dir: str) -> Star:
    """Refresh the star schema from the feeds in ``data_dir``."""
    sources = table_path(data_dir, DAILY_FEED), table_path(data_dir, HOURLY_FEED)
    return refresh_star(warehouse, *sources)


def read_or_load_star(
    warehouse: Warehouse, data_dir: str, delivered_before: str | None = None
) -> Star:
    """Return the stored star schema, loading it from ``data_dir`` first if it does not exist."""
    if FACT_TABLE in warehouse.snapshot():
        return read_star(warehouse)
    feeds = read_daily(warehouse.spark, data_dir), read_hourly(
        warehouse.spark, data_dir
    )
    return load_star(
        warehouse,
        *[filter_delivered_between(feed, None, delivered_before) for feed in feeds],
    )


class _SimulatedFailure(Exception):
    """Raised to abort a refresh deliberately."""


def simulate_refresh_restart(
    warehouse: Warehouse, daily: DataFrame, hourly: DataFrame, first_load_before: str
) -> DataFrame:
    """Simulate a failed refresh and a restart, and count the rows visible after each run.

    ``first`` loads the deliveries before ``first_load_before``. ``stopped`` starts loading all
    deliveries and fails between the dimension and fact writes, so its counts must match ``first``.
    ``restarted`` rebuilds all five tables from the staging tables left by ``stopped`` and succeeds.
    """

    def fail_before_fact_write(step: str) -> None:
        if step == DIMENSIONS_WRITTEN:
            raise _SimulatedFailure

    def count_visible_rows(run_name: str) -> DataFrame:
        return row_counts(read_star(warehouse), "table_name").select(
            lit(run_name).alias("run"), "*"
        )

    initial_feeds = [
        filter_delivered_between(feed, None, first_load_before)
        for feed in (daily, hourly)
    ]
    refresh_star(warehouse, *initial_feeds)
    first_counts_df = count_visible_rows("first")
    with staging_for_restarts() as staging:
        with suppress(_SimulatedFailure):
            refresh_star(warehouse, daily, hourly, fail_before_fact_write, staging)
        stopped_counts_df = count_visible_rows("stopped")
        refresh_star(warehouse, daily, hourly, staging=staging)
    return union_all(
        [first_counts_df, stopped_counts_df, count_visible_rows("restarted")]
    )


def run_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema and return the stored facts with their dimension attributes."""
    return forecast_view(refresh_from_folder(Warehouse(spark, target), data_dir))


def run_fact_weather_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema without staging and return the stored facts with their postcodes."""
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    star = load_star(Warehouse(spark, target), *feeds)
    joined_df = star[FACT_TABLE].join(
        LOCATION_ROLE.view_of(star[LOCATION.name]), "dim_location_key"
    )
    return joined_df.select(*schemas.FACT.names, "postcode")


def run_fact_preview(
    spark: SparkSession, data_dir: str, target: str | None = None, rows: int = 10
) -> DataFrame:
    """Return a few rows of the stored fact table to spot-check a load."""
    return read_or_load_star(Warehouse(spark, target), data_dir)[FACT_TABLE].limit(rows)


def run_refresh_restart(
    spark: SparkSession, data_dir: str, first_load_before: str = "2024-03-01"
) -> DataFrame:
    """Check on scratch storage that a partial refresh is never visible to readers."""
    feeds = read_daily(spark, data_dir), read_hourly(spark, data_dir)
    return simulate_refresh_restart(Warehouse(spark), *feeds, first_load_before)
