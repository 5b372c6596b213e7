"""Test reports, checks and catalog registration against a persisted star schema."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sectorcast.crosscheck import build_crosscheck_sql
from sectorcast.lookups.storage import run_create_star_tables
from sectorcast.star import catalog, stored
from sectorcast.star.dimensions import FACT_TABLE
from sectorcast.star.refresh import run_full_refresh
from tests.support import run_duckdb_query, collect_rows

CUTOFF = "2024-03-01"


@pytest.fixture(scope="module")
def early_dir(awkward_dir, tmp_path_factory):
    """Return a directory containing only the feed rows delivered before the cutoff."""
    folder = tmp_path_factory.mktemp("early")
    before_cutoff = pc.field("delivered_at") < datetime.fromisoformat(CUTOFF)
    for file in Path(awkward_dir).glob("forecast_*"):
        pq.write_table(pq.read_table(file).filter(before_cutoff), folder / file.name)
    return str(folder)


def test_catalog_tables_are_visible_to_other_sessions_at_every_stage(
    spark, tmp_path, early_dir, awkward_dir
):
    spark.sql("CREATE SCHEMA weather")
    spark.sql("CREATE VIEW weather.notes AS SELECT 'kept' AS note")
    result_df = catalog.run_publish_star_catalog(
        spark, awkward_dir, str(tmp_path), "weather", CUTOFF
    )
    counts = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert len(counts) == 20
    for stage in ("created", "reset"):
        assert counts[stage, FACT_TABLE] == (20, 0, 0, 0)
        assert counts[stage, "dim_date"] == (8, 0, None, None)
    wind_counts_sql = f"""SELECT 20, count(*), count(*) FILTER (coalesce(wind_speed_midday, 99) > 28),
        count(*) FILTER (wind_direction_midday NOT BETWEEN 23 AND 337)
        FROM ({build_crosscheck_sql("forecast_view")})"""
    for stage, folder in [("loaded", early_dir), ("reloaded", awkward_dir)]:
        assert [counts[stage, FACT_TABLE]] == collect_rows(
            run_duckdb_query(folder, wind_counts_sql)
        )
    assert spark.newSession().table("weather.notes").first().note == "kept"
