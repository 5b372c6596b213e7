"""Test physical plan structure, which determines performance at scale, and result sort order."""

import inspect
import re

import pytest

from sectorcast.jobs import discover_jobs
from sectorcast.star.stored import STAR_QUERIES
from tests.support import get_physical_plan, collect_rows

JOBS = discover_jobs()

# Select jobs that run as a single query plan, without materializing intermediate results.
_WRITER_MODULES = (
    "loads models streaming routes replanning zones refresh storage".split()
)
SINGLE_PLAN_JOBS = [
    name
    for name, job in JOBS.items()
    if (name in STAR_QUERIES or "target" not in inspect.signature(job).parameters)
    and not any(part in job.__module__ for part in _WRITER_MODULES)
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize("job", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_join_broadcast_python_udf_or_single_partition_sort(
    large, sample_dir, job
):
    plan = get_physical_plan(JOBS[job](large, sample_dir))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InArrow|InPandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_superseded_issues_are_dropped_before_shuffle(large, sample_dir):
    plan = get_physical_plan(JOBS["latest_daily"](large, sample_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_hourly_rows_are_aggregated_by_day_before_any_sort_or_shuffle(
    large, sample_dir
):
    pre_shuffle_plan = get_physical_plan(
        JOBS["latest_hourly"](large, sample_dir)
    ).split("Exchange")[-1]
    assert re.search(r"HashAggregate\(keys=\[pc_sect#\d+, day_start", pre_shuffle_plan)
    assert "Sort" not in pre_shuffle_plan


def test_forecasts_are_not_shuffled_after_join_with_sites(large, awkward_dir):
    plan = get_physical_plan(JOBS["site_forecast_interpolation"](large, awkward_dir))
    assert "partial_sum(sectors" in plan
    assert not re.search(r"Exchange .*\n.*partial_sum\(sectors", plan)


def test_scan_prunes_columns_and_pushes_down_filters(large, sample_dir):
    plan = get_physical_plan(JOBS["freeze_thaw_days"](large, sample_dir))
    assert re.search(
        r"ReadSchema: struct<pc_sect.*min_temperature_night:decimal\(6,2\)>", plan
    )
    assert "PushedFilters: [IsNotNull(pc_sect), IsNotNull(validity_date)]" in plan


def test_lookups_sort_nulls_last(spark, awkward_dir):
    warmest = collect_rows(JOBS["warmest_days"](spark, awkward_dir))
    assert warmest == sorted(
        warmest, key=lambda row: (row[2] is None, -(row[2] or 0), row[:2])
    )
    coldest = collect_rows(JOBS["coldest_by_date"](spark, awkward_dir))
    by_sector = sorted(coldest, key=lambda row: row[0])
    assert coldest == sorted(
        by_sector, key=lambda r: (-r[1].toordinal(), r[2] is None, r[2] or 0)
    )
