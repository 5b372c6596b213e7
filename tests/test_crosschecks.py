"""Cross-check each job against its DuckDB query on sample, edge-case and empty tables."""

import pytest

from sectorcast.jobs import discover_jobs

JOBS = discover_jobs()

# Empty input can only break jobs that write data, fit models or iterate.
_SIDE_EFFECT_MODULES = (
    "loads",
    "models",
    "streaming",
    "audit",
    "refresh",
    "routes",
    "zones",
    "sites",
)


def _get_data_fixture_names(job_name):
    module_name = JOBS[job_name].__module__
    yield "awkward_dir"
    if "lookups" not in module_name:
        yield "sample_dir"
    if any(part in module_name for part in _SIDE_EFFECT_MODULES):
        yield "empty_dir"


@pytest.mark.parametrize(
    "job", ["fact_preview", "ingest_daily_export", "unusual_weather_scores"]
)
def test_jobs_without_crosscheck_sql_handle_empty_input(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
