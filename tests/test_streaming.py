"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import shutil
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sectorcast.jobs import discover_jobs
from sectorcast.streaming.current import (
    run_stream_latest_daily,
    run_stream_temperature_shocks,
)
from sectorcast.streaming.monitoring import run_stream_feed_silences
from sectorcast.streaming.runner import StreamJob
from tests.builders import add_feed_file, forecast
from tests.support import format_rows

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
ORDERED_INPUT_JOBS = ("stream_fog_alert_changes", "stream_feed_silences")
CUTOFFS = [datetime(2024, 2, 26), datetime(2024, 3, 9, 12)]


def delete_last_commit(target):
    """Delete the last checkpoint commit to simulate a crash between batch publish and commit."""
    last_commit = max(target.glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_revision_retracts_only_temperature_shock_in_partition(spark, tmp_path):
    options = {"target": str(tmp_path / "target"), "period": "day"}
    add_feed_file(
        tmp_path,
        "forecast_daily",
        [forecast("A", "2024-01-01"), forecast("A", "2024-01-09")],
    )
    for issue_day, first_mean, expected in [
        (1, 0, ["A 2024-01-09 9.00 0.00 9.00"]),
        (2, 5.5, []),
    ]:
        later_day_rows = [("A", "2024-01-09", None, 9)] if issue_day == 1 else []
        first_day_row = ("A", "2024-01-01", f"2023-12-0{issue_day}", first_mean)
        add_feed_file(tmp_path, "forecast_hourly", [first_day_row, *later_day_rows])
        shocks_df = run_stream_temperature_shocks(spark, str(tmp_path), **options)
        assert format_rows(shocks_df) == expected


def test_feed_gap_is_opened_closed_and_revised_by_late_file(spark, tmp_path):
    steps = [
        ([("A", 1), ("B", 3)], ["A 1 -"]),
        ([("A", 4)], ["A 1 4"]),
        ([("A", 2)], ["A 2 4"]),
    ]
    for arrivals, expected in steps:
        rows = [
            {"pc_sect": sector, "delivered_at": f"2024-01-0{day}"}
            for sector, day in arrivals
        ]
        add_feed_file(tmp_path, "forecast_daily", rows)
        gaps_df = run_stream_feed_silences(
            spark, str(tmp_path), target=str(tmp_path / "target")
        )
        gap_days_df = gaps_df.selectExpr(
            "pc_sect", "day(silent_since)", "day(resumed_at)"
        )
        assert format_rows(gap_days_df) == expected


def test_stream_processes_all_files_after_checkpoint_loss(spark, tmp_path):
    target = tmp_path / "target"
    for file_count, day in enumerate(["2024-01-01", "2024-01-02"], start=1):
        add_feed_file(tmp_path, "forecast_daily", [forecast("A", day)])
        assert (
            run_stream_latest_daily(spark, str(tmp_path), target=str(target)).count()
            == file_count
        )
        shutil.rmtree(target / "checkpoints")


def test_partially_failed_batch_is_applied_exactly_once_after_restart(spark, tmp_path):
    add_feed_file(tmp_path, "forecast_daily", [forecast("A", "2024-01-01")])
    job = StreamJob(spark, str(tmp_path), str(tmp_path / "target"))
    attempts = count()

    def append_and_fail_once(release, batch_df, period):
        release.append("log", batch_df)
        if next(attempts) == 0:
            raise OSError("made-up outage")

    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.run("log", job.feed("forecast_daily"), append_and_fail_once)
    assert (
        job.run("log", job.feed("forecast_daily"), append_and_fail_once)
        .read("log")
        .count()
        == 1
    )


def test_feed_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "forecast_daily.parquet").mkdir()
    assert run_stream_latest_daily(spark, str(tmp_path)).count() == 0
