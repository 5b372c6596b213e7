"""Test that rerunning jobs on a populated target loses no data and minimizes reprocessing."""

import pyarrow.parquet as pq
import pytest
from sectorcast.loads.dimension_merge import run_dimension_insert_only_merge
from sectorcast.loads.sector_days import run_incremental_fact_upsert
from sectorcast.sources.tables import MissingColumnsError
from sectorcast.star.refresh import run_full_refresh
from sectorcast.streaming.alerts import run_stream_fog_alert_changes
from sectorcast.streaming.current import run_stream_latest_daily
from sectorcast.streaming.monitoring import run_stream_hourly_archive
from tests.builders import add_feed_file, forecast
from tests.support import collect_rows, format_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs jobs on the feeds in ``tmp_path`` with a shared target."""
    return lambda job, **options: job(
        spark, str(tmp_path), target=f"{tmp_path}/target", **options
    )


def add_hourly_feed_file(folder, sector, day, mean_temp, delivered_at):
    add_feed_file(
        folder, "forecast_daily", [forecast(sector, day, delivered_at=delivered_at)]
    )
    add_feed_file(
        folder, "forecast_hourly", [(sector, day, None, mean_temp, None, delivered_at)]
    )


def test_resumed_stream_ingests_month_old_file(run, tmp_path):
    for file_count, days_old in enumerate([0, 30], start=1):
        add_feed_file(
            tmp_path,
            "forecast_daily",
            [forecast(f"S{file_count}", "2024-01-01")],
            days_old,
        )
        assert run(run_stream_latest_daily).count() == file_count


def test_stream_rejects_feed_with_missing_column(run, tmp_path):
    file = add_feed_file(tmp_path, "forecast_daily", [forecast("A", "2024-01-01")])
    pq.write_table(pq.read_table(file).drop_columns("issued_at"), file)
    with pytest.raises(MissingColumnsError, match="issued_at"):
        run(run_stream_latest_daily)


def test_merges_handle_late_arriving_rows_and_changed_cutoffs(run, tmp_path):
    steps = [
        ("02-01", {}),
        ("03-05", {}),
        ("01-15", {}),
        ("03-05", {"cutoffs": ["2024-04-01"]}),
    ]
    for step, (delivery_date, options) in enumerate(steps, start=1):
        add_hourly_feed_file(
            tmp_path, f"S{step}", "2024-03-09", step, f"2024-{delivery_date}"
        )
        fact_df = run(run_incremental_fact_upsert, **options).orderBy("pc_sect")
        expected = [f"S{n} {n}.00" for n in range(1, step + 1)]
        assert format_rows(fact_df, "pc_sect", "avg_temperature_day") == expected
        dimension_df = run(run_dimension_insert_only_merge, **options).orderBy(
            "postcode"
        )
        assert format_rows(dimension_df, "first_batch") == ["1", "2", "1", "1"][:step]


def test_merge_after_full_refresh_preserves_keys_and_sets_first_batch(run, tmp_path):
    add_hourly_feed_file(tmp_path, "A", "2024-03-09", 1, "2024-02-01")
    run(run_full_refresh)
    (refreshed_row,) = collect_rows(run(run_dimension_insert_only_merge))
    add_hourly_feed_file(tmp_path, "B", "2024-03-09", 1, "2024-03-05")
    dimension_df = run(run_dimension_insert_only_merge).orderBy("postcode")
    assert format_rows(dimension_df, "postcode", "first_batch") == ["A 0", "B 2"]
    assert collect_rows(dimension_df)[0] == refreshed_row


def test_fog_alerts_follow_delivery_time_when_files_arrive_out_of_order(run, tmp_path):
    # Tuples are listed in file arrival order, which differs from delivery time order.
    for delivery_hour, issue_hour, visibility in [
        (12, 11, 9000),
        (10, 9, 700),
        (14, 12, 700),
        (14, 13, 5000),
    ]:
        row = forecast("A", "2024-01-02", f"2024-01-01 {issue_hour:02}:00")
        row |= {"delivered_at": f"2024-01-01 {delivery_hour}:00"}
        add_feed_file(
            tmp_path,
            "forecast_daily",
            [row | {"visibility_approx_local_midnight": visibility}],
        )
    alert_log_df = run(run_stream_fog_alert_changes, files_per_batch=1).orderBy(
        "delivered_at"
    )
    changes_df = alert_log_df.selectExpr("hour(delivered_at)", "old_level", "new_level")
    assert format_rows(changes_df) == ["10 0 1", "12 1 0"]
