"""Test the command-line interface."""

import pytest

from sectorcast.cli import main
from sectorcast.jobs import discover_jobs
from tests.support import format_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_options_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    default_threshold_args = ["--set", "strong_from=29"]
    main(
        [
            "run",
            "wind_rule_change",
            "--data",
            awkward_dir,
            *default_threshold_args,
            "--output",
            output_path,
        ]
    )
    any_changed_df = spark.read.parquet(output_path).selectExpr(
        "any(old_category != new_category)"
    )
    assert format_rows(any_changed_df) == ["False"]


def test_refreshed_star_schema_is_queryable_with_sql_functions(
    spark, awkward_dir, tmp_path
):
    target_path = str(tmp_path / "star")
    output_path = str(tmp_path / "result")
    main(["run", "full_refresh", "--data", awkward_dir, "--target", target_path])
    query = """
        SELECT every(get_wind_category(wind_speed_midday) = wind_speed_category),
            max(get_lead_hours(TIMESTAMP_NTZ '2024-03-30 22:30:00', DATE '2024-03-31'))
        FROM fact_weather_forecast JOIN dim_wind_type ON wind_type_key = dim_wind_type_key_midday
    """
    main(["sql", query, "--target", target_path, "--output", output_path])
    assert format_rows(spark.read.parquet(output_path)) == ["True 2"]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["no_such_job"], "there is no job"),
        (
            ["wind_rose", "--target", "somewhere"],
            "unexpected keyword argument 'target'",
        ),
        (["fog_risk", "--set", "nonsense"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert complaint in capsys.readouterr().err
