"""Test source readers, scratch storage and atomic warehouse publishing."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from sectorcast import schemas
from sectorcast.sources.scratch import materialize, create_scratch_dir
from sectorcast.sources.tables import MissingColumnsError, read_source
from tests.builders import make_hourly_df
from tests.support import collect_rows


def days(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "day string").selectExpr(
        "date(day)"
    )


@pytest.fixture
def feed(spark):
    return make_hourly_df(
        spark, ("A", "2024-03-31 01:30", "2024-03-30", "1.5", (-1.5, 52.0))
    )


def test_read_source_accepts_path_table_or_dataframe_and_ignores_case(
    spark, feed, tmp_path
):
    uppercase_df = feed.toDF(*map(str.upper, feed.columns)).withColumn("Other", lit(1))
    path = str(tmp_path / "feed")
    uppercase_df.write.saveAsTable("Mixed_Case", path=path)
    for source in (
        path,
        "mixed_case",
        'spark_catalog.default."Mixed_Case"',
        uppercase_df,
    ):
        result_df = read_source(spark, source, schemas.HOURLY)
        assert (result_df.columns, collect_rows(result_df)) == (
            feed.columns,
            collect_rows(feed),
        )


@pytest.mark.parametrize(
    "point", ["'POINT(-1.5 52)'", "named_struct('LAT', 52D, 'LON', -1.5D)"]
)
def test_read_source_accepts_point_as_wkt_or_reordered_struct(spark, feed, point):
    result_df = read_source(
        spark, feed.withColumn("point", expr(point)), schemas.HOURLY
    )
    assert collect_rows(result_df) == collect_rows(feed)


def test_read_source_rejects_missing_columns(spark, feed):
    with pytest.raises(MissingColumnsError, match="issued_at, point"):
        read_source(spark, feed.drop("point", "issued_at"), schemas.HOURLY)


def test_cast_overflow_raises_with_ansi_mode_disabled(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    df = non_ansi_session.range(1000, 1001).toDF("wind_direction_midday")
    with pytest.raises(PySparkException, match="wind_direction_midday does not fit"):
        schemas.conform_to_schema(df, schemas.FACT).collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")
