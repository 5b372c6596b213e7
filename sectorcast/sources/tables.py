"""Batch and streaming readers for the input tables.

A data directory stores each table as ``NAME.parquet``, either a single file or a directory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import NumericType, StructField, StructType

from sectorcast import schemas
from sectorcast.functions.geo import parse_point
from sectorcast.sources.files import HadoopPath

# A DataFrame, the path of a Parquet table or the name of a catalog table.
Source = DataFrame | str

DAILY_FEED = "forecast_daily"
HOURLY_FEED = "forecast_hourly"
THREE_HOURLY_FEED = "forecast_three_hourly"

INPUT_SCHEMAS = {
    DAILY_FEED: schemas.DAILY,
    HOURLY_FEED: schemas.HOURLY,
    THREE_HOURLY_FEED: schemas.THREE_HOURLY,
    "daily_export": schemas.EXPORT_LINES,
    "company_sites": schemas.COMPANY_SITES,
    "road_links": schemas.ROAD_LINKS,
    "road_drive_times": schemas.ROAD_DRIVE_TIMES,
    "truck_legs": schemas.TRUCK_LEGS,
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its schema."""


def read_source(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a source, matching column names case-insensitively.

    ``delivered_at`` is included if present. Numeric columns keep the source's precision, so that
    wind is classified before any rounding. Points supplied as strings are parsed.
    """
    df = _open(spark, source)
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_cols = [name for name in schema.names if name not in source_fields]
    if missing_cols:
        raise MissingColumnsError(
            f"the source lacks the columns {', '.join(missing_cols)}"
        )
    declared_schema = (
        schemas.with_delivered_at(schema)
        if schemas.DELIVERED_AT.name in source_fields
        else schema
    )
    columns = [
        _cast_to_declared_type(source_fields[field.name], field)
        for field in declared_schema
    ]
    all_plain_names = all(isinstance(column, str) for column in columns)
    return df.selectExpr(columns) if all_plain_names else df.select(columns)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_source(spark, table_path(data_dir, table), INPUT_SCHEMAS[table])


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily feed from ``data_dir``."""
    return read_table(spark, data_dir, DAILY_FEED)


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly feed from ``data_dir``."""
    return read_table(spark, data_dir, HOURLY_FEED)


def read_three_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three-hourly feed from ``data_dir``."""
    return read_table(spark, data_dir, THREE_HOURLY_FEED)


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's files, oldest first. By default all pending files form one micro-batch.

    Files are processed regardless of age, since a copy may preserve old modification times.
    """
    path = table_path(data_dir, feed)
    schema = schemas.with_delivered_at(INPUT_SCHEMAS[feed])
    try:
        # Validate with a batch read, because a stream would read a missing column as nulls.
        read_source(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so match the single file with a glob.
        path = table_path(data_dir, "{" + feed + "}")
    return reader.parquet(path)


def _open(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source.replace('"', "`"))


def _cast_to_declared_type(actual: StructField, declared: StructField) -> Column | str:
    dtypes = (actual.dataType, declared.dataType)
    if dtypes[0] == dtypes[1] or all(
        isinstance(dtype, NumericType) for dtype in dtypes
    ):
        return (
            actual.name
            if actual.name == declared.name
            else col(actual.name).alias(declared.name)
        )
    if dtypes == (schemas.TEXT, schemas.POINT):
        return parse_point(col(actual.name)).alias(declared.name)
    value = col(actual.name)
    if declared.dataType == schemas.POINT:
        # A cast matches struct fields by position, which would swap a (lat, lon) point.
        value = when(value.isNotNull(), struct(value["lon"], value["lat"]))
    return value.cast(declared.dataType).alias(declared.name)
