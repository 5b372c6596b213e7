"""Schemas for all input, staging and star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
KEY = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MEASURE = DecimalType(6, 2)
MEASURE_DIFFERENCE = DecimalType(7, 2)
METRES = DecimalType(6, 0)
DEGREES = DecimalType(3, 0)
POINT = _schema(lon=DOUBLE, lat=DOUBLE)

# Column order matters in the three feed schemas: it breaks ties between rows of the same issue.
HOURLY = _schema(
    pc_sect=TEXT,
    validity_date_and_time=TIME,
    issued_at=TIME,
    screen_temperature=MEASURE,
    point=POINT,
)

THREE_HOURLY = _schema(
    pc_sect=TEXT,
    validity_date_and_time=TIME,
    issued_at=TIME,
    screen_temperature=MEASURE,
    wind_speed=MEASURE,
    visibility=INT,
    point=POINT,
)

DAILY = _schema(
    pc_sect=TEXT,
    validity_date=DATE,
    issued_at=TIME,
    max_temperature_day=MEASURE,
    min_temperature_night=MEASURE,
    max_feels_like_temperature_day=MEASURE,
    min_feels_like_temperature_night=MEASURE,
    visibility_approx_local_midday=INT,
    visibility_approx_local_midnight=INT,
    significant_weather_day=INT,
    significant_weather_type_day=TEXT,
    significant_weather_night=INT,
    significant_weather_type_night=TEXT,
    wind_speed_approx_local_midday=MEASURE,
    wind_direction_approx_local_midday=INT,
    wind_speed_approx_local_midnight=MEASURE,
    wind_direction_approx_local_midnight=INT,
    point=POINT,
)

# Ingestion timestamp of a feed row. Only required by jobs that track deliveries.
DELIVERED_AT = StructField("delivered_at", TIME)

EXPORT_LINES = _schema(line_id=KEY, file_name=TEXT, raw_line=TEXT)

COMPANY_SITES = _schema(
    site_id=KEY, site_kind=TEXT, site_name=TEXT, pc_sect=TEXT, point=POINT
)

ROAD_LINKS = _schema(
    link_id=KEY, from_sect=TEXT, to_sect=TEXT, length_m=INT, is_lit=BOOLEAN
)

ROAD_DRIVE_TIMES = _schema(link_id=KEY, drive_seconds=INT)

TRUCK_LEGS = _schema(
    leg_id=KEY,
    trip_id=KEY,
    leg_no=INT,
    site_id=KEY,
    high_sided=BOOLEAN,
    pc_sect=TEXT,
    planned_at=TIME,
    enter_at=TIME,
    leave_at=TIME,
)

DIM_LOCATION = _schema(
    location_key=KEY, postcode=TEXT, latitude=DOUBLE, longitude=DOUBLE
)

DIM_DATE = _schema(
    date_key=INT,
    date=DATE,
    day=INT,
    week_day=INT,
    month=INT,
    year=INT,
    quarter=INT,
    season=TEXT,
)

DIM_WEATHER_TYPE = _schema(
    weather_type_key=KEY, weather_type_code=INT, weather_description=TEXT
)

DIM_WIND_TYPE = _schema(
    wind_type_key=KEY, wind_direction=TEXT, wind_speed_category=TEXT
)

FACT = _schema(
    id=KEY,
    max_temperature_day=MEASURE,
    min_temperature_night=MEASURE,
    avg_temperature_day=MEASURE,
    past_day_temperature_delta=MEASURE,
    max_feels_like_temperature_day=MEASURE,
    min_feels_like_temperature_night=MEASURE,
    visibility_midday=METRES,
    visibility_midnight=METRES,
    wind_direction_midday=DEGREES,
    wind_direction_midnight=DEGREES,
    wind_speed_midday=MEASURE,
    wind_speed_midnight=MEASURE,
    dim_date_key=INT,
    dim_location_key=KEY,
    dim_weather_type_key_midday=KEY,
    dim_weather_type_key_midnight=KEY,
    dim_wind_type_key_midday=KEY,
    dim_wind_type_key_midnight=KEY,
    forecast_issued_at=TIME,
)

SECTOR_DAY_FACT = _schema(
    pc_sect=TEXT,
    validity_date=DATE,
    issued_at=TIME,
    max_temperature_day=MEASURE,
    min_temperature_night=MEASURE,
    avg_temperature_day=MEASURE,
    prev_avg=MEASURE,
    past_day_temperature_delta=MEASURE,
    last_changed_batch=INT,
)


def with_delivered_at(schema: StructType) -> StructType:
    """Return a feed schema with ``delivered_at`` appended if it is missing."""
    return (
        schema
        if DELIVERED_AT.name in schema.names
        else StructType([*schema, DELIVERED_AT])
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, resolving columns by name.

    Missing columns are filled with nulls. A value that overflows its type fails the job, even in
    a non-ANSI session where the cast would silently return null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def build_column_sql(field: StructField) -> str:
        name = f"`{field.name}`"
        sql_type = field.dataType.simpleString()
        if field.name not in source_types:
            return f"CAST(NULL AS {sql_type}) AS {name}"
        if source_types[field.name] == field.dataType:
            return name
        error_message = (
            f"concat('{field.name} does not fit {sql_type}: ', string({name}))"
        )
        checked_cast = (
            f"coalesce(try_cast({name} AS {sql_type}), raise_error({error_message}))"
        )
        return f"CASE WHEN {name} IS NOT NULL THEN {checked_cast} END AS {name}"

    return df.selectExpr(*map(build_column_sql, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which Catalyst prunes from any plan."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)
