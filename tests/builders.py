"""Helpers for building small input tables. All values in these test tables are synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorcast import schemas
from sectorcast.sources.tables import INPUT_SCHEMAS

_PARSERS_BY_TYPE = {
    schemas.DATE: date.fromisoformat,
    schemas.TIME: datetime.fromisoformat,
    schemas.MEASURE: Decimal,
}

_mtime_counter = count(1_700_000_000)


def get_input_schema(table):
    """Return an input table's schema, including the delivery timestamp for forecast feeds."""
    delivery_fields = [schemas.DELIVERED_AT] if table.startswith("forecast") else []
    return StructType([*INPUT_SCHEMAS[table], *delivery_fields])


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts or tuples of the leading columns.

    Dates, timestamps and measures may be given as strings.
    """
    schema = get_input_schema(table)

    def parse_row(row):
        record = row if isinstance(row, dict) else dict(zip(schema.names, row))
        parsers = {name: _PARSERS_BY_TYPE.get(schema[name].dataType) for name in record}
        return {
            name: (
                parsers[name](str(value))
                if parsers[name] and value is not None
                else value
            )
            for name, value in record.items()
        }

    return pa.Table.from_pylist(list(map(parse_row, rows)), to_arrow_schema(schema))


def make_df(spark, table, rows=()):
    """Build a DataFrame with an input table's schema; columns omitted from a row are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), get_input_schema(table))


def make_daily_df(spark, *rows):
    return make_df(spark, "forecast_daily", rows)


def make_hourly_df(spark, *rows):
    return make_df(spark, "forecast_hourly", rows)


def forecast(sector, day, issued_at="2024-01-01", **values):
    """Build a row for the daily forecast feed."""
    return {"pc_sect": sector, "validity_date": day, "issued_at": issued_at, **values}


def write_data_folder(folder, tables):
    """Write every input table to ``folder`` as Parquet; those not in ``tables`` are empty."""
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def add_feed_file(data_dir, feed, rows, days_old=0):
    """Add a file to a feed. It has the latest modification time unless backdated by ``days_old``."""
    folder = data_dir / f"{feed}.parquet"
    timestamp = next(_mtime_counter)
    folder.mkdir(exist_ok=True)
    file_path = folder / f"{timestamp}.parquet"
    mtime = timestamp - days_old * 86_400
    pq.write_table(make_arrow_table(feed, rows), file_path)
    os.utime(file_path, (mtime, mtime))
    return file_path
