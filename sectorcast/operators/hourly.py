"""Deduplicate hourly forecasts to the latest issue without sorting the feed.

The hourly feed is by far the largest input. ``get_max_per_key`` would sort it twice and shuffle one
row per hour. Instead, the issue time and temperature are packed into an order-preserving bigint, so
a hash aggregation can keep the maximum for each of a day's 24 hours and shuffle a whole sector-day
as one row. The output is grouped by day, which also makes daily means cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, desc, posexplode

from sectorcast import schemas
from sectorcast.operators.latest import (
    SECTOR_TIME_KEYS,
    get_max_per_key,
    drop_null_keys,
)

HOURLY_VERSION_COLS = ["issued_at", "screen_temperature"]
HOURLY_FORECAST_COLS = [*SECTOR_TIME_KEYS, *HOURLY_VERSION_COLS]

# The low bits of a packed version hold the temperature in hundredths plus a bias, or 0 for null.
_TEMPERATURE_BITS = 21
_TEMPERATURE_BIAS = 1_000_000
# The remaining bits hold the issue time in microseconds within a 51-day period. The index of that
# period is stored in a separate ``era`` column.
_ISSUE_BITS = 63 - _TEMPERATURE_BITS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_MICROSECONDS_PER_HOUR = 3_600_000_000


def latest_hourly(hourly: DataFrame) -> DataFrame:
    """Return the latest forecast per sector and valid time, breaking ties by highest temperature.

    Nulls rank lowest. A null sector or valid time is grouped like any other key value.
    """
    if hourly.schema["screen_temperature"].dataType != schemas.MEASURE:
        return get_max_per_key(hourly, SECTOR_TIME_KEYS, HOURLY_VERSION_COLS)

    hour_aggs = ", ".join(
        f"max(version) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    later_eras_window = (
        Window.partitionBy("pc_sect", "day_start")
        .orderBy(desc("era"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_versions = (
        _pack_hourly(hourly)
        .groupBy("pc_sect", "day_start", "era")
        .agg(
            F.expr(f"array({hour_aggs}) AS versions"),
            F.expr("bit_or(1 << hour) AS hours"),
        )
        .withColumn("reissued", bit_or("hours").over(later_eras_window))
        .select("*", posexplode("versions").alias("hour", "version"))
        .filter(
            "version IS NOT NULL AND (reissued IS NULL OR getbit(reissued, hour) = 0)"
        )
    )
    return _unpack_hourly(latest_versions)


def get_latest_hourly(hourly: DataFrame) -> DataFrame:
    """Return the latest hourly forecast for each non-null sector and valid time."""
    return latest_hourly(drop_null_keys(hourly, SECTOR_TIME_KEYS))


def _pack_hourly(hourly: DataFrame) -> DataFrame:
    """Encode valid time as ``day_start`` and ``hour``, and the rest as ``era`` and ``version``.

    If a valid time is not on the hour, its ``day_start`` is offset from midnight by the remainder.
    """
    hour_us = _MICROSECONDS_PER_HOUR
    return hourly.selectExpr(
        "pc_sect",
        f"(validity_date_and_time - {_EPOCH}) DIV {_MICROSECOND} AS valid",
        f"(issued_at - {_EPOCH}) DIV {_MICROSECOND} AS issued",
        f"coalesce(bigint(screen_temperature * 100) + {_TEMPERATURE_BIAS}, 0) AS temperature",
    ).selectExpr(
        "pc_sect",
        f"int(coalesce(pmod(valid, {24 * hour_us}) DIV {hour_us}, 0)) AS hour",
        f"valid - hour * {hour_us} AS day_start",
        f"issued >> {_ISSUE_BITS} AS era",
        f"(coalesce({_low_bits_sql('issued', _ISSUE_BITS)}, 0) << {_TEMPERATURE_BITS}) + temperature"
        " AS version",
    )


def _unpack_hourly(packed: DataFrame) -> DataFrame:
    valid_us = f"day_start + hour * {_MICROSECONDS_PER_HOUR}"
    issued_us = f"(era << {_ISSUE_BITS}) + (version >> {_TEMPERATURE_BITS})"
    hundredths = f"nullif({_low_bits_sql('version', _TEMPERATURE_BITS)}, 0) - {_TEMPERATURE_BIAS}"
    return packed.selectExpr(
        "pc_sect",
        f"{_EPOCH} + {_MICROSECOND} * ({valid_us}) AS validity_date_and_time",
        f"{_EPOCH} + {_MICROSECOND} * ({issued_us}) AS issued_at",
        f"CAST(({hundredths}) * 0.01 AS DECIMAL(6, 2)) AS screen_temperature",
    )


def _low_bits_sql(expr: str, num_bits: int) -> str:
    return f"({expr} & {(1 << num_bits) - 1})"
