"""Parse daily forecasts from the raw lines of a CSV export.

Spark's CSV reader is too permissive for a load that must quarantine malformed lines: it rounds
extra decimals, reads ``9,99`` as 999, accepts unterminated quotes and drops some control
characters. Each line is therefore validated against per-field regexes before it is split and cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructField

from sectorcast import schemas
from sectorcast.functions.geo import parse_point

HEADER_PREFIX = "PC_SECT,"

# Regex patterns for the data types in the daily schema.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COORDINATE_PATTERN = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PATTERNS_BY_TYPE = {
    schemas.DATE: _DATE_PATTERN,
    schemas.TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    schemas.INT: r"-?[0-9]+",
    schemas.MEASURE: r"-?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})",
    schemas.POINT: rf"POINT\({_COORDINATE_PATTERN} {_COORDINATE_PATTERN}\)",
}
_QUOTED_GEOJSON_PATTERN = rf'"\{{""type"":""Point"",""coordinates"":\[{_COORDINATE_PATTERN},{_COORDINATE_PATTERN}\]\}}"'
# Only a leading quote makes a field quoted. Possessive, so that long malformed lines fail fast.
_TEXT_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_NEXT_FIELD_PATTERN = rf"\G({_TEXT_FIELD_PATTERN}),"


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Drop header lines, then add the parsed daily columns and an ``is_sound`` validity flag.

    A line is valid if it has exactly the daily schema's fields and each is empty or valid for its
    type. The parsed values of invalid lines are undefined.
    """
    line = col("raw_line")
    columns = schemas.DAILY.names
    is_well_formed = line.rlike(
        rf"\A{','.join(map(_build_field_pattern, schemas.DAILY))}\z"
    )
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    fields = transform(raw_fields, _unquote)
    records_df = lines_df.filter(
        line.isNull() | ~line.startswith(HEADER_PREFIX)
    ).withColumn("fields", when(is_well_formed, fields))
    typed_cols = [
        _cast_field(get("fields", i), field) for i, field in enumerate(schemas.DAILY)
    ]
    # A well-formed value can still fail to cast, e.g. an out-of-range number or an invalid date.
    cast_checks = [
        f"({name} IS NOT NULL OR get(fields, {i}) IS NULL)"
        for i, name in enumerate(columns)
    ]
    return (
        records_df.select("*", *typed_cols)
        .withColumn(
            "is_sound", expr(" AND ".join(["fields IS NOT NULL", *cast_checks]))
        )
        .drop("fields")
    )


def _build_field_pattern(field: StructField) -> str:
    if field.dataType == schemas.TEXT:
        return _TEXT_FIELD_PATTERN
    pattern = _PATTERNS_BY_TYPE[field.dataType]
    alternatives = [pattern, f'"{pattern}"', '""']
    if field.dataType == schemas.POINT:
        alternatives.append(_QUOTED_GEOJSON_PATTERN)
    return f"(?:{'|'.join(alternatives)})?+"


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == schemas.TEXT:
        value = raw_value
    elif field.dataType == schemas.POINT:
        value = parse_point(raw_value)
    else:
        value = raw_value.try_cast(field.dataType)
    return value.alias(field.name)
