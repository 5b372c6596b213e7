"""Data quality checks for daily rows that the star schema load would drop or misclassify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, count, count_if, expr

from sectorcast import schemas
from sectorcast.functions.clock import to_calendar_date
from sectorcast.functions.wind import STANDARD_SCALE
from sectorcast.operators.stacking import TIMES_OF_DAY
from sectorcast.sources.tables import DAILY_FEED, Source, read_source, table_path
from sectorcast.sources.warehouse import Warehouse

ACCEPTED_TABLE = "daily_accepted"
QUARANTINE_TABLE = "daily_quarantine"


def _any_time_of_day_sql(measure: str, condition_template: str) -> str:
    return " OR ".join(
        condition_template.format(x=f"{measure}_approx_local_{time}")
        for time in TIMES_OF_DAY
    )


# Maps each rule name to its SQL failure condition. A condition that evaluates to null passes.
VALIDATION_RULES = {
    "missing_key": "pc_sect IS NULL OR validity_date IS NULL OR issued_at IS NULL",
    "missing_point": "point.lon IS NULL OR point.lat IS NULL",
    "long_postcode": "length(pc_sect) > 20",
    "long_description": (
        "length(significant_weather_type_day) > 50 OR length(significant_weather_type_night) > 50"
    ),
    "bad_direction": _any_time_of_day_sql(
        "wind_direction", "{x} IS NULL OR {x} NOT BETWEEN 0 AND 360"
    ),
    "bad_speed": _any_time_of_day_sql(
        "wind_speed",
        "{x} IS NULL OR {x} < 0"
        f" OR ({{x}} > {STANDARD_SCALE.moderate_to} AND {{x}} < {STANDARD_SCALE.strong_from})",
    ),
    "bad_visibility": _any_time_of_day_sql(
        "visibility", "{x} NOT BETWEEN 0 AND 999999"
    ),
    "min_above_max": "min_temperature_night > max_temperature_day",
}


def with_failed_rules(daily: DataFrame) -> DataFrame:
    """Add ``failed_rules``, an array of the names of the rules that each row fails."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return daily.withColumn("failed_rules", expr(f"array_compact(array({rule_exprs}))"))


def validate_daily(warehouse: Warehouse, source: Source) -> DataFrame:
    """Write valid rows, quarantine invalid ones, and count failures per delivery date and rule.

    Raises ``MissingColumnsError`` if the source lacks a staging column or ``delivered_at``.
    """
    daily = read_source(
        warehouse.spark, source, schemas.with_delivered_at(schemas.DAILY)
    )
    is_invalid = expr(f"({' OR '.join(VALIDATION_RULES.values())}) IS TRUE")
    with warehouse.release() as release:
        written_tables = release.replace_all(
            {
                ACCEPTED_TABLE: daily.filter(~is_invalid),
                QUARANTINE_TABLE: with_failed_rules(daily.filter(is_invalid)),
            }
        )
    return (
        written_tables[QUARANTINE_TABLE]
        .unionByName(written_tables[ACCEPTED_TABLE], allowMissingColumns=True)
        .groupBy(to_calendar_date("delivered_at").alias("delivery_date"))
        .agg(
            count("*").alias("rows_checked"),
            *[
                count_if(array_contains("failed_rules", rule)).alias(rule)
                for rule in VALIDATION_RULES
            ],
        )
        .unpivot(
            ["delivery_date", "rows_checked"],
            list(VALIDATION_RULES),
            "rule",
            "rows_failed",
        )
        .select("delivery_date", "rule", "rows_checked", "rows_failed")
    )


def run_validate_daily_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the daily feed into valid and quarantined rows, and report failure counts per day."""
    return validate_daily(Warehouse(spark, target), table_path(data_dir, DAILY_FEED))
