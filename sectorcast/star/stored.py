"""Run reports on a stored star schema and reconcile it against the source feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import NumericType

from sectorcast.operators.stacking import union_all
from sectorcast.sources.scratch import materialize
from sectorcast.sources.tables import read_daily, read_hourly
from sectorcast.sources.warehouse import Warehouse
from sectorcast.star import audit
from sectorcast.star.fact import VIEW_COLUMNS, forecast_view, build_live_forecast_view
from sectorcast.star.refresh import Star, read_or_load_star
from sectorcast.star.reports import REPORTS

STAR_QUERIES = {
    **REPORTS,
    "load_summary": audit.load_summary,
    "delta_listing": audit.delta_listing,
    "global_avg": audit.mean_heating_gap,
}

_FACT_KEY = ["postcode", "date"]


def answer(star: Star, report: str, **thresholds) -> DataFrame:
    """Run the named report or audit query using only the stored tables."""
    if report not in STAR_QUERIES:
        raise ValueError(
            f"there is no report {report!r}; choose from {', '.join(STAR_QUERIES)}"
        )
    return STAR_QUERIES[report](forecast_view(star), **thresholds)


def compute_control_totals(
    star: Star, thresholds: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Compute control totals for each report's numeric columns. ``thresholds`` is keyed by report."""
    thresholds, forecasts = thresholds or {}, forecast_view(star)
    if unknown_reports := set(thresholds) - set(STAR_QUERIES):
        raise ValueError(
            f"there is no report {unknown_reports.pop()!r}; choose from {', '.join(STAR_QUERIES)}"
        )

    def compute_report_totals(report: str) -> DataFrame:
        report_df = STAR_QUERIES[report](forecasts, **thresholds.get(report, {}))
        measures = [
            f.name for f in report_df.schema if isinstance(f.dataType, NumericType)
        ]
        stack_args = ", ".join(
            f"'{m}', count(*), count({m}), double(sum({m}))" for m in measures
        )
        stack_expr = f"stack({len(measures)}, {stack_args}) AS (measure, row_count, value_count, total)"
        return report_df.selectExpr(stack_expr).select(lit(report).alias("report"), "*")

    return union_all(map(compute_report_totals, STAR_QUERIES))


def reconcile_star(star: Star, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the sectors and dates whose stored facts differ from those derived from the feeds.

    Rows are compared as multisets over the forecast view columns, using null-safe equality.
    ``changed_columns`` lists the columns whose sets of values differ.
    """
    flagged_views = [
        (forecast_view(star), 1),
        (build_live_forecast_view(daily, hourly), 0),
    ]
    combined_df = union_all(
        df.selectExpr("*", f"{flag} AS stored", f"{1 - flag} AS expected")
        for df, flag in flagged_views
    )
    count_aggs = F.sum("stored").alias("stored"), F.sum("expected").alias("expected")
    counts_df = materialize(combined_df.groupBy(VIEW_COLUMNS).agg(*count_aggs))
    # Wrap the join key in a struct so that rows with a null date still match.
    counts_df = counts_df.withColumn("key", struct(*_FACT_KEY))
    diff_df = counts_df.groupBy("key").agg(
        *count_aggs, expr("any(stored != expected) AS differs")
    )
    diff_df = diff_df.filter("differs").selectExpr(
        "key",
        "CASE 0 WHEN stored THEN 'missing' WHEN expected THEN 'unexpected' ELSE 'different' END"
        " AS finding",
        "stored AS stored_rows",
        "expected AS expected_rows",
    )
    changed_cols_df = _find_changed_columns(
        counts_df.join(diff_df.filter("finding = 'different'"), "key", "semi")
    )
    return diff_df.join(changed_cols_df, "key", "left").selectExpr(
        "key.*",
        *diff_df.columns[1:],
        "if(finding = 'different', coalesce(changed, ''), NULL) AS changed_columns",
    )


def _find_changed_columns(counts_df: DataFrame) -> DataFrame:
    value_cols = [name for name in VIEW_COLUMNS if name not in _FACT_KEY]
    stack_args = ", ".join(
        f"{position}, '{c}', string({c})" for position, c in enumerate(value_cols)
    )
    stack_expr = f"stack({len(value_cols)}, {stack_args}) AS (place, name, value)"
    return (
        counts_df.selectExpr("key", "stored", "expected", stack_expr)
        .groupBy("key", "place", "name", "value")
        .agg(expr("max(stored) = 0 OR max(expected) = 0 AS one_sided"))
        .filter("one_sided")
        .groupBy("key")
        .agg(
            expr(
                "array_join(sort_array(collect_set((place, name))).name, ',') AS changed"
            )
        )
    )


def run_stored_star_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    report: str | None = None,
    thresholds: Mapping[str, Mapping] | None = None,
    first_load_before: str = "2024-03-15",
) -> DataFrame:
    """Return control totals for all reports on the stored star schema, or the named report's rows.

    If ``target`` has no star schema, one is loaded from deliveries before ``first_load_before``.
    """
    star = read_or_load_star(Warehouse(spark, target), data_dir, first_load_before)
    if report is None:
        return compute_control_totals(star, thresholds)
    return answer(star, report, **(thresholds or {}).get(report, {}))


def run_load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load_before: str = "2024-03-25",
) -> DataFrame:
    """Report each sector and date whose stored facts are missing, unexpected or mismatched.

    If ``target`` has no star schema, one is loaded from deliveries before ``first_load_before``.
    """
    star = read_or_load_star(Warehouse(spark, target), data_dir, first_load_before)
    return reconcile_star(
        star, read_daily(spark, data_dir), read_hourly(spark, data_dir)
    )
