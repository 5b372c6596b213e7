"""Aggregate functions that avoid the precision loss and edge-case failures of the built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, sqrt, try_divide, var_pop, when
from pyspark.sql.types import DecimalType


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Return the mean of a decimal column, rounded once, half away from zero.

    ``round(avg(x))`` rounds twice, because ``avg`` keeps only four extra digits. This can change
    the result for groups of more than 10,000 rows.
    """
    mean = try_divide(F.sum(value), count(value))
    return F.round(mean, places).cast(DecimalType(6, places))


def precise_mean(value: Column | str) -> Column:
    """Return the mean of a decimal column as a double, computed from its exact sum."""
    return try_divide(F.sum(value).cast("double"), count(value))


def to_hundredths(measure_col: str) -> Column:
    """Scale a measure with two decimal places to a long, for exact integer arithmetic."""
    return F.round(col(measure_col) * 100).cast("long")


def correlation(x: Column, y: Column, min_pairs: int = 2) -> Column:
    """Return the Pearson correlation over the rows where both values are non-null.

    Returns null if there are fewer than ``min_pairs`` such rows or if either column is constant.
    For constant input, the built-in ``corr`` divides by zero or returns floating-point noise.
    """
    both_not_null = x.isNotNull() & y.isNotNull()
    x = when(both_not_null, x.cast("double"))
    y = when(both_not_null, y.cast("double"))
    is_defined = (count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))
