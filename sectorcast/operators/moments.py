"""Exact means and covariances of integer columns, computed in a single aggregation.

Floating-point arithmetic cannot reliably detect a singular covariance matrix. Instead, Spark
computes exact sums of products, and the small resulting matrix is reduced using exact fractions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, Row
from pyspark.sql.functions import expr


def moment_sums(columns: Sequence[str]) -> Column:
    """Build the aggregate consumed by ``Moments.of``. Columns must hold non-null integers."""

    def sums_sql(terms: Sequence[str]) -> str:
        return f"array({', '.join(f'sum(CAST({term} AS DECIMAL(28, 0)))' for term in terms)})"

    products = [f"{a} * {b}" for a, b in combinations_with_replacement(columns, 2)]
    fields = f"count(*) AS rows, {sums_sql(columns)} AS sums, {sums_sql(products)} AS products"
    return expr(f"struct({fields})")


@dataclass(frozen=True)
class Residual:
    """The residual of a column's least-squares regression on the preceding columns.

    It equals ``constant`` plus the dot product of ``weights`` with the columns up to and including
    this one. The last weight is always 1.
    """

    constant: Fraction
    weights: list[Fraction]
    sum_of_squares: Fraction


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the mean)."""

    rows: int
    means: list[Fraction]
    scatter: list[list[Fraction]]

    @classmethod
    def of(cls, stats: Row) -> Moments:
        if not stats.rows:
            return cls(0, [], [])
        means = [Fraction(total) / stats.rows for total in stats.sums]
        scatter = [[Fraction()] * len(means) for _ in means]
        index_pairs = combinations_with_replacement(range(len(means)), 2)
        for (i, j), total in zip(index_pairs, stats.products):
            scatter[i][j] = scatter[j][i] = (
                Fraction(total) - stats.rows * means[i] * means[j]
            )
        return cls(stats.rows, means, scatter)

    def residuals(self) -> list[Residual]:
        """Return each column's residual, stopping after the first linearly dependent column."""
        result: list[Residual] = []
        for col_index, scatter_row in enumerate(self.scatter):
            weights = [Fraction()] * col_index + [Fraction(1)]
            for previous in result:
                coefficient = (
                    _dot(previous.weights, scatter_row) / previous.sum_of_squares
                )
                for i, weight in enumerate(previous.weights):
                    weights[i] -= coefficient * weight
            result.append(
                Residual(
                    -_dot(weights, self.means), weights, _dot(weights, scatter_row)
                )
            )
            if not result[-1].sum_of_squares:
                break
        return result


def _dot(a: Sequence[Fraction], b: Sequence[Fraction]) -> Fraction:
    return sum((x * y for x, y in zip(a, b)), Fraction())
