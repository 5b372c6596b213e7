"""Minimum-covariance-determinant estimates for many groups at once, in SQL expressions alone.

A concentration step keeps the share of a group that lies nearest to its current estimate and takes
that share's mean and covariance, which never raises the determinant. Here a step is one
aggregation: moments are summed per narrow ring of distance, and the innermost rings are added up. A
hot group is thus reduced within each task and never sorted. See Rousseeuw and Van Driessen, "A Fast
Algorithm for the Minimum Covariance Determinant Estimator" (1999), and for the ridge that keeps a
constant statistic from making the covariance singular, Boudt et al., "The Minimum Regularized
Covariance Determinant Estimator" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
)

from sectorcast.llm.corpus import skew_safe_left_join
from sectorcast.sources.scratch import ScratchScope, materialize

_RINGS_PER_DOUBLING = 8
_LOG_DET_TOLERANCE = 0.01
# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, degrees: int) -> float:
    """A quantile of the chi-square distribution, by the Wilson-Hilferty approximation."""
    return degrees * _wilson_hilferty_normal(degrees).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of ``x`` from ``centre``, under a flat ``precision``."""
    terms = [
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return expr(" + ".join(terms))


def fit_robust_covariance(
    points: DataFrame, ridge: Sequence[float], support: float = 0.6, max_steps: int = 12
) -> DataFrame:
    """Estimate ``centre``, ``precision`` and ``log_det`` of the vectors ``x`` of each ``group``.

    The estimate rests on the nearest ``support`` of a group's points, so the rest may be anything.
    ``ridge`` is a standard deviation that is added in each dimension. Steps start from the medians
    and quartiles, and end when no group's determinant changes. ``points`` is read at every step.
    """
    with ScratchScope() as steps:
        estimates = steps.materialize(_initialize_from_quartiles(points, ridge))
        for _ in range(max_steps):
            measured = skew_safe_left_join(points, estimates, ["group"], "x")
            estimates = steps.advance(
                estimates, _run_concentration_step(measured, ridge, support)
            )
            if estimates.filter("NOT converged").isEmpty():
                break
        return materialize(estimates.drop("converged"))


def _wilson_hilferty_normal(degrees: int) -> NormalDist:
    variance = 2 / (9 * degrees)
    return NormalDist(1 - variance, variance**0.5)


def _initialize_from_quartiles(points: DataFrame, ridge: Sequence[float]) -> DataFrame:
    axes = range(len(ridge))
    quartiles = points.groupBy("group").agg(
        *[
            percentile_approx(col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in axes
        ]
    )
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2) + {ridge[i] ** 2}D" for i in axes
    ]
    return quartiles.selectExpr(
        "group",
        _array_sql(f"q{i}[1]" for i in axes) + " AS centre",
        _array_sql(
            f"1 / ({variances[i]})" if i == j else "0D" for i in axes for j in axes
        )
        + " AS precision",
        "double('inf') AS log_det",
    )


def _run_concentration_step(
    measured: DataFrame, ridge: Sequence[float], support: float
) -> DataFrame:
    size = len(ridge)
    axes = range(size)
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    ring = floor(
        _RINGS_PER_DOUBLING
        * log2(greatest(squared_mahalanobis_distance(size), lit(1e-4)))
    )
    rings = measured.groupBy("group", "log_det", ring.alias("ring")).agg(
        count("*").alias("n"),
        *[expr(f"avg({term}) AS {name}") for name, term in moments.items()],
    )
    # The ring at the edge of the support counts in part.
    group = Window.partitionBy("group")
    room = (
        support * F.sum("n").over(group)
        - F.sum("n").over(group.orderBy("ring"))
        + col("n")
    )
    inner = rings.withColumn("weight", greatest(lit(0), least(room, "n")))
    means = inner.groupBy("group", col("log_det").alias("previous")).agg(
        *[expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in moments]
    )

    # The inner part of a normal cloud is narrower than the whole by a known factor.
    edge = (chi_square_quantile(support, size) / (size + 2)) ** (1 / 3)
    widening = support / _wilson_hilferty_normal(size + 2).cdf(edge)
    covariance = _array_sql(
        f"{widening}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * ridge[i] ** 2}D"
        for i in axes
        for j in axes
    )
    swept = means.selectExpr(
        "group",
        "previous",
        _array_sql(f"m{i}" for i in axes) + " AS centre",
        _sweep_operator_sql(covariance, size) + " AS swept",
    )
    return swept.selectExpr(
        "group",
        "centre",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det",
        f"abs(previous - swept.log_det) < {_LOG_DET_TOLERANCE} AS converged",
    )


def _sweep_operator_sql(matrix: str, size: int) -> str:
    """Sweeping every pivot turns a matrix into minus its inverse; the pivots give ``log_det``."""
    pivot = f"m.cells[k * {size} + k]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct(
          'cells', transform(m.cells, (cell, n) -> CASE
            WHEN n = k * {size} + k THEN -1 / cell
            WHEN n div {size} = k OR n % {size} = k THEN cell / {pivot}
            ELSE cell - m.cells[n - n % {size} + k] * m.cells[k * {size} + n % {size}] / {pivot}
            END),
          'log_det', m.log_det + ln({pivot})))"""


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
