"""Distance joins between points, implemented as equi-joins on grid cells.

The grid consists of cubes in Earth-centred 3D coordinates, so the poles and the antimeridian need
no special handling. All points must be valid. Joins with a side that was exploded over cells use a
sort-merge hint, because Spark would underestimate that side's size and broadcast it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from sectorcast.functions.geo import EARTH_RADIUS_KM, distance_km, position_km
from sectorcast.operators.skew import salted_join
from sectorcast.parallel import spread
from sectorcast.sources.scratch import materialize

MAX_CELL_ROWS = 500

_AXES = "xyz"
# A cell's three indices are packed into one bigint, which supports cell sizes down to 10 metres.
_STRIDES = (1 << 42, 1 << 21, 1)
_MIN_RADIUS_KM = 0.02
# Nearest-neighbour search subdivides cells until they reach this point count or this size.
_LEAF_POINTS = 32
_MIN_CELL_KM = 0.0002
# Prevents the Euclidean distance prefilters from dropping a pair due to rounding error.
_TOLERANCE_KM = 1e-6


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    radius_km: float | str,
    on: Sequence[str] = (),
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Join each left ``point`` to every right ``other_point`` within ``radius_km``.

    Rows must also match on the join keys in ``on``, which may include a radius column. Adds a
    ``distance_km`` column. Callers should first aggregate rows that share a point, and pass a
    ``right`` that is cheap to read twice. Skewed cells are salted to distribute their comparisons
    across tasks.
    """
    search_radius = f"(double({radius_km}) + {_TOLERANCE_KM})"
    cell_size = f"(2 * greatest({search_radius}, {_MIN_RADIUS_KM}))"
    # Cells are at least as wide as the search sphere, so it overlaps at most two along each axis.
    corner_cell = _cell(
        f"(_here.{axis} - {search_radius}) / {cell_size}" for axis in _AXES
    )
    offsets = [_pack_offset(offset) for offset in product((0, 1), repeat=3)]
    probes = (
        left.withColumn("_here", position_km("point"))
        .select(
            "*",
            corner_cell.alias("_cell"),
            explode(_long_array(offsets)).alias("_step"),
        )
        .withColumn("_cell", col("_cell") + col("_step"))
    )
    targets = right.withColumn("_there", position_km("other_point")).withColumn(
        "_cell", _cell(f"_there.{axis} / {cell_size}" for axis in _AXES)
    )
    chord = _norm_sql(f"_here.{axis} - _there.{axis}" for axis in _AXES)
    distance = distance_km("point", "other_point")
    return (
        salted_join(probes, targets, [*on, "_cell"], max_cell_rows, may_broadcast=False)
        .filter(
            expr(f"{chord} <= {search_radius}")
            & (distance <= expr(f"double({radius_km})"))
        )
        .select(*left.columns, *right.drop(*on).columns, distance.alias("distance_km"))
    )


def find_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    label: str,
    max_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest candidate's ``label`` and distance for each distinct query ``point``.

    Rows must match on the join keys in ``on``. Ties are broken by the smallest label, and queries
    with no candidate within ``max_km`` are dropped.

    This is a branch-and-bound search over a hierarchical grid. At each level, one point per cell
    gives an upper bound on the distance, and cells whose bounding box lies beyond the best bound
    are pruned. A query is therefore compared only with the closest points of a dense cluster,
    whether it lies inside the cluster or far from it.
    """
    keys = [*on, "point"]
    search_radius = max_km + _TOLERANCE_KM
    max_cell_km = 2 * max(search_radius, _MIN_RADIUS_KM)
    max_level = max(math.ceil(math.log(max_cell_km / _MIN_CELL_KM, 4)), 1)

    def cell_sql(coord: str, level: int | str, offset: str = "0") -> str:
        """Build a cell index from the high bits of the finest-level index, so cells nest exactly."""
        index = f"shiftright(floor(({coord}) / {max_cell_km / 4**max_level}D), 2 * ({max_level} - ({level})))"
        return _xyz_struct_sql(f"{index} + {offset}")

    points = candidates.groupBy(keys).agg(F.min(label).alias(label))
    points = materialize(points.withColumn("_there", position_km("point")))
    cells = points.selectExpr(
        "*", f"explode(sequence(0, {max_level})) AS _level"
    ).groupBy(
        *on,
        "_level",
        expr(cell_sql("_there.{axis}", "_level - 1")).alias("_cell"),
        expr(cell_sql("_there.{axis}", "_level")).alias("_child"),
    )
    cells = materialize(
        cells.agg(*_bounding_box_aggs("_there"), F.min("_there").alias("_one"))
    )
    leaf_level = (
        cells.filter(col("size") > _LEAF_POINTS).select(F.max("_level") + 1).first()[0]
    )
    depth = min(leaf_level or 0, max_level)

    # Top-level cells are at least as wide as the search sphere, so it overlaps at most two along
    # each axis.
    corners = ", ".join(
        f"({x} AS x, {y} AS y, {z} AS z)" for x, y, z in product((0, 1), repeat=3)
    )
    root_cell = cell_sql(f"_at.{{axis}} - {search_radius}D", 0, offset="_corner.{axis}")
    probes = (
        spread(queries.select(keys).distinct(), *keys)
        .withColumns(
            {"_at": position_km("point"), "_corner": expr(f"explode(array({corners}))")}
        )
        .selectExpr(*keys, "_at", f"{root_cell} AS _cell")
    )
    upper_bound = expr(_norm_sql(f"_at.{axis} - _one.{axis}" for axis in _AXES))
    for level in range(1, depth + 1):
        probes = (
            probes.join(cells.filter(col("_level") == level), [*on, "_cell"])
            .filter(f"{_distance_to_box_sql()} <= {search_radius}D")
            .withColumn("_enough", F.min(upper_bound).over(Window.partitionBy(*keys)))
            .filter(f"{_distance_to_box_sql()} <= _enough + {_TOLERANCE_KM}D")
            .selectExpr(*keys, "_at", "_child AS _cell")
        )
    leaves = points.withColumn("_cell", expr(cell_sql("_there.{axis}", depth)))
    return (
        probes.join(leaves.withColumnRenamed("point", "other_point"), [*on, "_cell"])
        .withColumn("distance_km", distance_km("point", "other_point"))
        .filter(col("distance_km") <= max_km)
        .groupBy(keys)
        .agg(F.min(struct("distance_km", label)).alias("best"))
        .select(*keys, f"best.{label}", "best.distance_km")
    )


def with_patch(df: DataFrame, radius_km: float, output_col: str) -> DataFrame:
    """Add the patch ID of each ``point`` as ``output_col``.

    A patch is a grid cell small enough that all its points are within ``radius_km`` of each other.
    """
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_KM} km")
    cell = _cell(f"_at.{axis} / {_patch_side_km(radius_km)}D" for axis in _AXES)
    return df.withColumn("_at", position_km("point")).select(
        *df.columns, cell.alias(output_col)
    )


def with_tile(
    df: DataFrame, side_km: float, max_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Add a ``tile`` column: a salted cell ID with at most about ``max_rows`` distinct points."""
    cell_size = f"{float(max(side_km, _MIN_RADIUS_KM))}D"
    indexed = df.withColumn("_at", position_km("point")).withColumn(
        "_cell", _cell(f"_at.{axis} / {cell_size}" for axis in _AXES)
    )
    salt_counts = indexed.groupBy("_cell").agg(
        ceil(count("*") / max_rows).alias("_slices")
    )
    tile = expr("xxhash64(_cell, pmod(xxhash64(point), _slices)) AS tile")
    return indexed.join(salt_counts, "_cell").select(*df.columns, tile)


def build_proximity_graph(
    df: DataFrame,
    radius_km: float,
    on: Sequence[str],
    max_cell_rows: int = MAX_CELL_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Build a graph whose connected components are single-linkage clusters at ``radius_km``.

    Returns the input with a ``node`` column, and the edges as ``src`` and ``dst``. Each node is a
    patch, whose points are all within the radius of each other. Two patches are linked as soon as
    one pair of their points is found within the radius. Patches with more than ``max_cell_rows``
    rows use a nearest-neighbour search instead. Nearby nodes get nearby IDs.
    """
    keys = [*on, "_patch"]
    indexed = materialize(with_patch(df, radius_km, "_patch"))
    indexed = indexed.withColumn("_at", position_km("point"))
    # Materialize the generated node IDs before use so that they stay stable.
    patches = materialize(
        indexed.groupBy(keys)
        .agg(*_bounding_box_aggs("_at"))
        .orderBy(keys)
        .withColumn("node", monotonically_increasing_id())
    )
    with_node_ids = indexed.join(patches.select(*keys, "node"), keys)
    points = with_node_ids.select(*keys, "node", "point", "_at").distinct()

    # A point probes another patch only if that patch's bounding box is within the radius.
    bounding_boxes = _replicate_to_neighbours(
        patches.withColumnRenamed("node", "dst"), radius_km
    )
    probes = points.join(bounding_boxes.hint("merge"), keys)
    probes = probes.filter(f"{_distance_to_box_sql()} <= {radius_km + _TOLERANCE_KM}D")
    targets = points.selectExpr("node AS other_node", "point AS other_point")
    join_cond = expr("dst = other_node") & (
        distance_km("point", "other_point") <= radius_km
    )
    is_dense = col("size") > max_cell_rows
    edges = (
        probes.filter(~is_dense).join(targets, join_cond, "semi").select("node", "dst")
    )
    if not patches.filter(is_dense).isEmpty():
        probes = materialize(probes.filter(is_dense).select("node", "dst", "point"))
        dense_points = points.join(patches.filter(is_dense), "node", "semi").selectExpr(
            "*", "node AS dst"
        )
        nearest = find_nearest(probes, dense_points, "node", radius_km, on=["dst"])
        edges = edges.union(
            probes.join(nearest, ["dst", "point"], "semi").select("node", "dst")
        )
    return with_node_ids.select(*df.columns, "node"), edges.toDF("src", "dst")


def _replicate_to_neighbours(patches: DataFrame, radius_km: float) -> DataFrame:
    """Replicate each patch row to the ``_patch`` keys of cells that could hold points in range.

    Those cells are at most two away along each axis. By symmetry, half of the offsets cover every
    pair of cells exactly once.
    """
    cell_size = f"{_patch_side_km(radius_km)}D"
    offsets = ", ".join(
        f"({x} AS dx, {y} AS dy, {z} AS dz, {_pack_offset((x, y, z))}L AS step)"
        for x, y, z in product(range(-2, 3), repeat=3)
        if (x, y, z) > (0, 0, 0)
    )
    radial_km = _norm_sql(
        f"(floor(min_{a} / {cell_size}) + d{a} + 0.5D) * {cell_size}" for a in _AXES
    )
    is_near_surface = f"abs({radial_km} - {EARTH_RADIUS_KM}D) <= {radius_km / 2}D"
    return (
        patches.selectExpr("*", f"inline(array({offsets}))")
        .filter(is_near_surface)
        .withColumn("_patch", col("_patch") + col("step"))
    )


def _patch_side_km(radius_km: float) -> float:
    """Return the largest cube side that keeps any two surface points in it within the radius."""
    chord = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    return (chord - _TOLERANCE_KM) / math.sqrt(3)


def _cell(coordinates: Iterable[str]) -> Column:
    """Return the packed cell ID for three SQL coordinates, given in units of the cell size."""
    return expr(
        " + ".join(f"floor({c}) * {stride}" for c, stride in zip(coordinates, _STRIDES))
    )


def _xyz_struct_sql(template: str) -> str:
    return f"struct({', '.join(f'{template.format(axis=axis)} AS {axis}' for axis in _AXES)})"


def _bounding_box_aggs(position_col: str) -> list[Column]:
    """Return the aggregates for a group's point count (``size``) and bounding box."""
    bounds = [
        f"{agg}({position_col}.{a}) AS {agg}_{a}"
        for a in _AXES
        for agg in ("min", "max")
    ]
    return [count("*").alias("size"), *map(expr, bounds)]


def _distance_to_box_sql() -> str:
    return _norm_sql(
        f"greatest(min_{a} - _at.{a}, _at.{a} - max_{a}, 0)" for a in _AXES
    )


def _pack_offset(offset: Sequence[int]) -> int:
    return sum(delta * stride for delta, stride in zip(offset, _STRIDES))


def _long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({c}) * ({c})' for c in components)})"
