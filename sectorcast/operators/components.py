"""Connected components by iterative local contraction.

In each iteration, tasks find the components within bounded chunks of the edges. Every node is then
merged into the lowest-ranked root that any chunk found for it, and the edges are rewritten between
the merged nodes. Ranks are rehashed in every iteration, so even a worst-case graph loses a constant
fraction of its nodes each time; a graph whose adjacent nodes have nearby IDs converges in two or
three iterations. See Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from sectorcast.sources.scratch import ScratchScope, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def with_connected_component(
    df: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node``.

    ``edges`` has the bigint columns ``src`` and ``dst``. Edges are treated as undirected, and
    duplicates are ignored.
    """
    labelled = df.withColumn("component", col("node"))
    with ScratchScope() as scratch:
        edges, root_maps = scratch.materialize(_normalize_edges(edges)), []
        while not edges.isEmpty():
            # Star edges (node to root) preserve a chunk's connectivity with one edge per node.
            stars = scratch.advance(
                edges, _compute_local_components(edges, len(root_maps), edges_per_chunk)
            )
            best_roots = stars.groupBy("node").agg(min_by("root", "rank").alias("root"))
            root_maps.append(scratch.materialize(best_roots))
            contracted = _replace_with_roots(
                stars.selectExpr("node AS src", "root AS dst"), "src", root_maps[-1]
            )
            contracted = _replace_with_roots(
                contracted.distinct(), "dst", root_maps[-1]
            )
            edges = scratch.advance(stars, _normalize_edges(contracted))
        if not root_maps:
            return labelled
        # Mappings shrink each iteration, so compose them in reverse and join the input only once.
        final_map = root_maps.pop()
        for root_map in reversed(root_maps):
            final_map = _replace_with_roots(root_map, "root", final_map)
        return _replace_with_roots(labelled, "component", materialize(final_map))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src != dst").distinct()


def _compute_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return each ``node`` of each chunk with its chunk-local ``root`` and that root's ``rank``."""
    rank_cols = {f"{name}_rank": xxhash64(lit(seed), name) for name in ("src", "dst")}
    find_roots = partial(_find_roots_by_chunk, size=edges_per_chunk)
    return (
        edges.repartitionByRange("src", "dst")
        .sortWithinPartitions("src", "dst")
        .coalesce(ceil(edges.count() / edges_per_chunk))
        .withColumns(rank_cols)
        .mapInArrow(find_roots, "node long, root long, rank long")
    )


def _replace_with_roots(df: DataFrame, column: str, root_map: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmapped nodes unchanged."""
    lookup = root_map.selectExpr(f"node AS {column}", "root AS _moved_to")
    remapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("_moved_to", column)
    )
    return remapped.select(df.columns)


def _find_roots_by_chunk(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = pa.concat_tables([buffer, batch_table]) if buffer else batch_table
        while len(buffer) >= size:
            yield _find_local_roots(buffer[:size])
            buffer = buffer[size:]
    if buffer:
        yield _find_local_roots(buffer)


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node of its component within that chunk."""
    endpoints = np.concatenate([edges["src"], edges["dst"]])
    # The hash of a single bigint never collides, so a rank uniquely identifies its node.
    ranks, first_index, inverse = np.unique(
        np.concatenate([edges["src_rank"], edges["dst_rank"]]),
        return_index=True,
        return_inverse=True,
    )
    src, dst = np.split(inverse, 2)
    root = np.arange(len(ranks))
    while not np.array_equal(src, dst):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[src], root[dst]
    nodes = endpoints[first_index]
    return pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})
