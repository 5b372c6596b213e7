"""Near-duplicate detection with 64-bit SimHash fingerprints and multi-index hashing.

Each fingerprint is split into two segments, each indexed in its own hash table. Fingerprints within
Hamming distance ``d`` differ by at most ``d // 2`` bits in the first segment or ``(d - 1) // 2`` in
the second, so probing those small Hamming balls and verifying the full distance finds every match.
See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

Exact duplicates share a fingerprint and are searched only once, but a large cluster of near
duplicates can still create a hot bucket. Fingerprints that probe a hot bucket are instead matched
using Hamming balls over all 64 bits. The resulting buckets have bounded size and are connected
without enumerating all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    struct,
)

from sectorcast.llm import ragged
from sectorcast.llm.corpus import (
    skew_safe_left_join,
    deduplicate_documents,
    read_corpus,
    text_digest,
    select_texts,
    exclude_documents,
)
from sectorcast.llm.words import Words
from sectorcast.operators.components import with_connected_component
from sectorcast.parallel import spread
from sectorcast.sources.scratch import ScratchScope, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 16

_SEED = 42
_SEGMENT_BITS = 32
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, counting
    repeated shingles. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts with no words have a fingerprint of zero.
    """
    fingerprint_fn = partial(_fingerprint_task, shingle_words=shingle_words)
    texts = select_texts(docs).select("*", text_digest())
    return texts.mapInArrow(
        fingerprint_fn, "doc_id long, digest long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Group fingerprints into connected components, linking those within ``max_distance`` bits.

    Adds ``component_id``, the smallest id in the component, and ``is_first``, which marks the
    representative document with that id. ``hot_bucket_threshold`` only affects performance.
    """
    if not 0 <= max_distance < _SEGMENT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENT_BITS - 1}")
    fingerprints = materialize(fingerprints.select("doc_id", "digest", "fingerprint"))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
    with ScratchScope() as scratch:
        nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = nodes.agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        nodes = scratch.materialize(nodes)
        edges = _build_edges(
            spread(nodes.select("node"), "node"),
            max_distance,
            hot_bucket_threshold,
            scratch,
        )
        labelled_nodes = scratch.materialize(with_connected_component(nodes, edges))
        components = labelled_nodes.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("size")
        )
        components = scratch.materialize(components.filter("size > 1"))
        assignments = skew_safe_left_join(
            labelled_nodes, components, ["component"], "node"
        ).filter("size > 1")
        assignments = materialize(
            assignments.selectExpr("node AS fingerprint", "leader")
        )
    representative = coalesce("leader", sort_key)
    return skew_safe_left_join(
        fingerprints, assignments, ["fingerprint"], "doc_id"
    ).select(
        *fingerprints.columns,
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Run ``compute_fingerprints`` on all rows and group the result with ``group_fingerprints``.

    Long texts are never truncated. Null texts and texts with no words all have fingerprint zero, so
    they form one group. Duplicate rows are preserved. Rows with a null id are matched like any
    other, and a group with only null ids has a null ``component_id``. Empty input produces empty
    output.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    grouped = find_near_duplicates(docs, **options)
    representative_counts = (
        grouped.filter("is_first").groupBy("doc_id", "digest").count()
    )
    repeated_keys = materialize(representative_counts.filter("count > 1").drop("count"))
    near_duplicate_keys = grouped.filter("NOT is_first").select(repeated_keys.columns)
    unique_docs = exclude_documents(docs, near_duplicate_keys.union(repeated_keys))
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(deduplicate_documents(docs, repeated_keys))
    )


def run_simhash_groups(spark: SparkSession, data_dir: str, **options: int) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = find_near_duplicates(read_corpus(spark, data_dir), **options)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def _fingerprint_task(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        words = Words(chunk["text"])
        row_indices, starts, lengths = words.shingles(shingle_words)
        hashes = map(
            xxhash.xxh64_intdigest, words.phrases(starts, lengths), repeat(_SEED)
        )
        byte_lanes = (
            np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8).T
        )
        # Deriving bit counts from byte histograms is much cheaper than unpacking every hash.
        bin_offsets, n_bins = row_indices * 256, len(chunk) * 256
        bit_counts = [
            np.bincount(bin_offsets + lane, minlength=n_bins).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for lane in byte_lanes
        ]
        majority_bits = (
            2 * np.hstack(bit_counts)
            > np.bincount(row_indices, minlength=len(chunk))[:, None]
        )
        fingerprints = (
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _bit_flip_masks(n_bits: int, radius: int) -> Column:
    """Return an array of all masks that flip at most ``radius`` of the lowest ``n_bits`` bits."""
    masks = [
        sum(1 << bit for bit in positions)
        for n_flips in range(radius + 1)
        for positions in combinations(range(n_bits), n_flips)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _assign_buckets(nodes: DataFrame, radii: tuple[int, int]) -> DataFrame:
    """Return one row per node and ``bucket`` to probe within each segment's Hamming radius."""
    segment_probes = []
    for segment, radius in enumerate(radii):
        segment_value = shiftrightunsigned("node", segment * _SEGMENT_BITS).bitwiseAND(
            0xFFFFFFFF
        )
        home_bucket = segment_value.bitwiseOR(segment << _SEGMENT_BITS)
        with_masks = nodes.withColumn(
            "flip", explode(_bit_flip_masks(_SEGMENT_BITS, radius))
        )
        # Each pair only needs to match in one direction, so skip buckets above the home bucket.
        probes = with_masks.select(
            "node", home_bucket.bitwiseXOR(col("flip")).alias("bucket")
        )
        segment_probes.append(probes.filter(col("bucket") <= home_bucket))
    return segment_probes[0].unionByName(segment_probes[1])


def _build_edges(
    nodes: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int,
    scratch: ScratchScope,
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connectivity as all near-duplicate pairs."""
    entries = _assign_buckets(nodes, (0, 0))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("crowd"))
    hot_buckets = scratch.materialize(
        bucket_sizes.filter(col("crowd") > hot_bucket_threshold)
    )
    entries = skew_safe_left_join(entries, hot_buckets, ["bucket"], "node")
    probes = _assign_buckets(nodes, (max_distance // 2, (max_distance - 1) // 2))
    probes = skew_safe_left_join(probes, hot_buckets, ["bucket"], "node")

    index_side = entries.filter("crowd IS NULL").selectExpr("bucket", "node AS dst")
    probe_side = probes.filter("crowd IS NULL").selectExpr("bucket", "node AS src")
    candidate_pairs = probe_side.join(index_side, "bucket")
    verified_edges = candidate_pairs.filter(
        f"bit_count(src ^ dst) BETWEEN 1 AND {max_distance}"
    ).drop("bucket")
    if hot_buckets.isEmpty():
        return verified_edges
    hot_nodes = probes.filter("crowd IS NOT NULL").select("node").distinct()
    return verified_edges.unionByName(
        _build_midpoint_edges(spread(hot_nodes, "node"), max_distance)
    )


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``d = max_distance`` bits through their Hamming midpoints.

    Any node within ``d // 2`` bits of a midpoint is within ``d`` bits of any node within
    ``d - d // 2`` bits of it, and every matching pair has such a midpoint. It is therefore enough
    to link each node to the smallest node within the inner radius. For ``d = 2``, a midpoint has at
    most 65 nodes.
    """
    inner_radius = max_distance // 2
    with_masks = nodes.withColumn(
        "flip", explode(_bit_flip_masks(64, max_distance - inner_radius))
    )
    midpoints = with_masks.selectExpr("node AS src", "node ^ flip AS midpoint")
    inner_node = expr(f"IF(bit_count(src ^ midpoint) <= {inner_radius}, src, NULL)")
    edges = midpoints.select(
        "src", F.min(inner_node).over(Window.partitionBy("midpoint")).alias("dst")
    )
    return edges.filter(f"bit_count(src ^ dst) BETWEEN 1 AND {max_distance}")
