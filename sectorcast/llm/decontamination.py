"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A
document that contains the window contains all of its shingles, so a prefix of length one is enough:
only the rarest shingle is indexed and joined. A shingle match determines the candidate window's
start position. Length and position filters prune candidates that cannot fit, and the rest are
verified word by word over the length of the window. See Xiao, Wang, Lin and Yu, "Efficient
Similarity Joins for Near Duplicate Detection" (2008).

The join runs map-side in the tasks that scan the corpus, so no text is shuffled and there are no
hot keys. The benchmark is broadcast in size-limited blocks, and the corpus is scanned twice per
block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from sectorcast.llm import ragged
from sectorcast.llm.corpus import read_corpus, text_digest, text_or_empty
from sectorcast.llm.words import ALPHANUMERIC, PhraseHasher, Words
from sectorcast.sources.scratch import ScratchScope, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20

_CANDIDATE_BATCH_SIZE = 200_000
_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Find the words in each document that overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, compared after lowercasing A-Z. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, the word ``spans`` covered by matching windows (end-exclusive),
    their total length ``n_hit``, the sorted ``item_ids`` as strings, and ``contaminated``, which is
    true if at least one word and at least ``min_percent`` percent of all words match.

    Null and empty texts have no words, in both inputs. Texts are never truncated. Duplicate
    documents each produce a row, and duplicate items count once. An item with a null id can still
    match but is omitted from ``item_ids``. If the benchmark is empty, no document is contaminated.
    The ``carried`` columns are passed through to the output.
    """
    texts_df = docs.select("doc_id", text_digest(), text_or_empty(), *carried)
    passthrough_cols = texts_df.columns[3:]
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty()
    )
    first_block, *other_blocks = _split_into_blocks(items_df, block_bytes)
    matches_df = _join_block(texts_df, first_block, window_words)
    if other_blocks:
        matches_df = _merge_block_matches(
            matches_df,
            _find_block_matches(
                texts_df.drop(*passthrough_cols), other_blocks, window_words
            ),
        )
    n_hit = expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")
    return matches_df.withColumn("n_hit", n_hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        "spans",
        array_sort(array_compact(array_distinct("item_ids"))).alias("item_ids"),
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words").alias(
            "contaminated"
        ),
        *passthrough_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop contaminated rows from ``docs``, preserving all columns."""
    flagged_df = find_contamination(
        docs, benchmark, carried=[struct("*").alias("row")], **options
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def run_benchmark_contamination(
    spark: SparkSession, data_dir: str, **options: int
) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus(spark, data_dir), benchmark, **options
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _split_into_blocks(
    items_df: DataFrame, block_bytes: int, seed: int = 0
) -> list[DataFrame]:
    """Recursively hash-partition the items until each block fits ``block_bytes`` or has one item."""
    items_df = items_df.distinct()
    row_count, size_bytes = items_df.select(
        count("*"), F.sum(octet_length("text") + 16)
    ).first()
    if row_count <= 1 or size_bytes <= block_bytes:
        return [items_df]
    num_buckets = ceil(1.1 * size_bytes / block_bytes)
    bucket = pmod(xxhash64(lit(seed), "item_id", "text"), lit(num_buckets))
    items_df = materialize(items_df)
    return [
        block
        for bucket_id in range(num_buckets)
        for block in _split_into_blocks(
            items_df.filter(bucket == bucket_id), block_bytes, seed + 1
        )
    ]


class _BenchmarkWindows:
    """The distinct windows in a block of benchmark items, and their shingles.

    Each task builds this from the block's texts, which are much smaller to broadcast.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        self.hasher = PhraseHasher(self.words)
        item_idx, window_starts, window_lengths = self.words.shingles(window_words)
        window_idx = self.words.identify(window_starts, window_lengths)
        sort_order = np.argsort(window_idx, kind="stable")
        self.item_bounds = ragged.lengths_to_bounds(np.bincount(window_idx))
        self.items = item_idx[sort_order]
        unique_idx = sort_order[self.item_bounds[:-1]]
        self.first = window_starts[unique_idx]
        self.length = window_lengths[unique_idx]
        self.width = np.minimum(self.length, SHINGLE_WORDS)
        self.widths = np.unique(self.width).tolist()
        _, shingle_starts, shingle_widths = self.words.shingles(
            min(window_words, SHINGLE_WORDS)
        )
        self.shingles = _HashSet(self.hasher(shingle_starts, shingle_widths))

    def prefixes(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's rarest shingle and its offset. Ties go to the earliest shingle."""
        rarest = self.shingles.places(self.hasher(self.first, self.width))
        offsets = np.zeros(len(rarest), np.int64)
        max_offsets = self.length - self.width
        for offset in range(1, max_offsets.max(initial=0) + 1):
            clipped_offsets = np.minimum(offset, max_offsets)
            shingle_idx = self.shingles.places(
                self.hasher(self.first + clipped_offsets, self.width)
            )
            is_rarer = frequencies[shingle_idx] < frequencies[rarest]
            rarest[is_rarer], offsets[is_rarer] = (
                shingle_idx[is_rarer],
                clipped_offsets[is_rarer],
            )
        return rarest, offsets

    def occurrences(
        self, words: Words, hasher: PhraseHasher
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text index, position and shingle index of each block shingle in ``words``."""
        for width in self.widths:
            text_idx, starts, lengths = words.shingles(width)
            match_idx, shingle_idx = self.shingles.find(hasher(starts, lengths))
            yield text_idx[match_idx], starts[match_idx], shingle_idx


class _HashSet:
    """Sorted hashes with a bitmap prefilter that rejects most non-members before binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        num_bits = len(self.hashes).bit_length() + 4
        self._shift = np.uint64(64 - num_bits)
        self._taken = np.zeros(1 << num_bits, bool)
        self._taken[self.hashes >> self._shift] = True

    def places(self, members: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hashes, members)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are members, and their positions in the set."""
        candidate_idx = np.flatnonzero(
            self._taken[(hashes >> self._shift).view(np.int64)]
        )
        positions = self.places(hashes[candidate_idx])
        is_member = self.hashes.take(positions, mode="clip") == hashes[candidate_idx]
        return candidate_idx[is_member], positions[is_member]


class _PrefixIndex:
    """An inverted index for finding benchmark windows by their rarest shingle."""

    def __init__(self, windows: _BenchmarkWindows, frequencies: np.ndarray) -> None:
        self.windows = windows
        rarest, self._offsets = windows.prefixes(frequencies)
        self._postings = np.argsort(rarest)
        self._sizes = np.bincount(rarest, minlength=len(frequencies))
        self._bounds = ragged.lengths_to_bounds(self._sizes)

    def search(self, words: Words) -> np.ndarray:
        """Return the text index, start position and window index of each match as a 3 x N array."""
        hasher = PhraseHasher(words)
        matches = [np.empty((3, 0), np.int64)]
        for text_idx, positions, shingle_idx in self.windows.occurrences(words, hasher):
            posting_sizes = self._sizes[shingle_idx]
            for batch in ragged.slice_by_size(posting_sizes, _CANDIDATE_BATCH_SIZE):
                window_idx = self._postings[
                    ragged.concat_ranges(
                        self._bounds[shingle_idx[batch]], posting_sizes[batch]
                    )
                ]
                starts = (
                    np.repeat(positions[batch], posting_sizes[batch])
                    - self._offsets[window_idx]
                )
                candidates = np.stack(
                    [
                        np.repeat(text_idx[batch], posting_sizes[batch]),
                        starts,
                        window_idx,
                    ]
                )
                matches.append(
                    self._verified(words, hasher, self._in_bounds(words, candidates))
                )
        return np.hstack(matches)

    def _in_bounds(self, words: Words, candidates: np.ndarray) -> np.ndarray:
        text_idx, starts, window_idx = candidates
        lengths = self.windows.length[window_idx]
        is_long_enough = words.counts[text_idx] >= lengths
        is_in_bounds = (starts >= words.bounds[text_idx]) & (
            starts + lengths <= words.bounds[text_idx + 1]
        )
        return candidates[:, is_long_enough & is_in_bounds]

    def _verified(
        self, words: Words, hasher: PhraseHasher, candidates: np.ndarray
    ) -> np.ndarray:
        _, starts, window_idx = candidates
        window_starts = self.windows.first[window_idx]
        lengths = self.windows.length[window_idx]
        hash_matches = np.flatnonzero(
            hasher(starts, lengths) == self.windows.hasher(window_starts, lengths)
        )
        pairs = zip(
            words.phrases(starts[hash_matches], lengths[hash_matches]),
            self.windows.words.phrases(
                window_starts[hash_matches], lengths[hash_matches]
            ),
        )
        return candidates[
            :, hash_matches[np.fromiter((a == b for a, b in pairs), bool)]
        ]


def _join_block(
    texts_df: DataFrame, items_df: DataFrame, window_words: int
) -> DataFrame:
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    block = broadcast(items_df.toArrow())
    count_fn = partial(_count_shingles, block=block, window_words=window_words)
    counts = texts_df.select("text").mapInArrow(count_fn, "shingle long, n long")
    counts = broadcast(counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow())
    match_fn = partial(
        _match_task, block=block, counts=counts, window_words=window_words
    )
    return texts_df.mapInArrow(
        match_fn, f"{texts_df.drop('text').schema.toDDL()}, {_MATCH_SCHEMA}"
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], block: Broadcast[pa.Table], window_words: int
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(block.value, window_words)
    counts = np.zeros(len(windows.shingles.hashes), np.int64)
    for chunk in ragged.iter_chunks(batches):
        words = Words(chunk["text"], ALPHANUMERIC)
        for _, _, shingle_idx in windows.occurrences(words, PhraseHasher(words)):
            np.add.at(counts, shingle_idx, 1)
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"shingle": nonzero_idx, "n": counts[nonzero_idx]})


def _match_task(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast[pa.Table],
    counts: Broadcast[pa.Table],
    window_words: int,
) -> Iterator[pa.RecordBatch]:
    windows = _BenchmarkWindows(block.value, window_words)
    frequencies = np.zeros(len(windows.shingles.hashes), np.int64)
    frequencies[counts.value["shingle"].to_numpy()] = counts.value["n"].to_numpy()
    index = _PrefixIndex(windows, frequencies)
    for chunk in ragged.iter_chunks(batches):
        words = Words(chunk["text"], ALPHANUMERIC)
        text_idx, starts, window_idx = index.search(words)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in chunk.schema.names if name != "text"},
                "n_words": words.counts,
                "spans": _merge_spans(
                    words, text_idx, starts, starts + windows.length[window_idx]
                ),
                "item_ids": _group_item_ids_by_text(
                    windows, text_idx, window_idx, len(chunk)
                ),
            }
        )


def _merge_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent match spans within each text."""
    order = np.argsort(starts)
    text_idx = text_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(text_idx), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_offsets = words.bounds[text_idx[is_new_span]]
    endpoints = [
        starts[is_new_span] - text_offsets,
        max_ends[np.roll(is_new_span, -1)] - text_offsets,
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return ragged.to_lists(spans, text_idx[is_new_span], len(words.counts))


def _group_item_ids_by_text(
    windows: _BenchmarkWindows,
    text_idx: np.ndarray,
    window_idx: np.ndarray,
    num_texts: int,
) -> pa.Array:
    text_idx, window_idx = ragged.distinct_pairs(text_idx, window_idx)
    item_counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
    # Thousands of items may share a passage, so deduplicate the pairs per batch to limit memory.
    pairs = [np.empty((2, 0), np.int64)]
    for batch in ragged.slice_by_size(item_counts, _CANDIDATE_BATCH_SIZE):
        item_idx = windows.items[
            ragged.concat_ranges(
                windows.item_bounds[window_idx[batch]], item_counts[batch]
            )
        ]
        pairs.append(
            ragged.distinct_pairs(
                np.repeat(text_idx[batch], item_counts[batch]), item_idx
            )
        )
    text_idx, item_idx = ragged.distinct_pairs(*np.hstack(pairs))
    return ragged.to_lists(windows.item_ids.take(item_idx), text_idx, num_texts)


def _row_key() -> Column:
    """Return the composite join key. The text digest distinguishes rows that share an id."""
    return struct("doc_id", "digest").alias("row_key")


def _find_block_matches(
    texts_df: DataFrame, blocks: list[DataFrame], window_words: int
) -> DataFrame:
    """Materialize ``more_spans`` and ``more_items`` for only the rows that match ``blocks``."""
    with ScratchScope() as scope:
        match_dfs = [
            scope.materialize(
                _join_block(texts_df, block, window_words).filter("size(spans) > 0")
            )
            for block in blocks
        ]
        grouped = reduce(DataFrame.unionByName, match_dfs).groupBy(_row_key())
        return materialize(
            grouped.agg(
                flatten(collect_set("spans")).alias("more_spans"),
                flatten(collect_set("item_ids")).alias("more_items"),
            )
        )


def _merge_block_matches(
    matches_df: DataFrame, other_matches_df: DataFrame
) -> DataFrame:
    """Merge in the matches from the remaining blocks.

    Spark broadcasts ``other_matches_df`` automatically if its materialized size is small enough.
    """
    spans = expr("""aggregate(
             array_sort(concat(spans, coalesce(more_spans, array()))),
             CAST(array() AS array<struct<start: long, end: long>>),
             (done, next) -> CASE
               WHEN next.start <= try_element_at(done, -1).end THEN array_append(
                 slice(done, 1, size(done) - 1),
                 named_struct('start', element_at(done, -1).start,
                              'end', greatest(element_at(done, -1).end, next.end)))
               ELSE array_append(done, next) END)""")
    item_ids = expr("concat(item_ids, coalesce(more_items, array()))")
    joined_df = matches_df.select("*", _row_key()).join(
        other_matches_df, "row_key", "left"
    )
    return joined_df.withColumns({"spans": spans, "item_ids": item_ids})
