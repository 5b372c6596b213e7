"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of windows (bins) open. A document goes into the open window with the
tightest fit; if none has room, the fullest is emitted and a new one is opened. There is no global
sort, and only the windows still open at the end are shuffled, to be merged with those of adjacent
tasks. See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from sectorcast.llm import ragged, tokenizing
from sectorcast.llm.corpus import read_corpus, select_texts
from sectorcast.sources.scratch import materialize

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
        "leftover": pa.bool_(),
    }
)
# A sequence id has the partition id in its high bits and a serial number in its low bits.
# Merged sequences use their merge group id and the upper half of the serial range.
_SERIAL_BITS = 32
_FIRST_MERGED_SERIAL = 1 << (_SERIAL_BITS - 1)
# Limit the tokenizer cache: packing usually runs last, when earlier stages have filled executor heaps.
_MAX_CACHED_PIECES = 200_000


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    A window is never evicted with more than ``max_padding`` unused tokens: the document that did not
    fit is split to fill it. With ``max_padding=capacity``, only documents over capacity are split.
    Leftover windows are merged in groups of ``merged_tasks`` tasks, which bounds memory per merge.
    """

    capacity: int = 2048
    open_windows: int = 128
    max_padding: int = 8
    merged_tasks: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.open_windows, self.merged_tasks) < 1
            or self.max_padding < 0
        ):
            raise ValueError(
                f"sizes must be positive and the padding not negative: {self}"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> _Window:
        # Copy the ids, since a view would keep the whole chunk's array in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.free -= len(piece.ids)
        return self


class _BestFitPacker:
    """Best-fit bin packer that keeps its open windows sorted by ascending free space."""

    def __init__(self, rules: PackingConfig) -> None:
        self.rules = rules
        self.open: list[_Window] = []

    def pack(self, pieces: Iterable[_Piece]) -> list[_Window]:
        """Pack the pieces in order and return the windows closed along the way."""
        return [window for piece in pieces for window in self._place(piece)]

    def _place(self, piece: _Piece) -> Iterator[_Window]:
        capacity = self.rules.capacity
        get_free_space = attrgetter("free")
        while len(piece.ids) >= capacity:
            head, piece = piece.cut(capacity)
            yield _Window(capacity).add(head)
        if not len(piece.ids):
            return
        if len(self.open) == self.rules.open_windows and self.open[-1].free < len(
            piece.ids
        ):
            fullest = self.open.pop(0)
            if fullest.free > self.rules.max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        best_index = bisect_left(self.open, len(piece.ids), key=get_free_space)
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else _Window(capacity)
        )
        if window.add(piece).free:
            insort(self.open, window, key=get_free_space)
        else:
            yield window


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into sequences.

    Returns ``sequence_id``, ``n_tokens``, the unpadded ``ids`` as little-endian 32-bit integers, and
    ``pieces``: each document segment's ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. Every token belongs to exactly one piece.

    A null or empty text yields only the end id, and a long text is split into full sequences plus a
    remainder. Rows with null or duplicate ids are packed normally. Ties go to the least recently
    updated window. Empty input produces no sequences.
    """
    encoder = tokenizing.BroadcastEncoder(
        docs.sparkSession, tokenizer_path, _MAX_CACHED_PIECES
    )
    schema = from_arrow_schema(_WINDOW_SCHEMA)
    pack = partial(_pack_task, encoder=encoder, end_id=end_id, rules=rules)
    windows = materialize(select_texts(docs).mapInArrow(pack, schema))
    merged = (
        windows.where("leftover")
        .withColumn(
            "group", expr(f"(sequence_id >> {_SERIAL_BITS}) div {rules.merged_tasks}")
        )
        .groupBy("group")
        .applyInArrow(lambda leftovers: _merge_leftovers(leftovers, rules), schema)
    )
    sequences = windows.where("NOT leftover").unionByName(merged)
    return sequences.selectExpr(
        "sequence_id", "length(ids) div 4 AS n_tokens", "ids", "pieces"
    )


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with a token id checksum, to trace sequences to their documents."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None, **rules: int
) -> DataFrame:
    """Pack ``docs`` with the word-level vocabulary and end id 1, and return the piece index."""
    path = tokenizing.get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return build_piece_index(pack_sequences(docs, path, 1, PackingConfig(**rules)))


def run_sequence_packing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Pack all documents into sequences (2,048 tokens by default) and return the piece index."""
    return pack_for_training(read_corpus(spark, data_dir), **options)


def _pack_task(
    batches: Iterator[pa.RecordBatch],
    encoder: tokenizing.BroadcastEncoder,
    end_id: int,
    rules: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    packer = _BestFitPacker(rules)
    sequence_ids = count(TaskContext.get().partitionId() << _SERIAL_BITS)
    for chunk in ragged.iter_chunks(batches):
        ids, bounds = encoder.encode(chunk["text"], end_id)
        documents = zip(chunk["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))
        closed_windows = packer.pack(
            _Piece(doc_id, len(token_ids), 0, token_ids)
            for doc_id, token_ids in documents
        )
        yield _to_record_batch(closed_windows, sequence_ids)
    yield _to_record_batch(packer.open, sequence_ids, leftover=True)


def _merge_leftovers(leftovers: pa.Table, rules: PackingConfig) -> pa.Table:
    """Repack pieces longest first, then compact the remaining open windows one window at a time."""
    pieces = [
        _Piece(
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"],
            np.frombuffer(row["ids"], tokenizing.TOKEN_ID_DTYPE)[piece["offset"] :][
                : piece["length"]
            ],
        )
        for row in leftovers.sort_by("sequence_id").to_pylist()
        for piece in row["pieces"]
    ]
    packer = _BestFitPacker(rules)
    final_packer = _BestFitPacker(replace(rules, open_windows=1))
    closed_windows = packer.pack(sorted(pieces, key=lambda piece: -len(piece.ids)))
    closed_windows += final_packer.pack(
        piece for window in packer.open for piece in window.pieces
    )
    first_id = leftovers["group"][0].as_py() << _SERIAL_BITS | _FIRST_MERGED_SERIAL
    return pa.Table.from_batches(
        [_to_record_batch(closed_windows + final_packer.open, count(first_id))]
    )


def _to_record_batch(
    windows: list[_Window], sequence_ids: Iterator[int], leftover: bool = False
) -> pa.RecordBatch:
    def to_piece_records(pieces: list[_Piece]) -> list[tuple]:
        offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
        return [
            (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ]

    columns = {
        "sequence_id": [next(sequence_ids) for _ in windows],
        "ids": [b"".join(piece.ids for piece in window.pieces) for window in windows],
        "pieces": [to_piece_records(window.pieces) for window in windows],
        "leftover": [leftover] * len(windows),
    }
    return pa.RecordBatch.from_pydict(columns, _WINDOW_SCHEMA)
