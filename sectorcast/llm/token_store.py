"""Compact binary storage for a tokenized corpus, sorted by ascending ``doc_id``.

Token ids are mapped to their corpus-wide frequency rank and encoded with ``stream_vbyte``, so the
256 most frequent tokens take one data byte and the next 65,280 take two. A store is a directory
containing:

- ``ranks.bin``: the token id for each rank, as 32-bit integers.
- ``*.svb`` shards: a header; document ids, token counts and data sizes as 64-bit integers; a
  one-byte flag per document (1 for a null id); all control bytes; all data bytes. All values are
  little-endian.
- ``manifest``: a Parquet table of the shards and their starting token offsets. It is written last
  and lists only files from task attempts that Spark accepted, so task retries are safe.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, substring

from sectorcast.llm import ragged, stream_vbyte, tokenizing
from sectorcast.llm.corpus import read_corpus, select_texts
from sectorcast.parallel import spread
from sectorcast.sources.files import HadoopPath
from sectorcast.sources.scratch import ScratchScope, create_scratch_dir

SHARD_BYTES = 16 << 20

_MAGIC = b"TOKSVB01"
# Magic bytes, document count, and CRC-32 of everything after the header.
_HEADER_FORMAT = "<8sQQ"
_DECODE_BATCH_TOKENS = 1 << 18
_RANGE_KEY_BYTES = 32


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write a new store to a shared ``folder``.

    A null or empty text is stored as just ``end_id``, and documents are never split across shards.
    Null ids sort first; rows with the same id are all stored, ordered by their encoded bytes. Ties
    in token frequency are broken by token id. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = HadoopPath(spark, folder).qualified()
    fs, path = _resolve_filesystem(folder)
    if fs.get_file_info(f"{path}/manifest").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a token store")
    encoder = tokenizing.BroadcastEncoder(spark, tokenizer_path)
    vocab_size = max(encoder.highest_id(), end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with ScratchScope() as scratch:
        tokenize = partial(_tokenize, encoder=encoder, end_id=end_id, dtype=id_dtype)
        tokens = select_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary")
        tokens = scratch.materialize(tokens, compression="zstd")
        ids_by_rank = _rank_ids_by_frequency(tokens, vocab_size, id_dtype)
        fs.create_dir(path)
        _write_file(f"{folder}/ranks.bin", [ids_by_rank])

        rank_of = spark.sparkContext.broadcast(
            np.argsort(ids_by_rank).astype(tokenizing.TOKEN_ID_DTYPE)
        )
        encoded = tokens.mapInArrow(
            partial(_encode, rank_of=rank_of, dtype=id_dtype),
            "doc_id long, n_tokens long, control binary, data binary",
        )
        # Range partitioning scans its input twice, so materialize it to avoid re-encoding.
        # The data prefix splits a skewed id, such as null, across partitions in sort order.
        shards = (
            scratch.advance(tokens, encoded)
            .repartitionByRange("doc_id", substring("data", 1, _RANGE_KEY_BYTES))
            .sortWithinPartitions("doc_id", "data", "control")
            .mapInArrow(
                partial(_write_shards, folder=folder, shard_bytes=shard_bytes),
                "task int, serial int, file string, n_docs long, n_tokens long",
            )
        )
        _with_start_offsets(scratch.materialize(shards)).write.parquet(
            f"{folder}/manifest"
        )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and 32-bit ``ids``."""
    folder = HadoopPath(spark, folder).qualified()
    shards = spread(
        spark.read.parquet(f"{folder}/manifest").select("file", "start"), "file"
    )
    read_fn = partial(_read_shards, folder=folder)
    return shards.mapInArrow(
        read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def run_token_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, size and checksum."""
    folder = target or create_scratch_dir(spark, "tokens").path
    tokenizer_path = tokenizing.get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(read_corpus(spark, data_dir), folder, tokenizer_path, end_id=2)
    stored_docs = read_token_store(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: tokenizing.BroadcastEncoder,
    end_id: int,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches, size=tokenizing.CHUNK_BYTES):
        ids, bounds = encoder.encode(chunk["text"], end_id)
        packed = ragged.to_binary(ids.astype(dtype), bounds)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed})


def _rank_ids_by_frequency(
    tokens: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency, collecting only one count per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in ragged.iter_chunks(batches, "ids"):
            counts += np.bincount(
                ragged.from_binary(chunk["ids"], dtype)[0], minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(count_ids, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable").astype(tokenizing.TOKEN_ID_DTYPE)


def _encode(
    batches: Iterator[pa.RecordBatch], rank_of: Broadcast[np.ndarray], dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches, "ids"):
        ids, bounds = ragged.from_binary(chunk["ids"], dtype)
        control, data = stream_vbyte.encode(rank_of.value.take(ids), bounds)
        columns = {"n_tokens": np.diff(bounds), "control": control, "data": data}
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunks = ragged.iter_chunks(batches, "data", min(shard_bytes, ragged.CHUNK_BYTES))
    for shard_idx in count():
        buffered_chunks = []
        for chunk in chunks:
            buffered_chunks.append(chunk)
            if sum(part.nbytes for part in buffered_chunks) >= shard_bytes:
                break
        if not buffered_chunks:
            return
        docs, filename = (
            pa.concat_batches(buffered_chunks),
            f"{partition_id:06}-{shard_idx:04}-{uuid4().hex}.svb",
        )
        lengths = docs["n_tokens"].to_numpy()
        body = [
            docs["doc_id"].fill_null(0).to_numpy(),
            lengths,
            np.diff(ragged.from_binary(docs["data"])[1]),
            docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
            *(ragged.from_binary(docs[stream])[0] for stream in ("control", "data")),
        ]
        body = b"".join(body)
        header = struct.pack(_HEADER_FORMAT, _MAGIC, len(docs), zlib.crc32(body))
        _write_file(f"{folder}/{filename}", [header, body])
        shard_metadata = {
            "task": np.int32([partition_id]),
            "serial": np.int32([shard_idx]),
            "file": [filename],
        }
        yield pa.record_batch(
            {**shard_metadata, "n_docs": [len(docs)], "n_tokens": [lengths.sum()]}
        )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's starting token offset, collecting only one total per partition."""
    totals = (
        shards.groupBy("task")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("task")
    )
    partition_offsets = pa.table(
        {"task": totals["task"], "start": ragged.lengths_to_bounds(totals["n"])[:-1]}
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("serial"))
    with_offsets = shards.join(
        shards.sparkSession.createDataFrame(partition_offsets), "task"
    )
    return with_offsets.select(
        "file",
        "n_docs",
        "n_tokens",
        (col("start") + running_total - col("n_tokens")).alias("start"),
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    ids_by_rank = np.frombuffer(
        _read_file(f"{folder}/ranks.bin"), tokenizing.TOKEN_ID_DTYPE
    )
    for batch in batches:
        for shard in batch.to_pylist():
            yield from read_shard(
                f"{folder}/{shard['file']}", ids_by_rank, shard["start"]
            )


def read_shard(
    shard_path: str, ids_by_rank: np.ndarray, start: int = 0
) -> Iterator[pa.RecordBatch]:
    """Decode one shard into batches of documents. Raise ``ValueError`` if the file is corrupt."""
    content = _read_file(shard_path)
    header_size = struct.calcsize(_HEADER_FORMAT)
    magic, n_docs, checksum = struct.unpack_from(
        _HEADER_FORMAT, content.ljust(header_size)
    )
    body = np.frombuffer(content, np.uint8)[header_size:]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"{shard_path} is not an intact token shard")
    index, is_null, streams = np.split(body, [24 * n_docs, 25 * n_docs])
    doc_ids, lengths, data_sizes = index.view("<i8").reshape(3, n_docs)
    control_bounds = ragged.lengths_to_bounds(stream_vbyte.control_sizes(lengths))
    data_bounds = control_bounds[-1] + ragged.lengths_to_bounds(data_sizes)
    starts = start + ragged.lengths_to_bounds(lengths)
    for rows in ragged.slice_by_size(lengths, _DECODE_BATCH_TOKENS):
        control, data = (
            streams[bounds[rows.start] : bounds[rows.stop]]
            for bounds in (control_bounds, data_bounds)
        )
        ids = ids_by_rank.take(stream_vbyte.decode(control, data, lengths[rows]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[rows], mask=is_null[rows].view(bool)),
                "start": starts[rows],
                "n_tokens": lengths[rows],
                "ids": ragged.to_binary(ids, ragged.lengths_to_bounds(lengths[rows])),
            }
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if ":/" not in location:
        return LocalFileSystem(), location
    return FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def _write_file(location: str, parts: list[bytes | np.ndarray]) -> None:
    fs, path = _resolve_filesystem(location)
    with fs.open_output_stream(path, compression=None) as stream:
        for part in parts:
            stream.write(part)


def _read_file(location: str) -> bytes:
    fs, path = _resolve_filesystem(location)
    with fs.open_input_file(path) as stream:
        return stream.read()
