"""Test lossless round trips through the Stream VByte codec and the token store."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorcast.llm import ragged, stream_vbyte, token_store
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows

BOUNDARY_TOKEN_IDS = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def encode_documents(tokenizer_path, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def test_stream_vbyte_encodes_expected_bytes():
    values = np.array([1, 0x0302, 0x060504, 0x0A090807, 11])
    control, data = stream_vbyte.encode(values, np.array([0, 5]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(BOUNDARY_TOKEN_IDS) | st.integers(0, 2**32 - 1), max_size=11
        )
    )
)
def test_stream_vbyte_round_trip(sequences):
    values = np.array(sum(sequences, []), "<u4")
    lengths = np.array(list(map(len, sequences)), int)
    streams = stream_vbyte.encode(values, ragged.lengths_to_bounds(lengths))
    decoded = stream_vbyte.decode(
        *(ragged.from_binary(stream)[0] for stream in streams), lengths
    )
    assert decoded.tolist() == values.tolist()


def test_edge_case_rows_round_trip_in_order_across_shards(spark, path, tmp_path):
    rows = with_edge_case_rows(
        [generate_prose(seed, 10 * seed) for seed in range(40)]
    ) + [(-5, "negative")]
    token_store.write_token_store(
        documents(spark, rows), str(tmp_path), path, 2, shard_bytes=4000
    )
    # Simulate an orphaned shard from a failed task attempt, which the manifest does not list.
    (tmp_path / "000000-0000-abandoned.svb").write_bytes(b"made-up debris")
    stored_rows = (
        token_store.read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    )

    ids_per_doc = encode_documents(path, rows)
    expected = [
        (doc_id, len(ids), ids.tobytes()) for (doc_id, _), ids in zip(rows, ids_per_doc)
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids) for row in stored_rows
    ) == Counter(expected)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert len(list(tmp_path.glob("*.svb"))) > 4

    counts = Counter(np.concatenate(ids_per_doc).tolist())
    tokens_by_rank = sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        np.fromfile(tmp_path / "ranks.bin", "<u4")[: len(counts)].tolist()
        == tokens_by_rank
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.svb"))
        < 1.5 * counts.total()
    )


def test_duplicate_doc_ids_are_split_across_partitions_in_deterministic_order(
    spark, path, tmp_path
):
    def write_and_read(num_partitions):
        session = spark.newSession()
        store_dir = tmp_path / str(num_partitions)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        docs_df = documents(
            session, [(None, generate_prose(seed, 30)) for seed in range(40)]
        )
        token_store.write_token_store(docs_df, str(store_dir), path, 2)
        assert len(list(store_dir.glob("*.svb"))) == num_partitions
        return (
            token_store.read_token_store(spark, str(store_dir))
            .orderBy("start")
            .collect()
        )

    assert write_and_read(4) == write_and_read(1)


def test_rejects_overwrite_and_detects_corrupt_shard(spark, path, tmp_path):
    write_args = documents(spark, ["some text"]), str(tmp_path), path, 70_000
    token_store.write_token_store(*write_args)
    with pytest.raises(FileExistsError):
        token_store.write_token_store(*write_args)
    (shard,), tokens_by_rank = tmp_path.glob("*.svb"), np.fromfile(
        tmp_path / "ranks.bin", "<u4"
    )
    (batch,) = token_store.read_shard(str(shard), tokens_by_rank)
    assert ragged.from_binary(batch["ids"], "<u4")[0][-1] == 70_000
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(ValueError, match="intact"):
        list(token_store.read_shard(str(shard), tokens_by_rank))


def test_empty_input_writes_empty_store(spark, path, tmp_path):
    store_dir = tmp_path / "a 100% odd name"
    token_store.write_token_store(documents(spark, []), str(store_dir), path, 2)
    assert token_store.read_token_store(spark, str(store_dir)).isEmpty()
    assert {entry.name for entry in store_dir.iterdir()} == {"manifest", "ranks.bin"}


def test_job_reports_correct_offsets_and_checksums(spark, sample_dir, path):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = sorted(collect_rows(table))
    ids_per_doc = encode_documents(path, rows)
    rows_with_offsets = zip(
        rows, accumulate(map(len, ids_per_doc), initial=0), ids_per_doc
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in rows_with_offsets
    ]
    assert_same_rows(token_store.run_token_store(spark, sample_dir), expected)
