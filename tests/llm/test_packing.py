"""Test that sequence packing preserves every document's token ids and needs little padding."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sectorcast.llm.packing import PackingConfig, pack_sequences, run_sequence_packing
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import collect_rows


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


def encode_documents(tokenizer_path, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


@pytest.mark.parametrize(
    "rules", [PackingConfig(64, 1, 0, 1), PackingConfig(100, 8, 3, 2)]
)
def test_every_token_is_packed_exactly_once(spark, path, rules):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [generate_prose(seed, rng.randint(0, 90)) for seed in range(200)]
    )
    sequences = pack_sequences(
        documents(spark, rows, partitions=5), path, 1, rules
    ).collect()
    packed_tokens = Counter()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == end_offset and piece.length > 0
            end_offset += piece.length
            piece_tokens = enumerate(ids[piece.offset : end_offset], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
        assert end_offset == len(ids) == sequence.n_tokens <= rules.capacity
    expected = (
        (i, len(ids), *token)
        for i, ids in encode_documents(path, rows)
        for token in enumerate(ids)
    )
    assert packed_tokens == Counter(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    underfilled = [
        s for s in sequences if s.n_tokens < rules.capacity - rules.max_padding
    ]
    assert len(underfilled) <= -(-5 // rules.merged_tasks)


def test_uses_best_fit_and_emits_fullest_window(spark, path):
    lengths = [6, 7, 3, 8, 5, 4]
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    docs_df = documents(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    packed_df = pack_sequences(
        docs_df, path, 1, PackingConfig(10, open_windows=2, max_padding=10)
    )
    layout_df = packed_df.orderBy("sequence_id").select("pieces.doc_id")
    assert collect_rows(layout_df) == [([1, 2],), ([3],), ([0, 5],), ([4],)]


def test_handles_empty_input_and_rejects_invalid_config(spark, path):
    assert pack_sequences(documents(spark, []), path, 1).isEmpty()
    with pytest.raises(ValueError):
        PackingConfig(open_windows=0)


def test_job_has_correct_checksums_and_under_one_percent_padding(
    spark, sample_dir, path
):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    ids_by_doc = dict(encode_documents(path, rows))
    pieces = run_sequence_packing(spark, sample_dir).collect()
    for piece in pieces:
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
