"""Test word splitting and cached tokenization against reference implementations."""

import json
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorcast.llm import ragged
from sectorcast.llm.tokenizing import Encoder
from sectorcast.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    PhraseHasher,
    Words,
    combine_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

FRAGMENTS = [
    *"aZéÉÿ×÷ßİΣЖж漢7.,!'\")*|-\n\r\t\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301\u0338\u200b",
    *[" ", " ", " ", "the", "'s", "'ll", "<|endoftext|>", "\N{CYCLONE}"],
]
text_lists = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)


@deterministic_settings
@given(text_lists)
def test_word_splitting_matches_reference_regexes(texts):
    patterns = {
        NON_SPACE: rb"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        expected = [re.findall(pattern, text.encode().lower()) for text in texts]
        words = Words(pa.array(["skipped", *texts])[1:], alphabet)
        vocabulary, indices = words.dictionary()
        assert vocabulary.take(indices).to_pylist() == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


def test_phrase_hashes_and_ids_match_only_for_equal_phrases():
    texts = [generate_prose(1, 3000), generate_prose(1, 500), "ta", "ta re"]
    words = Words(pa.array(texts))
    shifted_words = Words(pa.array(["ahead", *texts]))
    _, starts, lengths = words.shingles(3)
    phrases = list(words.phrases(starts, lengths))
    for keys in (PhraseHasher(words)(starts, lengths), words.identify(starts, lengths)):
        assert len(set(phrases)) == len(set(keys)) == len(set(zip(phrases, keys)))
    assert (
        PhraseHasher(words)(starts, lengths)
        == PhraseHasher(shifted_words)(starts + 1, lengths)
    ).all()


def test_combine_counts_preserves_totals_across_flushes():
    partial_counts = [
        Counter(generate_prose(seed, 400).encode().split()) for seed in range(9)
    ]
    batches = combine_counts(
        ((pa.array(p), np.array([*p.values()])) for p in partial_counts), held=500
    )
    batch_counts = [
        Counter(dict(zip(*batch.to_pydict().values()))) for batch in batches
    ]
    assert len(batch_counts) > 1 and sum(batch_counts, Counter()) == sum(
        partial_counts, Counter()
    )


def test_iter_chunks_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "def", "gh"]})
    chunks = list(ragged.iter_chunks([batch, batch[:0]], size=4))
    assert len(chunks) > 1 and pa.concat_batches(chunks).equals(batch)


@cache
def loaded(path):
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, cached_pieces=50), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@deterministic_settings
@given(texts=text_lists)
def test_cached_encoding_matches_reference_tokenizer(tokenizer_dir, name, texts):
    assert_same_ids(*loaded(f"{tokenizer_dir}/{name}"), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_at_split_boundaries(tokenizer_dir, name):
    characters = map(chr, [*range(0x600), *range(0x1680, 0x2100), 0x3000, 0xFEFF])
    texts = [f"a  {c}b\n\n{c} x{c}. {c}" for c in characters]
    assert_same_ids(*loaded(f"{tokenizer_dir}/{name}"), texts)


def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(tokenizer_dir):
    config = json.loads(
        Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(config)
    assert_same_ids(
        Encoder(modified_json),
        Tokenizer.from_str(modified_json),
        [generate_prose(1, 99), *EDGE_CASE_TEXTS[1:]],
    )
