"""Vectorized word splitting, hashing and counting for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from sectorcast.llm import ragged

_SPACE = ord(" ")
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_BUFFERED_WORDS = 400_000


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


NON_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words:
    """The words in a batch of texts, with A-Z lowercased. Only ASCII characters act as separators.

    ``data`` holds all words as UTF-8, each followed by one space. Word ``i`` begins at byte offset
    ``starts[i]``, and text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = NON_SPACE) -> None:
        raw, offsets = ragged.from_binary(texts)
        delimited = np.insert(raw, offsets[1:], _SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = normalized != _SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        self._joined = normalized[is_word_byte | is_word_end].tobytes()
        self.data = np.frombuffer(self._joined, np.uint8)
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.bounds = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        self.counts = np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of every shingle of ``width`` words.

        A non-empty text with fewer than ``width`` words produces one shorter shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx = ragged.parent_indices(shingle_counts)
        return (
            text_idx,
            ragged.concat_ranges(self.bounds[:-1], shingle_counts),
            np.minimum(self.counts, width)[text_idx],
        )

    def phrases(
        self, first_word: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the given n-grams, with their words joined by single spaces."""
        starts = self.starts[first_word]
        ends = self.starts[first_word + length] - 1
        return map(
            self._joined.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )

    def identify(self, first_word: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Assign dense zero-based ids to n-grams. Two n-grams share an id only if they are equal."""
        vocabulary, word_ids = self.dictionary()
        ngram_ids = np.zeros(len(first_word), np.int64)
        for offset in range(length.max(initial=0)):
            next_word_ids = np.where(
                offset < length, word_ids.take(first_word + offset, mode="clip") + 1, 0
            )
            _, ngram_ids = np.unique(
                ngram_ids * (len(vocabulary) + 1) + next_word_ids, return_inverse=True
            )
        return ngram_ids

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as a binary array, and each word's index into that array."""
        encoded = ragged.to_binary(self.data, self.starts).dictionary_encode()
        delimited, bounds = ragged.from_binary(encoded.dictionary)
        vocabulary = ragged.to_binary(
            delimited[delimited != _SPACE], bounds - np.arange(len(bounds))
        )
        return vocabulary, encoded.indices.to_numpy()


class PhraseHasher:
    """Computes a 64-bit polynomial hash of any word n-gram in constant time."""

    def __init__(self, words: Words) -> None:
        size = len(words.data)
        powers = np.full(size + 1, _HASH_BASE, np.uint64)
        np.cumprod(powers, out=powers)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(powers[:-1], words.data, out=prefix_sums[1:])
        self._before = np.cumsum(prefix_sums, out=prefix_sums)[words.starts]
        # Dividing by the power at an n-gram's start offset makes its hash position-independent.
        self._unshift = powers[size - words.starts] * np.uint64(
            pow(_HASH_BASE, -size, 1 << 64)
        )

    def __call__(self, first_word: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (
            self._before[first_word + length] - self._before[first_word]
        ) * self._unshift[first_word]


def combine_counts(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]],
    held: int = _MAX_BUFFERED_WORDS,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within a task, yielding batches of ``word`` and ``count``.

    At most about ``held`` words are buffered in memory, so a word can appear in multiple batches.
    """
    buffer: list[tuple[pa.Array, np.ndarray]] = []
    for part in partial_counts:
        buffer.append(part)
        if sum(len(words) for words, _ in buffer) > held:
            buffer = [_sum_counts(buffer)]
            if len(buffer[0][0]) > held * 0.7:
                yield pa.record_batch(list(buffer.pop()), ["word", "count"])
    if buffer:
        yield pa.record_batch(list(_sum_counts(buffer)), ["word", "count"])


def _sum_counts(
    parts: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    words, counts = zip(*parts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals.astype(np.int64)
