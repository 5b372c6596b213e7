"""Tokenization with a ``tokenizers`` file, cached so that a worker encodes each distinct word once.

BPE tokenizers pre-tokenize text with a regex and never merge across the resulting boundaries.
Splitting a text where that regex is guaranteed to split therefore leaves the token ids unchanged,
and the pieces repeat often enough for a cache hit rate of about 90%. Tokenizers with other
pre-tokenization rules fall back to encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sectorcast.llm import ragged

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks contain more duplicate pieces, which reduces cache lookups.
CHUNK_BYTES = 2 << 20

# Each cache entry takes about 150 bytes.
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 40

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# Letters that are unchanged by normalization and lowercased consistently across libraries.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

# The normalizers and pre-tokenizers for which splitting with ``_find_split_points`` is safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_FOLDING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPLITTABLE_CONFIGS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _FOLDING_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]

# Lead bytes of characters that cannot be whitespace. In UTF-8, all non-ASCII whitespace starts
# with C2, E1, E2 or E3.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_PUNCTUATION = bytes(byte in b'.,!?;:)"#$%&*' for byte in range(256))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 continuation bytes of the letters from À to ÿ, whose lead byte is C3.
_IS_ACCENTED_LETTER = np.array(
    [byte >> 6 == 2 and chr(byte + 0x40).isalpha() for byte in range(256)]
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class BroadcastEncoder:
    """Broadcasts a fixed-size tokenizer file, so executors do not need a local copy.

    Each Python worker stores its encoder in its copy of the broadcast value. The cache is therefore
    shared by all of the worker's tasks in a stage, and is released with the broadcast.
    """

    def __init__(
        self, spark: SparkSession, path: str, cached_pieces: int = _MAX_CACHED_PIECES
    ) -> None:
        self._cached_pieces = cached_pieces
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def highest_id(self) -> int:
        """Return the maximum token id in the vocabulary."""
        return max(
            Tokenizer.from_str(self._shared.value["definition"]).get_vocab().values()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` with this worker's encoder. See ``Encoder.encode``."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], self._cached_pieces
            )
        return worker_state["encoder"].encode(texts, end_id)


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(
        self, definition: str, cached_pieces: int = _MAX_CACHED_PIECES
    ) -> None:
        self._cuttable = _is_splittable(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._folds_case = self._tokenizer.normalizer is not None
        self._cached_pieces = cached_pieces
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._cuttable:
            ids, bounds = self._by_piece(texts)
        else:
            packed = pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
            ids, bounds = ragged.from_binary(packed, TOKEN_ID_DTYPE)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Evict the newest entries first, since pieces first seen late tend to be the rarest.
        while len(self._cache) > self._cached_pieces:
            self._cache.popitem()
        data, offsets = ragged.from_binary(texts)
        split_points = _find_split_points(data, offsets)
        pieces = ragged.to_binary(data, split_points).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        piece_ids = list(map(self._cache.get, distinct_pieces))
        for index in [index for index, ids in enumerate(piece_ids) if ids is None]:
            piece = distinct_pieces[index]
            piece_ids[index] = self._encode_piece(piece)
            if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                self._cache[piece] = piece_ids[index]
        packed = pa.array(piece_ids, pa.binary()).take(pieces.indices)
        ids, bounds = ragged.from_binary(packed, TOKEN_ID_DTYPE)
        return ids, bounds[np.searchsorted(split_points, offsets)]

    def _encode_piece(self, piece: bytes) -> bytes:
        """Encode one piece. Plain words skip pre-tokenization, which is about 3x faster."""
        text = piece.decode(errors="replace")
        if not _PLAIN_WORD_PATTERN.fullmatch(text):
            return self._encode_text(text)
        if self._folds_case:
            piece = text.lstrip().lower().encode()
        byte_level_text, _ = codecs.charmap_decode(piece, "strict", _BYTE_CHARACTERS)
        return array(
            "I", [token.id for token in self._merge(byte_level_text)]
        ).tobytes()

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _is_splittable(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        data = np.frombuffer(token["content"].encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            not is_context_sensitive
            and len(_find_split_points(data, np.array([0, len(data)]))) == 2
        )

    config = (definition["normalizer"], definition["pre_tokenizer"])
    return config in _SPLITTABLE_CONFIGS and all(
        map(is_split_safe, definition["added_tokens"])
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of piece boundaries: between texts, before the last space or newline
    preceding a word, after such a newline, and between a Latin letter and a punctuation mark.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace = whitespace[
        _IS_VISIBLE[data[whitespace + 1]] & ~is_split[whitespace + 1]
    ]
    is_split[whitespace] = True
    is_split[whitespace[data[whitespace] == ord("\n")] + 1] = True
    punctuation = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 2
    )
    prev_byte = data[punctuation - 1]
    has_c3_lead = data[punctuation - 2] == 0xC3
    is_split[
        punctuation[
            _IS_ASCII_LETTER[prev_byte] | (has_c3_lead & _IS_ACCENTED_LETTER[prev_byte])
        ]
    ] = True
    return np.flatnonzero(is_split)
