"""Stream VByte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte stores the byte lengths of
four values, two bits each with the first value in the lowest bits, so decoding is a branchless
table lookup. See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression"
(2018).

Each list is zero-padded to a multiple of four values so it can be moved or decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sectorcast.llm import ragged

_VALUE_DTYPE = np.dtype("<u4")
# Lookup tables by control byte: the four values' lengths, and which of their 16 bytes are stored.
_VALUE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _VALUE_LENGTHS.sum(axis=1).astype(np.uint8)


def control_sizes(lengths: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list length."""
    return (lengths + 3) // 4


def encode(values: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list delimited by ``bounds``, returning its control bytes and data bytes."""
    lengths = np.diff(bounds)
    padded = np.insert(
        values.astype(_VALUE_DTYPE, copy=False), np.repeat(bounds[1:], -lengths % 4), 0
    )
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    control_bounds = ragged.lengths_to_bounds(control_sizes(lengths))
    data_bounds = ragged.lengths_to_bounds(
        ragged.sums(_DATA_BYTES.take(control), control_bounds)
    )
    return ragged.to_binary(control, control_bounds), ragged.to_binary(
        data, data_bounds
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode consecutive lists with the given ``lengths`` into a flat array."""
    byte_positions = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    control_bounds = ragged.lengths_to_bounds(control_sizes(lengths))
    if len(byte_positions) != len(data) or control_bounds[-1] != len(control):
        raise ValueError("the control bytes do not match the data")
    padded = np.zeros(4 * len(control), _VALUE_DTYPE)
    padded.view(np.uint8)[byte_positions] = data
    return np.delete(
        padded, ragged.concat_ranges(4 * control_bounds[:-1] + lengths, -lengths % 4)
    )
