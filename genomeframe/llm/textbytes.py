"""Scanning the UTF-8 bytes of many texts at once inside a task.

Texts of an Arrow batch lie in one byte buffer. These helpers find words and
hash them for the whole buffer with a fixed number of array operations, so a
task spends no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are scanned in runs of about this many bytes, which bounds the arrays.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240817)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    return binary_bytes(column.cast(pa.large_string()).cast(pa.large_binary()))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without NULLs and where each value begins."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8), starts


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, bytes, offsets within those bytes).

    A run holds up to ``limit`` bytes; a longer text makes a run of its own.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        own = offsets[row:end + 1]
        yield row, data[own[0]:own[-1]], own - own[0]
        row = end


def byte_codes(separators: bytes) -> np.ndarray:
    """A code for each byte value: 0 for separators, A-Z coded as a-z."""
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


# Words end at white space; symbols belong to the word they touch.
SPACE_CODES = byte_codes(b" \t\n\v\f\r")
# Words are runs of ASCII letters and digits and of all other characters.
ALNUM_CODES = byte_codes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                *range(0x7B, 0x80)]))


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, 64-bit hash and text number of every word, in order."""
    values = codes[data]
    inside = values != 0
    full = offsets[:-1][offsets[:-1] < offsets[1:]]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[full] = inside[full]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    codes = _PLACE_CODES[place & 4095]
    if place.max() > 4095:
        codes = codes * (mix((place >> 12).astype(np.uint64)) | np.uint64(1))
    hashes = mix(np.add.reduceat(values * codes, starts))
    return starts, hashes, np.searchsorted(offsets, starts, side="right") - 1


def word_hash(word: str, codes: np.ndarray) -> int:
    """The hash that :func:`words` gives to a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words(data, np.array([0, len(data)]), codes)[1][0])
