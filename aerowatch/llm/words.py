"""Hash the words of many texts at once with numpy.

A text column arrives as one Arrow buffer of UTF-8 bytes. Word starts, owners
and 64-bit hashes are computed over that buffer, a megabyte at a time, so
the cost is some nanoseconds a byte and memory does not grow with the batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a single longer text makes a larger block.
BLOCK_BYTES = 1 << 20
# Rows whose bytes are copied out of an Arrow column at once.
SLICE_ROWS = 1 << 8
# Bytes for which powers of the base are kept; longer words are digested.
PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
# Inverse of BASE modulo 2**64, as BASE is odd.
INVERSE = pow(BASE, -1, 1 << 64)

# The bytes [\x20\x09-\x0D], which separate words.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


@cache
def byte_values(fold_case: bool = False) -> np.ndarray:
    """A value for every byte: 0 for white space, else its code plus one."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    values[list(SPACES)] = 0
    return values


@cache
def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE_BYTES + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as empty."""
    binary = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), ends


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """A column in short pieces, so that only one of them is copied at a time."""
    return (column.slice(at, SLICE_ROWS) for at in range(0, len(column), SLICE_ROWS))


def release_memory() -> None:
    """Return what freed Arrow batches held, which a reused worker would otherwise keep."""
    pa.default_memory_pool().release_unused()


def blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``BLOCK_BYTES`` of text each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def hash_words(data: np.ndarray, row_starts: np.ndarray, fold_case: bool = False
               ) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in ``data``; no word crosses a row start."""
    table = byte_values(fold_case)
    word = (table != 0)[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = row_starts[row_starts < len(data)]
    first[inner] = word[inner]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(starts, base + PIECE_BYTES, side="right"))
        end = starts[stop] if stop < len(starts) else len(data)
        if end - base > PIECE_BYTES and stop - at > 1:
            stop -= 1
            end = starts[stop]
        if end - base > PIECE_BYTES:  # one word, perhaps with much white space behind it
            gap = np.flatnonzero(~word[base:end])
            end = base + (gap[0] if len(gap) else end - base)
        values = table[data[base:end]]
        if len(values) > PIECE_BYTES:
            digest = hashlib.blake2b(values.astype(np.uint16).tobytes(), digest_size=8).digest()
            hashes[at] = int.from_bytes(digest, "little")
        else:
            values *= _powers(BASE)[:len(values)]
            places = starts[at:stop] - base
            hashes[at:stop] = np.add.reduceat(values, places) * _powers(INVERSE)[places]
        at = stop
    return starts, mix(hashes)


def rows_of_words(column: pa.Array, fold_case: bool = False
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: its bytes, row starts, word starts and word hashes."""
    for piece in slices(column):
        data, offsets = utf8(piece)
        for first, last in blocks(offsets):
            part = data[offsets[first]:offsets[last]]
            row_starts = offsets[first:last] - offsets[first]
            starts, hashes = hash_words(part, row_starts, fold_case)
            yield part, row_starts, starts, hashes
