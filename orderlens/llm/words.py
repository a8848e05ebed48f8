"""Words of whole text columns, as numpy arrays over Arrow's own buffers.

Tasks that look at every word of a corpus work on the UTF-8 bytes of an Arrow
column in blocks of a few megabytes, so their memory does not depend on the
batch size.  Documents are never cut: a longer document is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows ``first`` to ``last`` (exclusive) with their bytes and row offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and every row's first character; those beyond the basic plane become 0xFFFF."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts].astype(np.uint32)
    out = lead.copy()
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    two, three = np.flatnonzero((lead >= 0xC0) & (lead < 0xE0)), np.flatnonzero((lead >= 0xE0) & (lead < 0xF0))
    out[two] = (lead[two] & 0x1F) << 6 | padded[starts[two] + 1] & 0x3F
    out[three] = (lead[three] & 0x0F) << 12 | (padded[starts[three] + 1] & 0x3F) << 6 | padded[starts[three] + 2] & 0x3F
    out[lead >= 0xF0] = 0xFFFF
    return out.astype(np.uint16), np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE_SPACE):
    """Start and end byte of every maximal run without separators, and each row's first word number."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORWARD = _BACKWARD = np.zeros(0, np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, whatever its position: differences of a running sum."""
    global _FORWARD, _BACKWARD
    if len(_FORWARD) <= len(data):
        size = max(len(data) + 1, BLOCK_BYTES + 1)
        _FORWARD, _BACKWARD = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    running = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_CODES[data], _FORWARD[: len(data)], out=running[1:])
    np.cumsum(running, out=running)
    return mix((running[ends] - running[starts]) * _BACKWARD[starts])


# Lower-case letters of the basic plane, and numbers that are no decimal digits; 0 separates words.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() and not c.isdecimal() else 0 for i in range(1 << 16)], np.uint16)
_NO_LETTER = np.arange(1 << 16) == 0


def letter_words(column: pa.Array, least: int = 3) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of at least ``least`` letters, in any case, of consecutive rows ``first`` to ``last`` (exclusive).

    Yields with each block the words' hashes, their first and last places (exclusive) in code
    points of their row, and each row's first word number.
    """
    for first, last, data, offsets in text_blocks(column):
        points, rows = code_points(data, offsets)
        folded = _LETTERS[points]
        starts, ends, _ = word_spans(folded, rows, _NO_LETTER)
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        numbers = np.searchsorted(starts, rows)
        begins = np.repeat(rows[:-1], np.diff(numbers))
        hashes = span_hashes(np.ascontiguousarray(folded).view(np.uint8), 2 * starts, 2 * ends).view(np.int64)
        yield first, last, hashes, starts - begins, ends - begins, numbers
