"""64-bit hashes of all words of a column of texts, computed with numpy.

A word is a run of bytes other than white space (x20, x09 to x0D); A-Z count
as a-z. The hash of a word is a polynomial over its bytes, read as the
difference of two running sums, so a batch costs a few array passes however
many words it has. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(1 << n.bit_length(), base, dtype=np.uint64)  # callers with short runs need little memory
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null counts as empty."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def hash_words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts laid out by ``text_bytes``, and each text's first word.

    The second array has one entry more than there are texts: text ``i`` has
    the words from entry ``i`` to entry ``i + 1``.
    """
    if len(raw) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = (raw != 0x20) & (raw - np.uint8(0x09) > 0x0D - 0x09)  # smaller bytes wrap round
    filled = starts[:-1][starts[1:] > starts[:-1]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[filled] = inside[filled]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = starts[1:][starts[1:] > starts[:-1]] - 1
    closes[last] = inside[last]
    first, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * _powers_of("up", _BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * _powers_of("down", _INVERSE, len(raw))[first])
    return hashes, np.searchsorted(first, starts)


def blocks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``size`` bytes: first row, bytes, starts."""
    raw, starts = text_bytes(texts)
    row, n = 0, len(starts) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        end = min(end, n)
        yield row, raw[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end
