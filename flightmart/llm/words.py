"""Words of whole Arrow columns as 64-bit hashes, computed on the column's bytes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

# a random value per byte, the same for A-Z and a-z, and 0 for white space
_VALUE = np.random.Generator(np.random.PCG64(20160913)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_VALUE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, length: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2^64."""
    while len(_powers[base]) < length:
        known = _powers[base]
        _powers[base] = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return _powers[base][:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashed_words(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of the column: first row, row after the last, the hashes of their words, and where each row's begin.

    Words are separated by white space and A-Z counts as a-z.  The last array has one entry more than rows.  A
    slice has about ``most_bytes`` of text, or one longer text.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        part, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        begins = ~_SPACE[part]
        after_word = begins[:-1].copy()
        after_word[rows[(rows > 0) & (rows < len(part))] - 1] = False  # a text's first word follows no other
        begins[1:] &= ~after_word
        starts = np.flatnonzero(begins)
        if len(starts):
            sums = np.add.reduceat(_VALUE[part] * _power(_BASE, len(part)), starts)
            hashes = mixed(sums * _power(_INVERSE, len(part))[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield first, last, hashes, np.searchsorted(starts, rows)
        first = last
