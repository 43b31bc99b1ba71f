"""Word hashes of whole Arrow string columns, computed on their byte buffers.

Words are runs of bytes other than space and 0x09-0x0D.  A word's hash is a
polynomial over random 64-bit codes of its bytes, so one running sum over a
buffer gives the hashes of all its words without a loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18  # bytes hashed at once; the arrays then fit the processor's cache
BATCH = 1 << 22  # bytes of text per slice of rows

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers 0 to ``length - 1`` of ``base`` modulo 2**64, grown by doubling and kept up to a few segments."""
    have = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(have) < length:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    if len(have) <= 8 * SEGMENT:
        _powers[base] = have
    return have[:length]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = BATCH) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a string column with at most about ``size`` bytes, or one longer text.

    Yields first row, row after the last, the UTF-8 bytes, and the rows'
    offsets in them.  A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more entry than texts).

    ``lower`` treats A-Z as a-z.
    """
    codes = _LOWER_CODES if lower else _CODES
    inner = offsets[1:-1]
    hashes, starts_at = [], []
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data):  # go on to the next white space
            gap = SPACE[data[end : end + 4096]]
            if gap.any():
                end += int(gap.argmax())
                break
            end = min(end + 4096, len(data))
        part = data[at:end]
        word = np.zeros(len(part) + 2, dtype=bool)
        np.logical_not(SPACE[part], out=word[1:-1])
        begins = word[1:] & ~word[:-1]
        ends = word[:-1] & ~word[1:]
        breaks = inner[np.searchsorted(inner, at) : np.searchsorted(inner, end)] - at
        breaks = breaks[word[breaks] & word[breaks + 1]] if len(breaks) else breaks
        begins[breaks] = ends[breaks] = True  # texts may meet without white space between
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * _power_table(_BASE, len(part)), out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[begins]) * _power_table(_BASE_INVERSE, len(part) + 1)[begins]))
        starts_at.append(begins + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; empty if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count] * _GRAM[0]
    for i in range(1, size):
        total += words[i : i + count] * _GRAM[i]
    return mixed(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words.

    With fewer words the whole sequence is the one shingle; without words the
    set is empty.
    """
    if 0 < len(words) < size:
        return gram_hashes(words, len(words)) ^ _GRAM[-len(words)]
    return np.unique(gram_hashes(words, size))
