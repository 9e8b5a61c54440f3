"""64-bit hashes of words and word windows, computed with numpy over whole Arrow text columns.

Words are runs of bytes other than space and \\x09-\\x0D, with A-Z lower-cased.  A word's hash is a polynomial
over its bytes, read off one running sum per slice, so no Python object is made per word.  Slices hold
about :data:`SLICE_BYTES` of whole documents, which bounds memory whatever the batch size; only a single
longer document makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW_FACTORS = _random.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive documents: ``hashes[bounds[i]:bounds[i + 1]]`` belong to document ``first + i``.

    Word ``j`` is ``text[starts[j]:ends[j]]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _powers[name] = table
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a NULL row has no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES, most_rows: int = 1 << 14) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each (one row at least, ``most_rows`` at most)."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, rows, row + most_rows)
        yield row, end
        row = end


def hashed_words(column: pa.Array, between: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """The word hashes of every text of a string column, slice by slice; ``between`` marks bytes outside words."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        text = data[offsets[first]:offsets[last]]
        rows = offsets[first:last + 1] - offsets[first]
        if not len(text):
            none = np.zeros(0, np.int64)
            yield Words(first, none.view(np.uint64), np.zeros(last - first + 1, np.int64), text, none, none)
            continue
        inside = ~between[text]
        before = np.concatenate(([False], inside[:-1]))
        before[rows[:-1][rows[:-1] < len(text)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False]))
        after[rows[1:][rows[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[text] * _power_table("up", _BASE, len(text))[:len(text)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _power_table("down", _BASE_INVERSE, len(text))[starts]
        yield Words(first, mix(hashes), np.searchsorted(starts, rows), text, starts, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive words (none if there are fewer)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total += words[place:place + count] * _WINDOW_FACTORS[place]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    for words in hashed_words(column):
        windows = window_hashes(words.hashes, width)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= width:
                yield np.unique(windows[start:end - width + 1])
            else:
                yield window_hashes(words.hashes[start:end], end - start) if end > start else windows[:0]
