"""Words and word shingles of whole batches of texts as 64-bit numbers, in numpy.

Words are runs of characters other than the six ASCII white-space characters, with A-Z lower
cased. Everything works on the UTF-8 bytes of an Arrow string column, so no Python string is
made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
#: Longer words are hashed one by one.
_LONG_WORD = 64
#: Bytes of text worked on at once.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


# A number for each byte (in _LETTERS the same for A-Z and a-z) and an odd factor for each place in a word.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _A)
_LETTERS = _EXACT.copy()
_LETTERS[65:91] = _LETTERS[97:123]
_PLACES = mix(np.arange(1001, 1001 + _LONG_WORD, dtype=np.uint64) * _A) | np.uint64(1)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows with about SLICE_BYTES; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, content[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE, lower: bool = True,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and hash of every word of a slice.

    ``breaks`` marks the bytes that part words; with ``lower`` off, A-Z and a-z differ.
    """
    inside = ~breaks[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    if not len(starts):
        return starts, lengths, np.zeros(0, np.uint64)
    # The letters of all words side by side, each with its place in its word.
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    letters = _LETTERS if lower else _EXACT
    hashes = np.add.reduceat(letters[data[inside]] * _PLACES[place & (_LONG_WORD - 1)], ends - lengths)
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        word = word.lower() if lower else word
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return starts, lengths, mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice and, per text, where its words start (one more entry at the end)."""
    starts, _, hashes = words_of(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text.

    A shingle is ``width`` words in a row; a text with fewer words has one shingle, its whole
    word sequence, and a text without words has none.
    """
    for first, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        rolled = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for k in range(width):
            rolled = mix(rolled * _A + words[k:k + len(rolled)])
        for i in range(len(offsets) - 1):
            a, b = int(bounds[i]), int(bounds[i + 1])
            if b - a >= width:
                yield first + i, np.unique(rolled[a:b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole * _A + words[k:k + 1])
                yield first + i, whole
            else:
                yield first + i, np.zeros(0, np.uint64)
