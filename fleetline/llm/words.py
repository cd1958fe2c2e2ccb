"""Whole Arrow columns of text as flat arrays of words and shingles.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  Words are known by a
64-bit hash of their UTF-8 bytes, so a batch of documents is one flat integer
array and all later steps are array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

#: Longer words are hashed one at a time, as the array loop takes eight bytes a step.
LONG_WORD = 512


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch: ``hashes[offsets[i]:offsets[i + 1]]`` belong to row i."""

    hashes: np.ndarray
    offsets: np.ndarray
    #: Byte range of each word in ``text`` and where each row's bytes begin.
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    text: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end and each row's offset; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``text``, or one row where that has more."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


def split_words(column: pa.Array | pa.ChunkedArray, in_word: np.ndarray = IN_WORD) -> Words:
    """Runs of the bytes that ``in_word`` marks; by default all but white space."""
    data, rows = text_bytes(column)
    text = np.zeros(len(data) + 8, np.uint8)
    text[: len(data)] = LOWER[data]
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = rows[:-1] < rows[1:]
    heads, tails = rows[:-1][filled], rows[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hash_words(text, starts, ends), np.searchsorted(starts, rows), starts, ends, rows, text)


def hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; ``text`` has eight spare bytes at its end."""
    eights = np.ndarray((len(text) - 7,), np.dtype("<u8"), text, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at, some = starts, slice(None)
    while len(at):
        part = eights[at]
        spare = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        part = (part << spare) >> spare
        hashes[some] = mix(hashes[some] ^ part)
        more = (left > 8) & (ends[some] - starts[some] <= LONG_WORD)
        at, left = at[more] + 8, left[more] - 8
        some = np.flatnonzero(more) if isinstance(some, slice) else some[more]
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = blake2b(text[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and each row's offset into them.

    A row with fewer words has its whole sequence as one shingle; a row without
    words has none.
    """
    counts = words.counts()
    total = len(words.hashes)
    runs = words.hashes
    whole = np.zeros(len(counts), np.uint64)
    for n in range(1, size + 1):
        if n > 1:
            longer = np.zeros(total, np.uint64)
            longer[: total - n + 1] = mix(
                runs[: total - n + 1] * np.uint64(0xA24BAED4963EE407) + words.hashes[n - 1 :]
            ) if total >= n else 0
            runs = longer
        short = counts == n
        if n < size and short.any():
            whole[short] = runs[words.offsets[:-1][short]]
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    row = np.repeat(np.arange(len(counts)), number)
    found = runs[words.offsets[row] + np.arange(offsets[-1]) - offsets[row]]
    few = (counts > 0) & (counts < size)
    found[offsets[:-1][few]] = whole[few]
    return found, offsets
