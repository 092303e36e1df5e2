"""Words of many texts as arrays, for operators that compute over batches of text in numpy.

Texts are taken from Arrow as one run of UTF-8 bytes, so a step over all words of a batch is
a few array operations and no Python object per word. Batches are cut by size, whole texts
each, to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Which bytes belong to words: everything but blanks, or letters, digits and non-ASCII.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, bytes, bounds) of consecutive texts; null texts are empty.

    ``bytes[bounds[i]:bounds[i + 1]]`` is text ``first + i``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text) of all words, maximal runs of ``in_word`` bytes within a text."""
    if not len(data):
        return (np.empty(0, np.int64),) * 3
    mask = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    after = np.concatenate(([False], mask[:-1]))
    starts = np.flatnonzero(mask & (~after | first[:-1]))
    before = np.concatenate((mask[1:], [False]))
    ends = np.flatnonzero(mask & (~before | first[1:])) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal spans hash alike, wherever they stand."""
    base = 0x9E3779B97F4A7C15
    size = 1 << max(len(data), SLICE_BYTES).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, base)[:len(data)], out=sums[1:])
    # Dividing by the power of the start makes the polynomial relative to the span.
    return mixed((sums[ends] - sums[starts]) * _powers(size, pow(base, -1, 1 << 64))[starts])


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...], bits: int):
    """(bucket, word) of every run of ``sizes`` bytes within a word and of every whole word.

    A run that begins the word differs from the same run further on.
    Yields one pair of arrays for each size, then one for the words; buckets have ``bits`` bits.
    """
    word = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.arange(len(word)) + np.repeat(starts - np.concatenate(([0], np.cumsum(ends - starts)[:-1])), ends - starts)
    left = np.repeat(ends, ends - starts) - at
    shift = np.uint64(64 - bits)
    for size in sizes:
        fits = left >= size
        first = at[fits]
        h = np.uint64(2 * size) + (first == starts[word[fits]]).astype(np.uint64)
        for i in range(size):
            h = (h ^ data[first + i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        yield ((h * np.uint64(0xD6E8FEB86659FD93)) >> shift).astype(np.int64), word[fits]
    yield (hash_spans(data, starts, ends) >> shift).astype(np.int64), np.arange(len(starts))


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, the first bytes of all first, so that their zeros take no room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that ``packed`` made ``data`` of."""
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()
