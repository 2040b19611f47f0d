"""Vectorised word reading over Arrow text columns.

Words are found and hashed with a few NumPy passes over the UTF-8 bytes of a
whole slice of documents, so no Python object is made per word. Slices hold
about ``SLICE_BYTES`` of text; a longer document forms a slice of its own, so
memory follows the longest document and not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
# Odd multipliers for polynomial hashes modulo 2**64; any odd number works.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Everything but ASCII white space; and letters, digits and all non-ASCII characters.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of a slice of texts, in order: text index, 64-bit hash, and byte span within ``data``."""

    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64, for i below size."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, max(SLICE_BYTES, 1 << int(length).bit_length()))


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of texts that hold about ``size`` bytes each."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its offsets; nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def read_words(texts: pa.Array, member: np.ndarray, lower: bool) -> Words:
    """Maximal runs of the bytes in ``member``, hashed after lower-casing A-Z if asked."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]  # a word never runs over from one text into the next
    begins[first] = inside[1:-1][first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = powers(BYTE_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(lower)[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.searchsorted(starts, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(bounds)), hashes, starts, ends, bounds, data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, boundaries between texts ignored."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    power, inverse = powers(WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[: len(hashes) - width + 1])
