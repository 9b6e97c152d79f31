"""Word and n-gram hashes of whole columns of text, computed with numpy.

Inside a task, texts arrive as Arrow batches: one byte buffer and the offsets
of each text.  The functions here find and hash every word of such a batch at
once, so no Python loop runs over words.  Hashes have 64 bits; words that share
one are taken for the same word (about one pair in 10^19).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)       # odd, so it has an inverse modulo 2^64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_CHUNK = 1 << 16                                # bytes hashed at a time, small enough for caches
_BYTE_CODES = np.random.Generator(np.random.PCG64(20250101)).integers(1, 1 << 63, 256, np.uint64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words: all but ASCII white space, and letters, digits and non-ASCII.
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
WORD_CHARS = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Each byte with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[LOWER]


class Words(NamedTuple):
    """Words of a batch in text order; those of text i are first[i]:first[i + 1]."""

    hashes: np.ndarray   # uint64
    first: np.ndarray    # int64, one more than texts
    starts: np.ndarray   # int64 byte positions in the batch's buffer
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """A hash for each byte span; spans are in order and do not overlap.

    A prefix sum of byte codes times powers of a step gives every span's
    polynomial by one subtraction.  Works in chunks, so memory stays small.
    """
    codes = _LOWER_CODES if fold_case else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    at = 0
    powers = back = np.ones(1, np.uint64)
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + _CHUNK, "right")))
        part = data[base:ends[stop - 1]]
        if len(powers) < len(part) + 1:
            steps = np.full(len(part) + 1, _STEP)
            steps[0] = 1
            powers = np.multiply.accumulate(steps)
            steps[1:] = _BACK
            back = np.multiply.accumulate(steps)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[:len(part)], out=sums[1:])
        s, e = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = (sums[e] - sums[s]) * back[s]
        at = stop
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Byte spans of each text's words, without hashes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True                                    # a word never crosses two texts
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    return Words(np.zeros(0, np.uint64), np.searchsorted(starts, offsets), starts, ends)


def hash_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """All words of a batch, with A-Z lower-cased."""
    data, offsets = buffer_of(texts)
    found = word_spans(data, offsets, word_bytes)
    return found._replace(hashes=span_hashes(data, found.starts, found.ends))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each run of n words; the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    total, weight = np.full(len(words) - n + 1, np.uint64(n)), 1
    for k in range(n):
        weight = weight * int(_STEP) % (1 << 64)
        total += words[k:len(words) - n + 1 + k] * np.uint64(weight)
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text (a longer text stands alone)."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text modulo a divisor; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(-1))


def ragged(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one numpy array for each row."""
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark holds."""
    return np.ascontiguousarray(x).view(np.int64)
