"""Words, shingles and small lookup tables shared by the document operators.

A word is a run of characters other than space, tab, newline, vertical tab, form
feed and carriage return. The column functions run inside Spark's own operators;
the array functions hash the words of a whole batch of texts at once with numpy,
for operators that work on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


def split_words(text: Column | str) -> Column:
    """The words of a text as an array; empty for a text without words, null for null."""
    return F.array_remove(F.split(text, GAP), "")


def lookup_side(df: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Marks a join side for broadcast only if a count shows at most ``max_rows`` rows; else joins as any table."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
#: Bytes that separate words: white space only, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 4096)
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts an Arrow string array into chunks of about a megabyte, always at text boundaries.

    Yields (first row, UTF-8 bytes, offsets of the chunk's texts within those bytes). Nulls are empty texts.
    """
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
               gaps: np.ndarray = SPACES, beginning: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a chunk: (hashes, start bytes, index of each text's first word).

    ``fold_case`` treats A-Z as a-z; ``gaps`` says which bytes separate words. With
    ``beginning``, only so many of a word's first bytes count. The third array has one entry more than there are texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~gaps[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    after = np.concatenate((solid[1:], [False]))
    starts = np.flatnonzero(solid & (~before | cut[:-1]))
    ends = np.flatnonzero(solid & (~after | cut[1:])) + 1
    if beginning:
        ends = np.minimum(ends, starts + beginning)
    powers, inverse = power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * powers[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words; of the whole sequence if it is shorter; none without words."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k : len(hashes) - width + 1 + k]
    return mix(out)
