"""Words of texts, as SQL patterns and as NumPy arrays over Arrow batches.

A word is a longest run of bytes other than the space and the control characters
tab to carriage return.  The array functions work on whole texts, a slice of rows
at a time, so their memory follows ``SLICE_BYTES`` and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SEPARATOR = r"[\x20\x09-\x0D]+"
SEPARATORS = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs that run inside hand texts to Python at most ``rows`` at a time, which bounds an executor's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(_INVERSE)


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums of the bytes, from which ``span_hashes`` reads any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(data):
        np.cumsum(_VALUES[fold_case][data] * _powers(_room(len(data)))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes wherever they lie."""
    inverse = _powers(_room(len(sums)))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _room(size: int) -> int:
    return max(2 * SLICE_BYTES, 1 << int(size).bit_length())


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    ``offsets`` has one entry more than there are rows.  Null texts count as empty.
    A text longer than the limit makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    binary = texts.fill_null("").cast(pa.large_binary())
    _, where, held = binary.buffers()
    offsets = np.frombuffer(where, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(binary):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(binary))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word of a slice, in order."""
    inside = ~_SEPARATOR[data]
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = inside
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[:-1] = inside
    goes_on[offsets] = False
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """An Arrow array of lists, ``counts`` long, over the given values."""
    ends = np.concatenate(([0], np.cumsum(counts)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
