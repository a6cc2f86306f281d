"""Vectorised views of text columns: words, spans, hashes and per-document counts.

Arrow hands a string column over as one byte buffer plus offsets. The helpers
here work on that buffer directly with numpy, in chunks of a few megabytes, so
that memory stays bounded whatever the batch size and no Python loop runs per
word. A NULL text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 2 << 20
CHUNK_ROW_BITS = 16

# Bytes of words [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z; 0 elsewhere.
LOWER_WORD_BYTES = np.zeros(256, np.uint8)
for _lo, _hi in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    LOWER_WORD_BYTES[_lo:_hi] = np.arange(_lo, _hi)
LOWER_WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)

# Bytes of words [^\x20\x09-\x0D]+, unchanged.
NON_SPACE_BYTES = np.ones(256, bool)
NON_SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2**64."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 2), _BASE if which == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(units: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a sequence, from which any span's hash follows."""
    out = np.zeros(len(units) + 1, np.uint64)
    np.cumsum((units.astype(np.uint64) + np.uint64(1)) * _power("up", len(units)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal spans have equal hashes anywhere."""
    return mix((prefix[ends] - prefix[starts]) * _power("down", len(prefix))[starts])


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``limit`` bytes and under 2**``CHUNK_ROW_BITS`` rows; no row is split."""
    data, offsets = buffers(column)
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        hi = min(hi, lo + (1 << CHUNK_ROW_BITS) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true flags that stay within one row."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = offsets[(offsets > 0) & (offsets < len(inside))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[cut] = inside[cut]
    last[:-1] &= ~inside[1:]
    last[cut - 1] = inside[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def row_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For sorted span starts, where each row's spans begin (one more entry than rows)."""
    return np.searchsorted(starts, offsets)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range; 0 for empty rows."""
    running = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row number of every span, from the rows' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of a row, and each row's bounds."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = h * np.uint64(_BASE) + words[i : i + n]
    fits = np.arange(n) + width <= np.repeat(bounds[1:], np.diff(bounds))[:n]
    kept = np.zeros(len(words) + 1, np.int64)
    np.cumsum(fits, out=kept[1 : n + 1])
    kept[n + 1 :] = kept[n]
    return mix(h[fits]), kept[bounds]


def lower_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased letter-and-digit words, and each row's bounds."""
    low = LOWER_WORD_BYTES[data]
    starts, ends = spans(low != 0, offsets)
    return span_hashes(prefix_hashes(low), starts, ends), row_bounds(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the newline-separated lines, and each row's bounds; an empty row has one line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    bounds = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    ends = np.empty(len(starts), np.int64)
    ends[bounds[1:] - 1] = offsets[1:]
    inner = np.ones(len(starts), bool)
    inner[bounds[1:] - 1] = False
    ends[inner] = breaks
    return starts, ends, bounds


def unused_names(table: DataFrame, *stems: str) -> list[str]:
    """Column names that the table does not have yet."""
    taken, out = {c.lower() for c in table.columns}, []
    for name in stems:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def with_fields(docs: DataFrame, record: Column, names: list[str]) -> DataFrame:
    """Append a struct's fields as columns; they replace input columns of the same name."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"_in.`{c}`") for c in docs.columns if c.lower() not in taken]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_in"), record.alias("_made"))
    return packed.select(*kept, *[F.col(f"_made.{n}").alias(n) for n in names])


def input_text(docs: DataFrame) -> Column:
    """The text column as a string; NULL when the table has another type there."""
    return F.col("text").cast(T.StringType())
