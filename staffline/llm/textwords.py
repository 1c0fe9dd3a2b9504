"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Operators that look at every word of a corpus run inside ``mapInArrow`` tasks.
They read the UTF-8 bytes of a slice of rows where they lie, find word bounds
and a 64-bit hash per word with a few vector operations, and so never build a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text handled at once. A longer single text is handled alone.
SLICE_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FACTOR_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans, true in the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at white space (blank and tab to carriage return).
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, letters and all characters beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))[LOWER]


class _Powers:
    """Powers of the hash factor and of its inverse modulo 2**64, kept for
    slices of the usual size."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(self.up):
            return self.up[:n], self.down[:n]
        up = np.full(n, _FACTOR, np.uint64)
        down = np.full(n, _FACTOR_INVERSE, np.uint64)
        up[0] = down[0] = 1
        up, down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            self.up, self.down = up, down
        return up, down


_POWERS = _Powers()


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every span; equal spans have
    equal hashes wherever they lie."""
    up, down = _POWERS.get(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of a slice of texts, in text order."""

    buffer: np.ndarray   # bytes of the texts
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # index of each text's first word; one more than texts
    hashes: np.ndarray   # 64-bit hash of each word, A-Z as a-z


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffer(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1
            high = min(max(high, low + 1), batch.num_rows)
            yield batch.slice(low, high - low)
            low = high


def word_bounds(buffer: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``keep`` bytes within each text."""
    inside = np.zeros(len(buffer) + 1, bool)
    inside[:-1] = keep[buffer]
    edge = np.empty(len(buffer) + 1, bool)
    edge[0] = inside[0]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:])
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[::2], bounds[1::2]
    # A run that goes on over the end of a text is two words.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(buffer))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends


def split_words(texts: pa.Array, keep: np.ndarray) -> Words:
    """Words of each text: maximal runs of the bytes in ``keep``."""
    buffer, offsets = text_buffer(texts)
    starts, ends = word_bounds(buffer, offsets, keep)
    hashes = span_hashes(_BYTE_CODES[buffer], starts, ends)
    return Words(buffer, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words (windows over a text's end
    included; callers leave those out)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _FACTOR
        out += hashes[k:k + n]
    return mixed(out)


def map_texts(df, text: str, fields: list, work: Callable, max_bytes: int = SLICE_BYTES,
              carried: Sequence[str] | None = None):
    """Add columns that ``work`` makes from column ``text``.

    Returns ``row`` (a struct of the ``carried`` columns of ``df``, by default all, whatever their names)
    and ``fields``; ``work`` gets an Arrow array of texts and returns one Arrow
    array or list per field. Rows stay in their partitions.
    """
    row = F.struct(*[df[f"`{c}`"] for c in carried or df.columns])
    frame = df.select(row.alias("row"), df[f"`{text}`"].alias("text"))
    schema = StructType([frame.schema["row"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for part in slices(batches, "text", max_bytes):
            types = types or [to_arrow_type(f.dataType) for f in fields]
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(part.column("text")), types)]
            yield pa.RecordBatch.from_arrays([part.column("row"), *made], names=schema.names)

    return frame.mapInArrow(run, schema)
