"""Find and remove benchmark text in training documents.

The benchmark's windows of consecutive words are hashed into a table that all
executors get. Every window of every document is looked up there, and each hit
is compared word by word before it counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from staffline.llm.textwords import LOWER, WORD_BYTES, Words, map_texts, split_words, window_hashes

WINDOW_WORDS = 10
# Benchmark text in one table for the executors. A larger benchmark is taken in
# several parts of about this size, and the documents are scanned for each.
PART_BYTES = 16 << 20
_FILTER_BITS = 20

_NORMAL = np.where(WORD_BYTES, LOWER, 32).astype(np.uint8).tobytes()


@dataclass
class Windows:
    """Windows of one number of words: sorted hashes, and for each the words
    and the items that hold it. ``maybe`` is false for most other hashes."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    maybe: np.ndarray


def _span_words(words: Words, first: int, last: int) -> bytes:
    span = words.buffer[words.starts[first]:words.ends[last]].tobytes()
    return b" ".join(span.translate(_NORMAL).split())


def item_windows(items: pa.Table, size: int) -> list[Windows]:
    """Windows of ``size`` words of each text; a shorter text is one window."""
    words = split_words(items["text"].combine_chunks(), WORD_BYTES)
    found: dict[int, dict[int, tuple[bytes, set]]] = {}
    for k, item in enumerate(items["item_id"].to_pylist()):
        low, high = int(words.first[k]), int(words.first[k + 1])
        n = min(size, high - low)
        if n == 0:
            continue
        group = found.setdefault(n, {})
        for at, h in enumerate(window_hashes(words.hashes[low:high], n).tolist(), low):
            group.setdefault(h, (_span_words(words, at, at + n - 1), set()))[1].add(item)
    out = []
    for n, group in sorted(found.items()):
        hashes = np.array(sorted(group), np.uint64)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
        rows = [group[int(h)] for h in hashes]
        out.append(Windows(n, hashes, [x[0] for x in rows],
                           [sorted(i for i in x[1] if i is not None) for x in rows], maybe))
    return out


def scan(texts: pa.Array, windows: list[Windows]) -> list:
    """Per text: number of words, the spans of hit words (from, to), and the items hit."""
    words = split_words(texts, WORD_BYTES)
    n = len(words.starts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    change = np.zeros(n + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for w in windows:
        hashes = window_hashes(words.hashes, w.size)
        at = np.flatnonzero(w.maybe[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        at = at[text_of[at] == text_of[at + w.size - 1]]
        place = np.minimum(np.searchsorted(w.hashes, hashes[at]), len(w.hashes) - 1)
        same = w.hashes[place] == hashes[at]
        for k, p in zip(at[same].tolist(), place[same].tolist()):
            if _span_words(words, k, k + w.size - 1) == w.words[p]:
                change[k] += 1
                change[k + w.size] -= 1
                items[text_of[k]].update(w.items[p])
    hit = np.zeros(n + 1, np.int64)
    hit[:-1] = np.cumsum(change[:-1]) > 0
    step = np.diff(hit, prepend=0)
    # A span never runs over the end of a text.
    border = words.first[1:-1]
    border = np.unique(border[(border > 0) & (border < n)])
    border = border[(hit[border] == 1) & (hit[border - 1] == 1)]
    first = np.sort(np.append(np.flatnonzero(step == 1), border))
    last = np.sort(np.append(np.flatnonzero(step == -1), border))
    spans: list[list[list[int]]] = [[] for _ in range(len(texts))]
    for a, b in zip(first.tolist(), last.tolist()):
        k = int(text_of[a])
        base = int(words.first[k])
        spans[k].append([a - base, b - base])
    return [np.diff(words.first), spans, [sorted(x) for x in items]]


def _parts(benchmark: DataFrame, part_bytes: int) -> list[pa.Table]:
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    return [rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow() for k in range(parts)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark windows in every document.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z as
    a-z. Returns ``row`` (the document's own columns), n_words, spans (hit
    words as [from, to) word numbers, one list per part of the benchmark) and
    items (ids of items with a hit). Null and empty texts have no words; null
    and empty items have no windows; repeated rows are each judged. Items
    without an id hit words but aren't listed.
    """
    fields = [StructField("n_words", LongType()), StructField("spans", ArrayType(ArrayType(LongType()))),
              StructField("items", ArrayType(StringType()))]
    out = None
    for part in _parts(benchmark, part_bytes):
        table = docs.sparkSession.sparkContext.broadcast(item_windows(part, size))
        work = lambda texts, table=table: scan(texts, table.value)
        if out is None:
            out = map_texts(docs, "text", fields, work)
        else:
            more = map_texts(out.select("*", F.col("row.text").alias("text")), "text", fields, work)
            out = more.select("row.row", "n_words", F.concat("row.spans", "spans").alias("spans"),
                              F.array_union("row.items", "items").alias("items"))
    return out


def hit_words(spans):
    """Number of words in any of the spans."""
    numbers = F.flatten(F.transform(spans, lambda s: F.sequence(s[0], s[1] - 1)))
    return F.size(F.array_distinct(numbers)).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any benchmark window),
    n_items, items_sha256 (of the sorted item ids, comma-joined) and
    contaminated."""
    items = F.array_sort("items")
    return (benchmark_hits(docs.select("doc_id", "text"), benchmark, size, part_bytes)
            .select("row.doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return benchmark_hits(docs, benchmark, size).where(F.size("spans") == 0).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    return contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
