"""Pack documents into training sequences of a fixed number of tokens.

Only the lengths decide what fits with what, and there are at most as many
lengths as a sequence has tokens. So the plan is made from the number of
pieces of each length, whatever the corpus's size, and says which ranks of
which length go into which sequences. The pieces themselves are numbered per
length and look up their place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.bytepieces import default_tokenizer, piece_table, strings
from staffline.llm.numbering import numbered
from staffline.llm.textwords import slices

SEQUENCE_TOKENS = 1024
END_ID = 2


def fill_one(left: np.ndarray, room: int) -> list[int]:
    """Lengths for one sequence by best-two-fit. ``left[n]`` pieces of length n
    are not yet packed.

    Take the longest piece that fits until none does. Then, if a gap is left,
    take the smallest piece out again and put two others in its place that
    fill the wider gap better.
    """
    taken: list[int] = []
    left = left.copy()
    gap = room
    while gap > 0:
        fits = np.flatnonzero(left[:gap + 1])
        if not len(fits):
            break
        size = int(fits[-1])
        times = min(int(left[size]), gap // size)
        taken += [size] * times
        left[size] -= times
        gap -= size * times
    if gap and len(taken) > 1:
        smallest = taken[-1]
        wide = gap + smallest
        sizes = np.flatnonzero(left[:wide])
        if len(sizes):
            # For each first piece the longest second one beside it.
            at = np.searchsorted(sizes, wide - sizes, "right") - 1
            same = (at >= 0) & (sizes[at] == sizes) & (left[sizes] < 2)
            at = np.where(same, at - 1, at)
            total = np.where(at >= 0, sizes + sizes[at], 0)
            best = int(np.argmax(total))
            if total[best] > smallest:
                taken[-1:] = sorted((int(sizes[best]), int(sizes[at[best]])), reverse=True)
    return taken


def plan(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n up to ``room``.

    Each row (length, first, last, sequence, offset, times) says: the pieces
    of this length numbered first to last go into consecutive sequences from
    ``sequence`` on, ``times`` of them side by side in each from ``offset`` on.
    The same filling repeats until a length runs short, so there are only a few
    rows per length.
    """
    left = np.zeros(room + 1, np.int64)
    for size, count in counts.items():
        left[size] = count
    used = np.zeros(room + 1, np.int64)
    rows = []
    sequence = 0
    while left.any():
        sizes, times = np.unique(fill_one(left, room), return_counts=True)
        repeats = int((left[sizes] // times).min())
        offset = 0
        for size, k in zip(sizes[::-1].tolist(), times[::-1].tolist()):
            first = int(used[size])
            rows.append((size, first, first + k * repeats - 1, sequence, offset, k))
            used[size] += k * repeats
            left[size] -= k * repeats
            offset += size * k
        sequence += repeats
    return rows


def pieces(docs: DataFrame, tokenizer: str, room: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Ids of every document and the end id, in pieces of at most ``room``; of a
    longer document the first piece takes what is left over."""
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * keep_ids
    schema = schema.replace("doc_id long", f"doc_id {docs.schema['doc_id'].dataType.simpleString()}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(tokenizer)
        for part in slices(batches, "text"):
            row, number, start, length, crc, kept = [], [], [], [], [], []
            for k, ids in enumerate(table.ids(strings(part.column("text")))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                low, n = 0, 0
                while low < len(ids):
                    high = low + ((len(ids) - low) % room or room)
                    row.append(k)
                    number.append(n)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(ids[low:high].tobytes()))
                    if keep_ids:
                        kept.append(ids[low:high].astype(np.int32))
                    low, n = high, n + 1
            made = [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                made, names = [*made, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(made, names=names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed(docs: DataFrame, tokenizer: str | None = None, room: int = SEQUENCE_TOKENS,
           end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    ids before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there, without gaps), and with
    ``keep_ids`` the ids. A null or empty text is one piece with the end id
    alone. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    numbers = numbered(pieces(docs, tokenizer or default_tokenizer(), room, end_id, keep_ids),
                       "length", "_rank", ["doc_id", "piece", "ids_crc32"])
    # At most one row per length.
    counts = {r["length"]: r["count"] for r in numbers.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan(counts, room), "_length int, _first long, _last long, _sequence long, _offset long, _times long")
    ahead = F.col("_rank") - F.col("_first")
    return (numbers.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                         & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("_sequence") + F.floor(ahead / F.col("_times"))).cast("long").alias("sequence_id"),
                    (F.col("_offset") + ahead % F.col("_times") * F.col("length")).cast("long").alias("offset"),
                    *(["ids"] if keep_ids else [])))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"))
