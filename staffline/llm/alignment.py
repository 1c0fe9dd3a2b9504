"""Align the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE (a), the other one cuts texts into pieces (b).
Both see a text with a blank before it. Where a token of each ends at the same
byte, the two are linked and a group of tokens is complete.

A task walks many texts in lockstep: one array holds a pointer into each text's
a-tokens, another one into its b-tokens, and a step advances all of them. What
has reached its end leaves the arrays. A long text is walked in several lanes,
which start where both tokenizers surely start a token: at a blank after a
printable sign.

How often a pair of ids is linked needs the whole corpus, so links are stored
and read again. All executors get the counts of the most frequent pairs; those
of the others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField

from staffline.llm.bytepieces import PieceTable, default_tokenizer
from staffline.llm.stored import stored
from staffline.llm.textwords import map_texts, mixed, slices, span_hashes, text_buffer

FREQUENT_PAIRS = 1 << 20  # pairs of ids whose counts all executors get; others are joined
KNOWN_SEGMENTS = 1 << 18  # segments whose pieces a worker remembers
LANE_BYTES = 2048
TEXT_BYTES = 1 << 20      # text that is aligned at once

_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


class Pieces:
    """Pieces of whole texts from a sentencepiece model file.

    No piece of such a model goes on over a blank that follows another sign, so
    each segment (blanks and the signs after them) is cut by itself, and each
    distinct one once."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(k) for k in ids]
        self.bytes = [bytes([int(x[3:5], 16)]) if self.model.is_byte(k) else x.replace("▁", " ").encode()
                      for k, x in zip(ids, names)]
        self.sizes = np.array([len(x) for x in self.bytes])
        self.parted = not any(" " in x.replace("▁", " ").lstrip(" ") for x in names)
        self.known: dict[int, bytes] = {}

    def _encode(self, segment: bytes) -> bytes:
        """Pieces of a segment, which starts with the blank that the model adds
        itself; none if they don't spell the segment."""
        # The model adds no blank to nothing: a last single blank is a piece of its own.
        found = self.model.encode(segment[1:].decode()) if len(segment) > 1 else [self.model.piece_to_id("▁")]
        same = b"".join([self.bytes[k] for k in found]) == segment
        return np.array(found if same else [], np.int32).tobytes()

    def ids(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all texts, one after the other, and whether each text is spelled by its own."""
        start = np.zeros(len(buffer), bool)
        if self.parted:
            blank = buffer == 32
            start[1:] = blank[1:] & ~blank[:-1]
        start[offsets[:-1]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(buffer))
        keys, example, place = np.unique(span_hashes(_CODES[buffer], starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_SEGMENTS:
            self.known.clear()
        raw = buffer.tobytes()
        found = []
        for key, low, high in zip(keys.tolist(), starts[example].tolist(), ends[example].tolist()):
            own = self.known.get(key)
            if own is None:
                own = self._encode(raw[low:high])
                if high - low <= 64:
                    self.known[key] = own
            found.append(own)
        sizes = np.array([len(x) for x in found]) // 4
        flat, counts = spread(np.frombuffer(b"".join(found), np.int32), sizes, place)
        fine = np.add.reduceat(counts == 0, np.searchsorted(starts, offsets[:-1])) == 0
        return flat, fine


def spread(pool: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``pool`` (of lengths ``sizes``) that ``place`` names, in its order, and their lengths."""
    counts = sizes[place]
    skipped = (np.cumsum(sizes) - sizes)[place] - (np.cumsum(counts) - counts)
    return pool[np.repeat(skipped, counts) + np.arange(counts.sum())], counts


class Aligner:
    """Both tokenizers of a worker."""

    def __init__(self, a: str, b: str) -> None:
        self.a, self.b = PieceTable(a), Pieces(b)
        self.a.tokenizer.encode_special_tokens = True
        vocabulary = self.a.tokenizer.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, k in vocabulary.items():
            self.a_sizes[k] = len(token)  # one character stands for each byte
        self.digits = np.zeros((max(len(self.a_sizes), len(self.b.sizes)), 8), np.uint8)
        self.widths = np.zeros(len(self.digits), np.int64)
        for k in range(len(self.digits)):
            text = str(k).encode()
            self.digits[k, :len(text)], self.widths[k] = list(text), len(text)

    def spelled(self, a: np.ndarray, b: np.ndarray, links: tuple[np.ndarray, np.ndarray],
                last: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as text: ids with commas, a bar between a and b, and a
        semicolon after each group. Also where the texts' groups end; ``last``
        is each text's number of links up to its end."""
        la, lb = links
        at_a = np.arange(len(a)) + np.append(0, lb + 1)[np.searchsorted(la, np.arange(len(a)))]
        at_b = np.arange(len(b)) + (la + 1)[np.searchsorted(lb, np.arange(len(b)))]
        ids = np.empty(len(a) + len(b), np.int64)
        ids[at_a], ids[at_b] = a, b
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[at_a[la]], signs[at_b[lb]] = ord("|"), ord(";")
        rows, widths = self.digits[ids], self.widths[ids]
        rows[np.arange(len(ids)), widths] = signs
        ends = np.append(0, np.cumsum(widths + 1))
        tokens = np.append(0, at_b[lb] + 1)[last]
        return rows[np.arange(rows.shape[1]) <= widths[:, None]].tobytes(), ends[tokens]

    def align(self, texts: pa.Array) -> list:
        """Of each text: numbers of a-tokens, b-tokens and groups, the hash of
        its groups, and the linked pairs of ids."""
        strings = [" " + x if x else "" for x in texts.to_pylist()]
        buffer, offsets = text_buffer(pa.array(strings, pa.large_string()))
        n = len(strings)
        used = np.flatnonzero(np.diff(offsets))
        if not len(used):
            return [[0] * n, [0] * n, [0] * n, [""] * n, [b""] * n]
        offsets = np.append(offsets[used], len(buffer))
        found = self.a.ids([strings[k] for k in used])
        a, n_a = np.concatenate(found).astype(np.int64), np.array([len(x) for x in found])
        b, fine = self.b.ids(buffer, offsets)
        # Texts that either tokenizer doesn't spell have no tokens.
        a_text = np.repeat(np.arange(len(used)), n_a)
        fine &= np.bincount(a_text, self.a_sizes[a], len(used)) == np.diff(offsets)
        if not fine.all():
            kept = iter(self.align(pa.array([strings[k][1:] for k in used[fine]], pa.large_string())))
            out = []
            for empty, values in zip((0, 0, 0, "", b""), kept):
                column = [empty] * n
                for k, value in zip(used[fine].tolist(), values):
                    column[k] = value
                out.append(column)
            return out
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b.sizes[b])
        links = lockstep(a_ends, b_ends, lane_starts(buffer, offsets))
        la, lb = links
        last = np.searchsorted(a_ends[la], offsets, "right")
        spelled, ends = self.spelled(a, b, links, last)
        code = pair_type(len(self.a_sizes), len(self.b.sizes))
        pairs = (a[la] * len(self.b.sizes) + b[lb]).astype(code)
        n_b = np.diff(np.searchsorted(b_ends, offsets, "right"))
        out = [np.zeros(n, np.int64) for _ in range(3)]
        for column, values in zip(out, (n_a, n_b, np.diff(last))):
            column[used] = values
        hashes, linked = [""] * n, [b""] * n
        for k, low, high, first, end in zip(used.tolist(), ends[:-1].tolist(), ends[1:].tolist(), last[:-1].tolist(), last[1:].tolist()):
            hashes[k] = hashlib.sha256(spelled[low:high - 1]).hexdigest()
            linked[k] = pairs[first:end].tobytes()
        return [*out, hashes, linked]


def pair_type(n_a: int, n_b: int) -> type:
    """The smallest type that holds the number of every pair of ids."""
    return np.uint32 if n_a * n_b <= 1 << 32 else np.uint64


def lane_starts(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of each lane: of every text, and within it the first blank
    after a printable sign in each stretch of ``LANE_BYTES``."""
    fit = np.flatnonzero((buffer[1:] == 32) & (buffer[:-1] > 32) & (buffer[:-1] < 127)) + 1
    first = np.flatnonzero(np.append(True, fit[1:] // LANE_BYTES != fit[:-1] // LANE_BYTES)) if len(fit) else fit
    return np.unique(np.append(offsets[:-1], fit[first]))


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a and b that end at the same byte, in order.

    ``a_ends`` and ``b_ends`` hold the byte after each token, over all texts. All
    lanes are walked at once: per step the pointer advances whose token ends
    first, or both where they end together."""
    a = np.searchsorted(a_ends, lanes, "right")
    b = np.searchsorted(b_ends, lanes, "right")
    stop = np.append(a[1:], len(a_ends))
    found_a, found_b = [], []
    while len(a):
        end_a, end_b = a_ends[a], b_ends[b]
        meet = end_a == end_b
        found_a.append(a[meet])
        found_b.append(b[meet])
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


@lru_cache(1)
def aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def _count_pairs(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in slices(batches, "links"):
        found, n = np.unique(np.frombuffer(text_buffer(part.column("links"))[0].tobytes(), kind), return_counts=True)
        both, place = np.unique(np.append(pairs, found.astype(np.int64)), return_inverse=True)
        pairs, counts = both, np.bincount(place, np.append(counts, n), len(both)).astype(np.int64)
        if len(pairs) > 2_000_000:  # enough for one task's memory
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
            pairs, counts = pairs[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


class PairTable:
    """Counts of the frequent pairs in a table of fixed size, found by hash."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, most: int) -> None:
        self.mask = np.uint64((1 << (4 * most - 1).bit_length()) - 1)
        self.pairs = np.full(int(self.mask) + 1, -1, np.int64)
        self.counts = np.zeros(len(self.pairs), np.int64)
        self.best = np.zeros(len(self.pairs), bool)
        # Of two pairs for one slot the more frequent one stays; the other one is joined.
        order = np.lexsort((pairs, -counts))
        slots, first = np.unique(self.slots(pairs[order]), return_index=True)
        self.pairs[slots], self.counts[slots], self.best[slots] = (x[order][first] for x in (pairs, counts, best))

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return (mixed(pairs.astype(np.uint64)) & self.mask).astype(np.int64)

    def summed(self, links: pa.Array, kind: type) -> list:
        """Of each text: links whose pair is its b-token's best, their counts'
        sum, and the pairs that the table doesn't have."""
        buffer, offsets = text_buffer(links)
        pairs = np.frombuffer(buffer.tobytes(), kind).astype(np.int64)
        first = offsets // np.dtype(kind).itemsize
        slots = self.slots(pairs)
        known = self.pairs[slots] == pairs
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[first])
        others = np.append(0, np.cumsum(~known))[first].astype(np.int32)
        return [total(known & self.best[slots]), total(np.where(known, self.counts[slots], 0)),
                pa.ListArray.from_arrays(pa.array(others), pa.array(pairs[~known]))]


def aligned(docs: DataFrame, a: str | None = None, b: str | None = None, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE file (``a``) and a piece model (``b``) in every text.

    Returns one row per row: doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links that are the most frequent ones of their b-token in the whole
    corpus, ties included), count_sum (the corpus-wide counts of all links) and
    groups_sha256 (of the groups, as ``a1,a2|b1;a3|b2,b3`` in ids). Special
    strings in texts are plain text. A text that is null or empty, or that a
    tokenizer changes, has zeros and an empty hash. Repeated rows count as often as they occur.
    """
    a, b = a or default_tokenizer(), b or default_tokenizer("piece_bpe_32k.model")
    spark = docs.sparkSession
    both = aligner(a, b)
    n_b = len(both.b.sizes)
    kind = pair_type(len(both.a_sizes), n_b)
    fields = [*[StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups")],
              StructField("groups_sha256", StringType()), StructField("links", BinaryType())]
    made = map_texts(docs, "text", fields, lambda texts: aligner(a, b).align(texts), TEXT_BYTES, ["doc_id"])
    rows = stored(made.select("row.doc_id", *[f.name for f in fields]).withColumn("id", F.monotonically_increasing_id()))

    counts = (rows.select("links").mapInArrow(lambda batches: _count_pairs(batches, kind), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    top = F.max("n").over(Window.partitionBy(F.col("pair") % n_b))
    counts = stored(counts.withColumn("best", F.col("n") == top))
    frequent = counts.orderBy(F.col("n").desc(), "pair").limit(most).toArrow()
    table = spark.sparkContext.broadcast(PairTable(*[frequent[c].to_numpy() for c in ("pair", "n", "best")], most))

    fields = [StructField("n_best", LongType()), StructField("count_sum", LongType()), StructField("others", ArrayType(LongType()))]
    carried = ["id", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    summed = map_texts(rows, "links", fields, lambda links: table.value.summed(links, kind), carried=carried)
    summed = summed.select("row.*", "n_best", "count_sum", "others")
    rare = (summed.select("id", F.explode("others").alias("pair")).join(counts, "pair").groupBy("id")
            .agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more")))
    plus = lambda x, y: (F.col(x) + F.coalesce(F.col(y), F.lit(0))).alias(x)
    return summed.join(rare, "id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        plus("n_best", "more_best"), plus("count_sum", "more"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of both tokenizers' tokens in every document."""
    return aligned(spark.read.parquet(f"{data_dir}/documents.parquet"))
