"""Mine fixed phrases from a corpus with relations of their occurrences.

Texts are cut into pieces at punctuation and line ends. The relation of a length
holds where a frequent phrase of that many words starts, in text order. To get
the next length:

1. Merge-join the relation with itself: where a frequent phrase starts at two
   adjacent words of a piece, one that is a word longer starts at the first.
2. Group the longer phrases by a short code and count each group over the corpus.
3. Semi-join the occurrences with the frequent groups, and store what is left.
4. Count the phrases left one by one.

The relation of single words is the corpus itself. The semi-join goes through a
bitmap of fixed size that all executors get: it keeps every frequent phrase and
few others, which the last step drops.

Words are numbers from the first count on, with the text's language in them, so
languages are counted apart without being handled one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.stored import stored
from staffline.llm.textwords import LOWER, byte_set, mixed, slices, split_words, window_hashes
from staffline.operators.ranking import checkpointed

LEAST_COUNT = 100
LONGEST = 5            # words of a phrase
TOP = 2000             # phrases returned of each language
BITMAP_BITS = 27       # 16 MB
LOCAL_PHRASES = 500_000  # distinct phrases that one task counts before it passes them on
TEXT_BYTES = 1 << 20         # text that is read at once
SHARE_PHRASES = 1 << 23    # occurrences whose codes one task sums up

#: Products of counts may pass 64 bits, so they are decimals.
SCORE = ("(1000BD * CAST(a AS DECIMAL(17,0)) * CAST(total AS DECIMAL(17,0)))"
         " div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")

_BREAK = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
_WORD = ~(_BREAK | byte_set((0x20, 0x20), (0x09, 0x09)))


def _language_codes(langs: pa.Array) -> np.ndarray:
    code = lambda name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
    names = langs.dictionary_encode()
    return np.array([code(x) for x in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]


def numbered_words(part: pa.RecordBatch):
    """Words of a slice of texts, the text and number of each, and whether it
    follows the word before it in the same piece."""
    words = split_words(part.column("text"), _WORD)
    text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    numbers = mixed(words.hashes ^ _language_codes(part.column("lang"))[text]).view(np.int64)
    piece = np.append(0, np.cumsum(_BREAK[words.buffer]))[words.starts] + text
    return words, text, numbers, np.append(False, piece[1:] == piece[:-1])[:len(text)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "word", "number"]
    kept: list[pa.Table] = []

    def merged() -> pa.Table:
        return pa.concat_tables(kept).group_by(names).aggregate([("n", "sum")]).rename_columns([*names, "n"])

    for part in slices(batches, "text", TEXT_BYTES):
        words, text, numbers, _ = numbered_words(part)
        found, example, n = np.unique(numbers, return_index=True, return_counts=True)
        lower = LOWER[words.buffer].tobytes()
        spelled = [lower[a:b].decode() for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())]
        kept.append(pa.table([part.column("lang").take(pa.array(text[example])).cast(pa.string()),
                              pa.array(spelled, pa.string()), pa.array(found), pa.array(n)], names=[*names, "n"]))
        if len(kept) > 6:
            kept = [merged()]
            if kept[0].num_rows > LOCAL_PHRASES:  # enough for one task's memory
                yield from kept.pop().to_batches()
    if kept:
        yield from merged().to_batches()


def phrase_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of the phrase that starts at each word (those over the end included)."""
    padded = np.append(numbers, np.zeros(size - 1, np.int64)).view(np.uint64)
    return window_hashes(padded, size)


def starts_of_longer(follows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Merge-join of a relation with itself: where phrases begin at two adjacent words."""
    return np.flatnonzero(begins[:-1] & begins[1:] & follows[1:])


def _columns(size: int) -> list[str]:
    return [f"w{k}" for k in range(size)]


def _merge_counts(kept: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sum the counts (last) of equal keys (first); other values are examples."""
    keys, *examples, n = (np.concatenate(x) for x in zip(*kept))
    keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
    return keys, *(x[first] for x in examples), np.bincount(place, n, len(keys)).astype(np.int64)


def code_mask(words: int) -> np.uint64:
    """The part of a phrase's hash that is its code, longer for a corpus of more words."""
    return np.uint64((1 << 32 + (words // SHARE_PHRASES).bit_length()) - 1)


def crowded(source: DataFrame, read: Callable, size: int, least: int, words: int) -> Broadcast:
    """Bitmap of the codes of phrases of ``size`` words that may occur ``least`` times.

    Most phrases of a corpus are rare. So only their codes are counted first: a
    code is the end of a phrase's hash, sent as a share (its high bits) and 32
    low bits, and a count is never sent higher than ``least``. ``read`` turns
    batches of ``source`` into words, flags and begins of the shorter phrases.
    """
    mask = code_mask(words)
    small = np.min_scalar_type(least)

    def packed(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        shares = (codes >> np.uint64(32)).astype(np.int32)
        first = np.flatnonzero(np.append(True, shares[1:] != shares[:-1]))
        ends = [*first[1:].tolist(), len(codes)]
        low, n = codes.astype(np.uint32), np.minimum(n, least).astype(small)
        return pa.RecordBatch.from_arrays(
            [pa.array(shares[first]), *(pa.array([x[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary()) for x in (low, n))],
            names=["share", "codes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        for numbers, follows, begins in read(batches):
            codes = phrase_hashes(numbers, size)[starts_of_longer(follows, begins)] & mask
            kept.append(np.unique(codes, return_counts=True))
            if sum(len(x[0]) for x in kept) > LOCAL_PHRASES:
                kept = [_merge_counts(kept)]
                if len(kept[0][0]) > LOCAL_PHRASES:
                    yield packed(*kept.pop())
        if any(len(x[0]) for x in kept):
            yield packed(*_merge_counts(kept))

    def add(rows: pa.Table) -> pa.Table:
        codes, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("codes", np.uint32), ("counts", small)))
        codes, n = _merge_counts([(codes, n)])
        high = rows["share"][0].as_py() << 32
        return _bits(codes[n >= least].astype(np.uint64) | np.uint64(high))

    sums = (source.mapInArrow(count, "share int, codes binary, counts binary")
            .groupBy("share").applyInArrow(add, "slot int, bits long"))
    return _bitmap(sums)


def _bits(hashes: np.ndarray) -> pa.Table:
    """Where the bitmap has the bits of these hashes."""
    places = np.unique(mixed(hashes) & np.uint64((1 << BITMAP_BITS) - 1))
    slots, first = np.unique((places >> np.uint64(6)).astype(np.int32), return_index=True)
    bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), first) if len(first) else places
    return pa.table({"slot": slots, "bits": bits.view(np.int64)})


def _bitmap(sums: DataFrame) -> Broadcast:
    """However many phrases are frequent, the bitmap has the same size; a fuller
    one only lets more others through."""
    found = sums.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sums.sparkSession.sparkContext.broadcast(table)


def _in_bitmap(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = mixed(hashes) & np.uint64((1 << BITMAP_BITS) - 1)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def from_texts(frequent: DataFrame) -> Callable:
    """The relation of ``frequent`` words (w0), straight from texts."""
    table = _bitmap(frequent.select("w0").mapInArrow(
        lambda batches: (b for x in batches for b in _bits(x.column("w0").to_numpy().view(np.uint64)).to_batches()),
        "slot int, bits long"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in slices(batches, "text", TEXT_BYTES):
            _, _, numbers, follows = numbered_words(part)
            if len(numbers):
                yield numbers, follows, _in_bitmap(table.value, numbers.view(np.uint64))
    return read


def from_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """A stored relation."""
    for batch in batches:
        for numbers, flags in zip(batch.column("numbers"), batch.column("flags")):
            flags = np.frombuffer(flags.as_buffer(), np.uint8)
            yield numbers.values.to_numpy(), flags & 1 == 1, flags & 2 == 2


def extended(source: DataFrame, read: Callable, frequent: Broadcast, size: int, words: int) -> DataFrame:
    """The relation of phrases of ``size`` words that are in the bitmap: the words
    that belong to any, whether each follows the one before, and where phrases begin."""
    mask = code_mask(words)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, follows, begins in read(batches):
            first = starts_of_longer(follows, begins)
            first = first[_in_bitmap(frequent.value, phrase_hashes(numbers, size)[first] & mask)]
            begins, inside = np.zeros(len(numbers), bool), np.zeros(len(numbers), bool)
            begins[first] = True
            for k in range(size):
                inside[first + k] = True
            follows = follows & np.append(False, inside[:-1])
            if len(first):
                flags = (follows + 2 * begins)[inside].astype(np.uint8).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([numbers[inside]], pa.list_(pa.int64())), pa.array([flags], pa.binary())],
                                                 names=["numbers", "flags"])

    return stored(source.mapInArrow(extend, "numbers array<long>, flags binary"))


def counted(relation: DataFrame, size: int, least: int) -> DataFrame:
    """Frequent phrases of a stored relation: w0, w1, ... and n."""
    names = _columns(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def rows() -> pa.RecordBatch:
            _, words, n = kept.pop()
            return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(w)) for w in words.T), pa.array(n)], names=[*names, "n"])

        for numbers, _, begins in from_relation(batches):
            first = np.flatnonzero(begins)
            hashes, example, n = np.unique(phrase_hashes(numbers, size)[first], return_index=True, return_counts=True)
            kept = [_merge_counts([*kept, (hashes, numbers[first[example][:, None] + np.arange(size)], n)])]
            if len(kept[0][0]) > LOCAL_PHRASES:
                yield rows()
        if kept:
            yield rows()

    found = relation.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return checkpointed(found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def mined(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, contained: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language of ``docs`` (lang, text).

    A phrase counts if it occurs ``least`` times. Cut after each of its words
    but the last, it has a score of 1000 * a * n / (l * r), rounded down, where a, l and r are
    the occurrences of the phrase and of its two parts, and n is the number of
    the language's words; the lowest cut counts, the first of equal ones. A phrase inside a longer one that occurs
    at least ``contained`` percent as often is left out.

    Returns lang, rank (by score, then a, then the phrase), phrase, a, l, r, n
    and score. A null language is ``und``, a null text is empty, and each of
    repeated rows counts.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = checkpointed(texts.mapInArrow(_count_words, "lang string, word string, number long, n long")
                         .groupBy("lang", "word", "number").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = checkpointed(words.where(F.col("n") >= least))
    tables = [frequent.select(F.col("number").alias("w0"), "n")]
    source, read, whole = texts, from_texts(tables[0]), words.agg(F.sum("n")).first()[0] or 0
    for size in range(2, longest + 1):
        source = extended(source, read, crowded(source, read, size, least, whole), size, whole)
        read = from_relation
        tables.append(counted(source, size, least))

    counts = None
    for size, table in enumerate(tables, 1):
        part = table.select(F.array(*_columns(size)).alias("words"), F.col("n").alias("a"))
        counts = part if counts is None else counts.union(part)
    counts = checkpointed(counts)
    size = F.size("words")
    phrases = counts.where(size > 1)

    # Phrases inside one that is a word longer; any longer one holds such a one, at least as frequent.
    longer = counts.where(size > 2).select(
        F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"),
        F.col("a").alias("outer"))
    longer = longer.groupBy("words").agg(F.max("outer").alias("outer"))
    phrases = phrases.join(longer, "words", "left").where(F.coalesce(100 * F.col("outer") < contained * F.col("a"), F.lit(True)))

    spelled = frequent.select("lang", F.col("number").alias("first"), "word")
    part = lambda name, side: counts.select(F.col("words").alias(name), F.col("a").alias(side))
    cuts = (phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .withColumn("head", F.slice("words", F.lit(1), F.col("cut")))
            .withColumn("tail", F.slice("words", F.col("cut") + 1, size - F.col("cut")))
            .join(part("head", "l"), "head").join(part("tail", "r"), "tail")
            .join(spelled.select("lang", "first"), F.col("words")[0] == F.col("first"))
            .join(totals, "lang"))
    scored = (cuts.withColumn("score", F.expr(SCORE)).groupBy("lang", "words", "a", "total")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")))
    names = (scored.select("words", F.posexplode("words").alias("place", "first")).join(spelled.drop("lang"), "first")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("low.score").desc(), F.col("a").desc(), "phrase"))
    return (scored.join(names, "words").withColumn("phrase", F.array_join("spelled.word", " "))
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r",
                    F.col("total").alias("n"), "low.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mined(spark.read.parquet(f"{data_dir}/documents.parquet"))
