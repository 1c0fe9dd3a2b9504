"""Link near-equal documents by the Jaccard similarity of their word n-grams.

Two documents are linked when their sets of n-grams are similar enough. The
join is exact:

1. Documents with equal sets are one entry from then on.
2. Of each set, the rarest n-grams are its keys: as many as two similar sets
   can't avoid sharing. Only entries that share a key are compared.
3. Each entry also has a count vector: its n-grams hashed into a few groups and
   counted. The sum of the smaller counts of two vectors is a bound on what the
   sets share, and most pairs fall there. Where many entries share a key, an
   R-tree over the vectors passes over whole boxes by the same bound.
4. The keys of both sets, compared as a whole, rule out nearly all of the rest
   within the task, and what is left is compared set by set.

First every entry is compared with the smallest one that shares a key, which
joins most groups of copies at once. Then only pairs from different groups are
left to look at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from staffline.llm.components import components
from staffline.llm.textwords import NOT_SPACE, map_texts, mixed, split_words, window_hashes
from staffline.operators.ranking import checkpointed

SHINGLE_WORDS = 4
PERCENT = 85          # the least similarity that links
GROUPS = 32           # length of a count vector
SAMPLE_TEXTS = 20_000      # at least as many documents show which n-grams are common,
SAMPLE_SHARE = 16          # and at least one in so many
COMMON_SHINGLES = 1 << 18  # the most n-grams whose counts all executors get
BLOCK_ENTRIES = 4096  # entries under one key that one task compares
LEAF = 32
PAIRS_AT_ONCE = 1 << 20  # pairs found before repeated ones are dropped
KEYS_AT_ONCE = 1 << 20   # keys of other sets that one set's are compared with at once
TASK_ROWS = 20_000       # keys of entries that one task gets
SET_BYTES = 1 << 20   # text whose sets are made at once
BROADCAST_IDS = 1 << 20  # ids that all executors may get at once (about 16 MB)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams. A text of fewer words has
    the one made of them all, and one without words has none."""
    words = split_words(texts, NOT_SPACE)
    hashes = window_hashes(words.hashes, size)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= size:
            found = np.sort(hashes[low:high - size + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif high > low:
            yield window_hashes(words.hashes[low:high], high - low)
        else:
            yield hashes[:0]


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that several documents of a sample share, and how common each is
    (1 to 63). This only decides which n-grams serve as keys; the links found
    don't depend on it."""
    share = min(SAMPLE_SHARE, max(1, docs.count() // SAMPLE_TEXTS))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    work = lambda texts: [[x.view(np.int64).tolist() for x in shingle_sets(texts, size)]]
    sets = map_texts(sample.select("doc_id", "text"), "text", [StructField("found", ArrayType(LongType()))], work,
                     SET_BYTES, ["doc_id"])
    top = (sets.select(F.explode("found").alias("shingle")).groupBy("shingle").count().where("count > 2")
           .orderBy(F.col("count").desc(), "shingle").limit(COMMON_SHINGLES).toArrow())
    shingles, counts = top["shingle"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], np.minimum(63, 1 + 2 * np.log2(np.maximum(counts, 1))).astype(np.uint64)[order]


def shared_least(n: int, percent: int) -> int:
    """The fewest n-grams that a set of n has in common with a similar one."""
    return -(-percent * n // 100)


def describe(texts: pa.Array, size: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> list:
    """Of each text's set: size, two sums that stand for it, keys and count vector."""
    shingles, ranks = common
    sizes, one, two, keys, counts = [], [], [], [], []
    for found in shingle_sets(texts, size):
        n = len(found)
        sizes.append(n)
        one.append(int(found.sum(dtype=np.uint64).view(np.int64)))
        two.append(int(mixed(found).sum(dtype=np.uint64).view(np.int64)))
        counts.append(np.bincount(found & np.uint64(GROUPS - 1), minlength=GROUPS).astype(np.int32))
        order = found >> np.uint64(6)
        if n and len(shingles):
            place = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
            order |= np.where(shingles[place] == found, ranks[place], np.uint64(0)) << np.uint64(58)
        take = n - shared_least(n, percent) + 1 if n else 0
        keys.append(np.sort(np.partition(order, take - 1)[:take]).view(np.int64) if take else order.view(np.int64))
    return [sizes, one, two, keys, counts]


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed smaller counts leave room for the similarity asked for."""
    return (100 + percent) * np.minimum(a, b).sum(-1) >= percent * (size_a + size_b)


class CountTree:
    """An R-tree over count vectors: boxes halved along their widest side down
    to a few points."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.points, self.sizes = points, sizes
        self.rows: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.least: list[int] = []
        self.parts: list[tuple[int, int] | None] = []
        self._add(np.arange(len(points)))

    def _add(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        own = self.points[rows]
        self.rows.append(rows)
        self.high.append(own.max(0))
        self.least.append(int(self.sizes[rows].min()))
        self.parts.append(None)
        wide = int(np.argmax(own.max(0) - own.min(0)))
        if len(rows) > LEAF and own[:, wide].max() > own[:, wide].min():
            order = rows[np.argsort(own[:, wide], kind="stable")]
            half = len(order) // 2
            self.parts[node] = (self._add(order[:half]), self._add(order[half:]))
        return node


def tree_pairs(a: CountTree, b: CountTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose vectors allow a link. Two boxes are passed
    over when even their upper corners allow none."""
    todo = [(0, 0)]
    while todo:
        x, y = todo.pop()
        if not may_link(a.high[x], b.high[y], a.least[x], b.least[y], percent):
            continue
        if a.parts[x] is None and b.parts[y] is None:
            i, j = a.rows[x], b.rows[y]
            for low in range(0, len(i), 256):
                part = i[low:low + 256]
                for right in range(0, len(j), 256):
                    other = j[right:right + 256]
                    p, q = np.nonzero(may_link(a.points[part][:, None], b.points[other][None],
                                               a.sizes[part][:, None], b.sizes[other][None], percent))
                    yield part[p], other[q]
        elif b.parts[y] is None or (a.parts[x] is not None and len(a.rows[x]) >= len(b.rows[y])):
            todo += [(part, y) for part in a.parts[x]]
        else:
            todo += [(x, part) for part in b.parts[y]]


def keys_allow(i: np.ndarray, j: np.ndarray, keys: pa.ListArray, n: np.ndarray, percent: int) -> np.ndarray:
    """Whether the keys of rows i[k] and j[k] leave room for the similarity asked
    for. All that two sets share up to the end of the keys that end first is
    among both keys; beyond it they share at most the rest of that set."""
    bounds = keys.offsets.to_numpy()
    codes, places = np.unique(keys.values.to_numpy().view(np.uint32)[bounds[0]:bounds[-1]], return_inverse=True)
    bounds = bounds - bounds[0]
    size, last = np.diff(bounds), places[bounds[1:] - 1]
    rest = n - size
    shared = np.zeros(len(i), np.int64)
    mine = np.zeros(len(codes), bool)
    order = np.argsort(i, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
        own = places[bounds[i[part[0]]]:bounds[i[part[0]] + 1]]
        mine[own] = True
        step = max(1, KEYS_AT_ONCE // int(size[j[part]].max()))
        for low in range(0, len(part), step):
            some = part[low:low + step]
            others = j[some]
            first = np.cumsum(size[others]) - size[others]
            at = np.repeat(bounds[others] - first, size[others]) + np.arange(size[others].sum())
            shared[some] = np.add.reduceat(mine[places[at]], first, dtype=np.int64)
        mine[own] = False
    beyond = np.where(last[i] < last[j], rest[i], np.where(last[j] < last[i], rest[j], np.maximum(rest[i], rest[j])))
    return (100 + percent) * (shared + beyond) >= percent * (n[i] + n[j])


def _cross_pairs(rows: pa.Table, members: pa.Table, percent: int) -> pa.Table:
    """Pairs of entries from different groups that share a key and may be linked.
    ``rows`` says which entries meet under which key, ``members`` describes each entry once."""
    rows = rows.sort_by([("key", "ascending"), ("left", "ascending"), ("right", "ascending")])
    members = members.sort_by("member")
    key, left, right, block, entry = (rows[c].to_numpy() for c in ("key", "left", "right", "block", "entry"))
    entries, group, sizes = (members[c].to_numpy() for c in ("member", "group", "n"))
    vectors = np.array(members["counts"].combine_chunks().flatten(), np.int32).reshape(len(entries), GROUPS)
    who = np.searchsorted(entries, entry)
    change = (key[1:] != key[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    bounds = np.concatenate([[0], np.flatnonzero(change) + 1, [len(key)]])
    # Entries that share several keys meet again and again, but each pair is kept once.
    found, waiting = [np.zeros(0, np.int64)], 0
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = who[low:high]
        if high - low == 2:
            a, b = own[:1], own[1:]
            pairs = [(a, b)] if may_link(vectors[a[0]], vectors[b[0]], sizes[a[0]], sizes[b[0]], percent) else []
        elif left[low] == right[low]:
            tree = CountTree(vectors[own], sizes[own])
            pairs = ((own[i], own[j]) for i, j in tree_pairs(tree, tree, percent))
        else:
            a, b = own[block[low:high] == left[low]], own[block[low:high] == right[low]]
            pairs = ((a[i], b[j]) for i, j in tree_pairs(CountTree(vectors[a], sizes[a]), CountTree(vectors[b], sizes[b]), percent)
                     ) if len(a) and len(b) else []
        for i, j in pairs:
            keep = group[i] != group[j]
            i, j = i[keep], j[keep]
            found.append(np.minimum(i, j) * len(entries) + np.maximum(i, j))
            waiting += len(i)
            if waiting > PAIRS_AT_ONCE:
                found, waiting = [np.unique(np.concatenate(found))], 0
    i, j = np.divmod(np.unique(np.concatenate(found)), max(1, len(entries)))
    if len(i):
        keep = keys_allow(i, j, members["head"].combine_chunks(), sizes, percent)
        i, j = i[keep], j[keep]
    return pa.table({"a": entries[i], "b": entries[j]})


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _room(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose keys leave room for the similarity asked for. Below the smaller
    of both last keys, all that the two sets share is among their keys; above it
    they share at most what the smaller rest holds."""
    for batch in batches:
        heads = [(x.values.to_numpy(zero_copy_only=False).view(np.uint32), x.offsets.to_numpy())
                 for x in (batch.column("head_a"), batch.column("head_b"))]
        keep = []
        for row, (n_a, n_b) in enumerate(zip(batch.column("n_a").to_pylist(), batch.column("n_b").to_pylist())):
            a, b = (values[offsets[row]:offsets[row + 1]] for values, offsets in heads)
            end = min(a[-1], b[-1])
            a, b = a[:np.searchsorted(a, end)], b[:np.searchsorted(b, end)]
            both = np.sort(np.concatenate([a, b]))
            most = int((both[1:] == both[:-1]).sum()) + min(n_a - len(a), n_b - len(b))
            keep.append((100 + percent) * most >= percent * (n_a + n_b))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def named_only(df: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is an end of one of ``pairs``."""
    named = checkpointed(pairs.select(F.explode(F.array("a", "b")).alias(column)).distinct())
    if named.count() <= BROADCAST_IDS:  # else the rows are shuffled to their ids
        named = F.broadcast(named)
    return df.join(named, column, "left_semi")


def upper_keys() -> Column:
    """The upper half of each of an entry's keys."""
    return F.transform("keys", lambda key: F.shiftright(key, 32).cast("int")).alias("head")


def with_room(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that may be similar by their keys alone, a small part of
    their sets. Of each key the upper half is enough: equal halves of different
    keys only let a pair pass."""
    heads = named_only(entries, "entry", pairs).select("entry", "n", upper_keys())
    ends = lambda side: heads.select(*[F.col(c).alias(name) for c, name in
                                       (("entry", side), ("n", f"n_{side}"), ("head", f"head_{side}"))])
    return pairs.join(ends("a"), "a").join(ends("b"), "b").mapInArrow(
        lambda batches: _room(batches, percent), "a long, b long")


def linked(pairs: DataFrame, entries: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: doc_ids) whose sets are similar. Only documents
    of pairs that their keys don't rule out have their sets made again and sent around."""
    pairs = checkpointed(with_room(pairs, entries, percent))
    sets = checkpointed(
        map_texts(named_only(docs, "doc_id", pairs), "text", [StructField("found", BinaryType())],
                  lambda texts: [[x.tobytes() for x in shingle_sets(texts, size)]], SET_BYTES, ["doc_id"])
        .select("row.doc_id", "found").dropDuplicates(["doc_id"]))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("found").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("set_b")), "b"))
    return both.select("a", "b", "set_a", "set_b").mapInArrow(
        lambda batches: _similar(batches, percent), "a long, b long")


def bounded(a: Column, b: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """:func:`may_link` for count vectors in columns."""
    shared = F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return (100 + percent) * shared >= percent * (size_a + size_b)


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have at least
    ``percent`` / 100 of their union in common.

    Returns doc_id, n_shingles (size of the set) and component_id (the smallest
    doc_id that links reach, its own included). A text that is null or has no
    words has an empty set and no links. Rows that repeat a doc_id must repeat
    its text; each gets its row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))
    fields = [StructField("n", IntegerType()), StructField("one", LongType()), StructField("two", LongType()),
              StructField("keys", ArrayType(LongType())), StructField("counts", ArrayType(IntegerType()))]
    described = checkpointed(
        map_texts(docs, "text", fields, lambda texts: describe(texts, size, percent, common.value),
                  SET_BYTES, ["doc_id"])
        .select("row.doc_id", *[f.name for f in fields]))
    same = ["n", "one", "two"]
    entries = checkpointed(described.where("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("entry"), F.any_value("keys").alias("keys"), F.any_value("counts").alias("counts")))

    keys = entries.select("entry", F.explode("keys").alias("key"))
    # Of keys that the same entries share, one is enough.
    same_entries = [F.min("entry").alias("least"), F.max("entry").alias("most"), F.count(F.lit(1)).alias("size"),
                    F.bit_xor(F.xxhash64("entry")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "entry")).alias("two")]
    shared = (keys.groupBy("key").agg(*same_entries).where("least < most")
              .groupBy("least", "most", "size", "one", "two").agg(F.min("key").alias("key")).select("key", "least"))
    meetings = checkpointed(keys.join(shared, "key"))

    vectors = entries.select("entry", "n", "counts")
    ends = lambda side: vectors.select(F.col("entry").alias(side), F.col("n").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}"))
    first = (meetings.where("least < entry").select(F.col("least").alias("a"), F.col("entry").alias("b")).distinct()
             .join(ends("a"), "a").join(ends("b"), "b")
             .where(bounded(F.col("counts_a"), F.col("counts_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))
    first = checkpointed(first)
    links = checkpointed(linked(first, entries, docs, size, percent))
    groups = components(links)

    # Keys under which more than one group is left, in blocks of bounded size.
    member = groups.withColumnRenamed("id", "entry")
    met = meetings.join(member, "entry", "left").withColumn("group", F.coalesce("component", "entry"))
    mixed_keys = (met.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.count(F.lit(1)).alias("size"))
                  .where("g < h").select("key", "size"))
    blocks = F.ceil(F.col("size") / BLOCK_ENTRIES).cast("int")
    rows = (meetings.join(mixed_keys, "key").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", "least", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "block", "entry"))
    # Keys with the same smallest entry mostly have the others in common too, so
    # they share a task, or a few: each entry is described once in each.
    parts = rows.groupBy("least").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).alias("parts"))
    tasks = max(1, rows.count() // TASK_ROWS)
    part = F.pmod(F.xxhash64("key", "left", "right"), F.col("parts"))
    rows = checkpointed(rows.join(parts, "least").withColumn("task", F.pmod(F.xxhash64("least", part), F.lit(tasks)))
                        .drop("least", "parts"))
    described_once = (rows.select("task", "entry").distinct().join(entries.select("entry", "n", "counts", upper_keys()), "entry")
                      .join(member, "entry", "left")
                      .select(F.col("task").alias("part"), F.col("entry").alias("member"), "n", "counts", "head",
                              F.coalesce("component", "entry").alias("group")))
    second = (rows.groupBy("task").cogroup(described_once.groupBy("part"))
              .applyInArrow(lambda own, members: _cross_pairs(own, members, percent), "a long, b long").distinct()
              .join(first, ["a", "b"], "left_anti"))
    groups = components(links.union(linked(checkpointed(second), entries, docs, size, percent)))

    found = entries.select(*same, "entry").join(groups.withColumnRenamed("id", "entry"), "entry", "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "entry").alias("component"))
    match = [F.col(c) == F.col(f"_{c}") for c in same]
    return described.join(found, match, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group of linked ones, that with the smallest doc_id."""
    spare = near_copies(docs, size, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-equal documents of every document."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
