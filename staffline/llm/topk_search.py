"""Exact nearest vectors by inner product with a bit-sliced index.

Vectors become small whole numbers. For a block of rows the index keeps one
bitmap per component and binary digit. A query adds up the bitmaps that its
own digits call for, with carries, so that after a few thousand bitwise
operations the binary digits of all rows' scores lie in bitmaps again. The top
rows are then picked from the highest digit down, and once few are left, their
scores are computed and ordered exactly.

Vectors with a very large component would make the bitmaps of their whole block
many times longer. They lie beside the bitmaps, and their scores are computed
one by one in whole numbers of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
TOP = 20
BLOCK_ROWS = 1 << 15     # rows in one block of the index
BLOCK_QUERIES = 1 << 15  # queries that one task asks a block
LARGEST = 1 << 24        # vectors with a component from here on have no bitmaps
FEW = 64                 # rows left that are scored one by one
SCORED_ROWS = 1 << 12    # rows that are scored in whole numbers of any size at once


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """``scale * x`` of every component; null if the vector is null or empty, or
    if one of these is null or not finite."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    return F.when(fine & (F.size(vector) > 0), F.transform(vector, lambda x: x.cast("double") * scale))


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers of any size. One that a long can't hold
    counts as the largest or smallest long."""
    whole = np.frompyfunc(int, 1, 1)
    query = whole(query)
    scores = [x for low in range(0, len(vectors), SCORED_ROWS) for x in (whole(vectors[low:low + SCORED_ROWS]) * query).sum(1)]
    return np.array([min(max(x, -1 << 63), (1 << 63) - 1) for x in scores], np.int64)


def digit_bitmaps(vectors: np.ndarray) -> np.ndarray:
    """The index of one block: ``[d, b]`` is the bitmap of binary digit b of
    component d, after the lowest value of all is taken off."""
    low = int(vectors.min(initial=LARGEST))
    digits = max(1, int(vectors.max(initial=low) - low).bit_length())
    padded = np.zeros((vectors.shape[1], -(-len(vectors) // 64) * 64), np.int32)
    padded[:, :len(vectors)] = vectors.T - low
    slices = np.empty((len(padded), digits, padded.shape[1] // 64), np.uint64)
    for digit in range(digits):
        slices[:, digit] = np.packbits((padded >> digit & 1).astype(np.uint8), axis=-1, bitorder="little").view(np.uint64)
    return slices


def summed(levels: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps, ``levels[w]`` with weight 2**w, into one bitmap per digit."""
    out = []
    w = 0
    while w < len(levels):
        rows = levels[w]
        stack = np.concatenate([r if r.ndim == 2 else r[None] for r in rows]) if rows else None
        while stack is not None and len(stack) > 1:
            if w + 1 == len(levels):
                levels.append([])
            if len(stack) == 2:
                levels[w + 1].append(stack[0] & stack[1])
                stack = (stack[0] ^ stack[1])[None]
                break
            n = len(stack) // 3
            a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
            either = a ^ b
            levels[w + 1].append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * n:]])
        out.append(stack[0] if stack is not None else None)
        w += 1
    return out


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(query: np.ndarray, slices: np.ndarray, allowed: np.ndarray, vectors: np.ndarray,
              top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of the ``top`` highest inner products, ties to the
    earlier row. ``slices[d, b]`` is the bitmap of digit b of component d."""
    sizes = np.abs(query)
    # With a negative factor the complement grows as the product does.
    flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    levels: list[list[np.ndarray]] = [[] for _ in range(int(sizes.max()).bit_length() + slices.shape[1])]
    for digit in range(int(sizes.max()).bit_length()):
        use = np.flatnonzero((sizes >> digit) & 1)
        if len(use):
            chosen = slices[use] ^ flip[use, None, None]
            for b in range(slices.shape[1]):
                levels[digit + b].append(chosen[:, b])
    sure, open_ = np.zeros_like(allowed), allowed
    for bitmap in reversed(summed(levels)):
        if bitmap is None:
            continue
        with_digit = open_ & bitmap
        n = _count(sure | with_digit)
        if n >= top:
            open_ = with_digit
            if n <= FEW:
                break
        else:
            sure, open_ = sure | with_digit, open_ & ~bitmap
    # All rows still open have equal scores, or there are few: the exact scores
    # and row numbers decide.
    inside, edge = _rows_of(sure), _rows_of(open_)
    if len(edge) > FEW:
        edge = edge[:top]
    rows = np.append(inside, edge)
    scores = vectors[rows].astype(np.int64) @ query
    order = np.lexsort((rows, -scores))[:top]
    return rows[order], scores[order]


def _vectors(table: pa.Table, column: str, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that have one in ``column``, in order of their ids."""
    lists = table[column].combine_chunks()
    ids = table["id"].to_numpy()[lists.is_valid().to_numpy(zero_copy_only=False)]
    order = np.argsort(ids, kind="stable")
    return ids[order], lists.flatten().to_numpy().reshape(-1, dim)[order]


def search_block(rows: pa.Table, asked: pa.Table, top: int) -> pa.Table:
    """The best of a block's ``rows`` for each query of ``asked``."""
    found = [np.zeros((3, 0), np.int64)]
    if rows.num_rows and asked.num_rows:
        dim = rows["dim"][0].as_py()
        (ids, vectors), (far_ids, far) = _vectors(rows, "near", dim), _vectors(rows, "far", dim)
        slices = digit_bitmaps(vectors)
        everyone = np.zeros(slices.shape[-1] * 64, np.uint8)
        everyone[:len(ids)] = 1
        for column in ("near", "far"):
            for query_id, query in zip(*_vectors(asked, column, dim)):
                if column == "far":
                    scored = [(ids, exact_scores(vectors, query))]
                elif len(ids):
                    mine = slice(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"))
                    everyone[mine] = 0
                    allowed = np.packbits(everyone, bitorder="little").view(np.uint64)
                    everyone[mine] = 1
                    best, scores = best_rows(query.astype(np.int64), slices, allowed, vectors, top)
                    scored = [(ids[best], scores)]
                else:
                    scored = []
                if len(far_ids):
                    scored.append((far_ids, exact_scores(far, query)))
                near_ids, scores = (np.concatenate(x) for x in zip(*scored))
                best = np.lexsort((near_ids, ~scores))  # ~ turns the order around for every long
                best = best[near_ids[best] != query_id][:top]
                found.append(np.stack([np.full(len(best), query_id), near_ids[best], scores[best]]))
    return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, scale: int = SCALE,
            block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``top`` rows of ``vectors`` with the highest whole-number inner
    product for each row of ``queries`` (both: vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id, and rows with the query's own id are left out. Vectors that
    are null, empty or hold a null or not finite component take no part, and
    vectors of different length aren't compared. Fewer candidates than ``top``
    give fewer rows. Queries that share a vec_id share one list, of the best
    rows for any of them.
    """
    def numbers(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        is_near = F.forall(vector, lambda x: F.abs(x) < LARGEST)
        return (df.select(F.col("vec_id").cast("long").alias("id"), scaled(F.col("embedding"), scale).alias("vector"))
                .where("vector is not null and id is not null")
                .select("id", F.size(vector).alias("dim"),
                        F.when(is_near, F.transform(vector, lambda x: F.floor(x).cast("int"))).alias("near"),
                        F.when(~is_near, F.transform(vector, whole)).alias("far")))

    def whole(x: Column) -> Column:
        return F.when(F.abs(x) < 1 << 53, F.floor(x).cast("double")).otherwise(x)

    def parts(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("dim", "block", "part"))

    # Every block meets every query: all rows are candidates. The queries, the far
    # smaller side, go to the blocks; rows are sent again only for each further
    # ``block_queries`` queries. The bitmaps are made where they are asked.
    rows, asked = numbers(vectors), numbers(queries)
    n_blocks, n_parts = parts(vectors, block_rows), parts(queries, block_queries)
    found = dealt(rows, "block", n_blocks, "part", n_parts).cogroup(dealt(asked, "part", n_parts, "block", n_blocks)).applyInArrow(
        lambda own, other: search_block(own, other, top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth one, among all."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
