"""Link vectors that point almost the same way, with cover trees.

For vectors of length 1 a least cosine is a greatest distance, so bounds on
distances rule out most comparisons:

1. Equal vectors are one entry from then on.
2. A few entries are the centres of cells. Each entry belongs to the cell of its
   nearest centre, and visits those later cells that may hold an entry near
   enough: where it lies close to the plane halfway between both centres. So any
   two near entries meet in exactly one cell.
3. A task gets one block of a cell's entries with another, or with a block of
   visitors, and builds a cover tree over each: nested levels of balls with
   halving radii. It walks both trees at once and passes over pairs of balls that
   are too far apart. Balls so close that all their entries are near each other
   are counted as a whole. Only what is left is compared entry by entry.

A task returns how many others each entry is near to, and no more links than it
has entries: enough to join the same groups. A crowd of near copies therefore
never becomes a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.components import components
from staffline.operators.ranking import checkpointed

LEAST_COSINE = 0.95
CELL_ENTRIES = 8192    # entries a cell has on average
MOST_CELLS = 4096      # centres that all executors get
BLOCK_ENTRIES = 16384  # entries that one task compares with as many others
LEAF = 64              # a ball of so few entries isn't split
SLACK = 1e-7           # distances this close to a bound are looked at one by one


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not only zeros."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column as rows of length 1. Each is scaled by its
    largest component first, so that squares neither overflow nor vanish."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.array(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


@dataclass
class Ball:
    centre: np.ndarray
    radius: float          # distance of the farthest entry from the centre
    rows: np.ndarray
    parts: list[Ball] = field(default_factory=list)


def _distance(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (x @ centre)))


def cover_tree(x: np.ndarray) -> Ball:
    """Balls around entries, each level with at most half the radius of the one
    above. Where half the radius would scatter a ball into single entries, the
    ball stays whole."""
    def ball(centre: np.ndarray, rows: np.ndarray) -> Ball:
        return Ball(centre, float(_distance(x[rows], centre).max()), rows)

    root = ball(x[0], np.arange(len(x)))
    todo = [root]
    while todo:
        node = todo.pop()
        if len(node.rows) <= LEAF or node.radius <= SLACK:
            continue
        own = x[node.rows]
        nearest = _distance(own, node.centre)
        place = np.zeros(len(own), np.int64)
        centres = [node.centre]
        # The farthest entry becomes the next centre until all are covered.
        while nearest.max() > node.radius / 2 and len(centres) * LEAF <= 8 * len(own):
            centres.append(own[int(np.argmax(nearest))])
            distance = _distance(own, centres[-1])
            closer = distance < nearest
            nearest[closer], place[closer] = distance[closer], len(centres) - 1
        if nearest.max() <= node.radius / 2:
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(len(centres) + 1))
            node.parts = [ball(c, node.rows[order[low:high]])
                          for c, low, high in zip(centres, bounds[:-1], bounds[1:]) if high > low]
            todo += node.parts
    return root


class Groups:
    """Groups of rows joined so far, each named by its smallest row."""

    def __init__(self, n: int) -> None:
        self.top = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[k]`` and ``b[k]`` for all k at once."""
        while len(a):
            a, b = self.top[a], self.top[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.top, np.maximum(a, b), np.minimum(a, b))
            while (self.top[self.top] != self.top).any():
                self.top = self.top[self.top]


def near_pairs(x: np.ndarray, y: np.ndarray | None, weight_x: np.ndarray, weight_y: np.ndarray | None,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows of ``x`` with all of ``y``, or with each other if ``y`` is None.

    Returns for each row (those of ``y`` after those of ``x``) the summed weights
    of the others near it, and the smallest row of its group."""
    alone = y is None
    both, weight = (x, weight_x) if alone else (np.concatenate([x, y]), np.concatenate([weight_x, weight_y]))
    base = 0 if alone else len(x)
    near, groups = np.zeros(len(both), np.int64), Groups(len(both))
    reach = math.sqrt(2 - 2 * cosine)
    left = cover_tree(x)
    todo = [(left, left if alone else cover_tree(y))]
    while todo:
        a, b = todo.pop()
        same = a is b
        gap = 0.0 if same else float(_distance(a.centre[None], b.centre)[0])
        if gap - a.radius - b.radius > reach + SLACK:
            continue
        rows, others = a.rows, b.rows + base
        if gap + a.radius + b.radius < reach - SLACK:
            near[rows] += weight[others].sum() - (weight[rows] if same else 0)
            if not same:
                near[others] += weight[rows].sum()
            groups.join(np.append(rows, others), np.full(len(rows) + len(others), rows[0]))
        elif not a.parts and not b.parts:
            for low in range(0, len(rows), 1024):
                part = rows[low:low + 1024]
                for right in range(low if same else 0, len(others), 4096):
                    other = others[right:right + 4096]
                    i, j = np.nonzero(both[part] @ both[other].T >= cosine)
                    if same:  # each pair once
                        once = low + i < right + j
                        i, j = i[once], j[once]
                    i, j = part[i], other[j]
                    np.add.at(near, i, weight[j])
                    np.add.at(near, j, weight[i])
                    groups.join(i, j)
        elif same:
            todo += [(p, q) for k, p in enumerate(a.parts) for q in a.parts[k:]]
        elif a.parts and (not b.parts or a.radius >= b.radius):
            todo += [(p, b) for p in a.parts]
        else:
            todo += [(a, q) for q in b.parts]
    return near, groups.top


def _visits(batches: Iterator[pa.RecordBatch], centres: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """The cell of each entry (home) and the later cells that it visits."""
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    for batch in batches:
        for low in range(0, batch.num_rows, 2048):
            part = batch.slice(low, 2048)
            closeness = unit_rows(part.column("vector")) @ centres.T
            home = closeness.argmax(1)
            rows = np.arange(len(home))
            # The distance to the plane between both centres, times that between them.
            beyond = closeness[rows, home][:, None] - closeness
            visit = (beyond <= reach * apart[home]) & (np.arange(len(centres)) > home[:, None])
            visit[rows, home] = True
            row, cell = np.nonzero(visit)
            out = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])], [*out.schema.names, "cell", "home"])


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Near entries of one task: counts, and a link to one entry of each one's group."""
    x, weight, entry = unit_rows(rows["vector"]), rows["n"].to_numpy(), rows["entry"].to_numpy()
    order = np.argsort(~np.array(rows["first"]), kind="stable")
    x, weight = x[order], weight[order]
    n = int(np.count_nonzero(rows["first"]))
    if rows["low"][0] == rows["high"][0]:
        near, top = near_pairs(x, None, weight, None, cosine)
    elif 0 < n < len(x):
        near, top = near_pairs(x[:n], x[n:], weight[:n], weight[n:], cosine)
    else:
        near, top = np.zeros(len(x), np.int64), order
    entry = entry[order]
    keep = near > 0
    return pa.table({"entry": entry[keep], "near": near[keep], "other": entry[top][keep]})


def near_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, cell_entries: int = CELL_ENTRIES,
                 block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) with at least that ``cosine``, which must be above 0.

    Returns one row per row: vec_id, n_links (other rows linked with it),
    component_id (the smallest vec_id that links reach, its own included) and
    kept (whether that is its own). Vectors that are null, empty, zero or hold a
    null or non-finite component have no links; neither have rows without a
    vec_id, whose component_id is null and which aren't kept. Vectors of different length aren't compared. Rows
    that repeat a vec_id count as rows of their own.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine lies above 0 and up to 1")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = usable(F.col("vector")) & F.col("vec_id").isNotNull()
    # Minus zero equals zero; two hashes stand for a vector when entries are joined back.
    even = F.transform("vector", lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))
    rows = rows.withColumn("vector", F.when(fine, even))
    keys = [F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), "vector").alias("two")]
    entries = checkpointed(rows.where("vector is not null").groupBy(*keys).agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("n"), F.any_value("vector").alias("vector"))
        .withColumn("entry", F.monotonically_increasing_id()).withColumn("dim", F.size("vector")))

    found = None
    for size, n in sorted((r["dim"], r["count"]) for r in entries.groupBy("dim").count().collect()):
        part = _near_entries(entries.where(F.col("dim") == size).select("entry", "n", "vector"), n, cosine,
                             cell_entries, block_entries)
        found = part if found is None else found.union(part)
    result = rows.select("vec_id", *keys)
    if found is None:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.col("vec_id").isNotNull().alias("kept"))
    found = checkpointed(found)
    groups = components(found.select(F.col("entry").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "entry")
    named = entries.drop("vector").join(groups, "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    near = found.groupBy("entry").agg(F.sum("near").alias("near"))
    known = named.join(smallest, "component").join(near, "entry", "left").select(
        "one", "two", "component_id", (F.coalesce("near", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return result.join(known, ["one", "two"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def _near_entries(entries: DataFrame, n: int, cosine: float, cell_entries: int, block_entries: int) -> DataFrame:
    """For entries of one length: entry, near (rows near it) and other (one of its group), in parts to be summed."""
    cells = min(MOST_CELLS, -(-n // cell_entries))
    centres = unit_rows(entries.orderBy(F.xxhash64("vector"), "entry").limit(cells).select("vector").toArrow()["vector"])
    shared = entries.sparkSession.sparkContext.broadcast(centres)
    placed = checkpointed(entries.mapInArrow(lambda batches: _visits(batches, shared.value, cosine),
                                             "entry long, n long, vector array<double>, cell int, home boolean"))
    # Blocks of a cell's own entries meet each other and every block of visitors.
    blocks = lambda own: F.ceil(F.count(F.when(F.col("home") == own, 1)) / block_entries).cast("int")
    sizes = placed.groupBy("cell").agg(blocks(True).alias("own"), blocks(False).alias("guests"))
    share = lambda count: F.pmod(F.xxhash64("entry"), F.col(count)).cast("int")
    met = placed.join(sizes.where("own > 0"), "cell").withColumn(
        "block", F.when(F.col("home"), share("own")).otherwise(F.col("own") + share("guests")))
    others = F.sequence(F.lit(0), F.when(F.col("home"), F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1)
    met = met.withColumn("with", F.explode(others)).select(
        "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        (F.col("block") <= F.col("with")).alias("first"), "entry", "n", "vector")
    return met.groupBy("cell", "low", "high").applyInArrow(
        lambda rows: _compare(rows, cosine), "entry long, near long, other long")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
