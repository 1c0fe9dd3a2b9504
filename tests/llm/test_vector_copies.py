"""Links between near-equal vectors against comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staffline.llm import vector_copies

SCHEMA = "vec_id long, embedding array<double>, near int, n int, entry int"


def by_hand(rows, cosine):
    unit = {}
    for k, (_, v) in enumerate(rows):
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            x = np.array(v) / np.abs(v).max()
            unit[k] = x / np.linalg.norm(x)
    links = {k: [j for j in unit if j != k and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= cosine] for k in unit}
    out = []
    for k, (own, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            for j in links.get(todo.pop(), []):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        least = min(rows[j][0] for j in seen)
        out.append((own, len(links.get(k, [])), least, own == least))
    return sorted(out)


def made_rows():
    """Chains, crowds of near copies, equal and scaled vectors, and odd ones."""
    rng = np.random.default_rng(4)
    rows = [rng.normal(size=8) for _ in range(150)]
    crowd = rng.normal(size=8)
    rows += [crowd + rng.normal(0, 0.02, 8) for _ in range(150)]
    rows += [crowd + rng.normal(0, 0.3, 8) for _ in range(100)]
    step = np.linspace(0, 3, 60)
    rows += [np.array([math.cos(a), math.sin(a), 0, 0, 0, 0, 0, 0]) for a in step]
    rows += [rows[0]] * 40 + [rows[0] * 3, rows[1] * 1e-200, rows[1] * 1e200, -rows[2]]
    rows = [x.tolist() for x in rows]
    rows += [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0, 2.0], [2.0, 4.0], [5.0], [-5.0]]
    order = rng.permutation(len(rows))
    return [(int(k), rows[at]) for k, at in enumerate(order)]


@pytest.mark.parametrize("sizes", [(8192, 16384), (40, 30), (1000, 50)])
def test_all_pairs(spark, sizes):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)
    got = vector_copies.near_vectors(docs, 0.95, *sizes)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 0.95)


def test_ids_that_repeat_or_lack(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (3, [0.0, 2.0]), (None, [1.0, 0.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_copies.near_vectors(docs).collect()), key=str)
    assert got == sorted([(1, 1, 1, True)] * 3 + [(3, 1, 1, False), (None, 0, None, False)], key=str)
    assert vector_copies.near_vectors(docs.limit(0)).count() == 0
    assert vector_copies.near_vectors(docs.where("vec_id is null")).count() == 1


def test_tree_covers_every_row_once_per_level():
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(12, 6))
    x = np.repeat(spots, 60, 0) + rng.normal(0, 0.05, (720, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    todo, deep = [vector_copies.cover_tree(x)], 0
    while todo:
        ball = todo.pop()
        assert (np.linalg.norm(x[ball.rows] - ball.centre, axis=1) <= ball.radius + 1e-6).all()
        if ball.parts:
            deep += 1
            assert sorted(np.concatenate([p.rows for p in ball.parts])) == sorted(ball.rows)
            assert all(p.radius <= ball.radius / 2 + 1e-6 for p in ball.parts)
        todo += ball.parts
    assert deep > 1
