"""Groups of near-equal documents against comparing all pairs, and the corpus pipeline."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staffline.llm import jaccard_join
from staffline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def groups_of(pairs, ids):
    top = {k: k for k in ids}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {k: find(k) for k in ids}


def by_hand(texts, size, percent):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    meet = defaultdict(set)
    for k, s in sets.items():
        for x in s:
            meet[x].add(k)
    pairs = {(a, b) for near in meet.values() for a in near for b in near if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {k: (len(sets[k]), g) for k, g in groups_of(links, texts).items()}


def check(docs, texts, size=4, percent=85):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs, size, percent).collect()}
    want = by_hand(texts, size, percent)
    assert got == want
    return want


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", 20)


def test_chains_and_crowds_of_copies(spark, small_blocks):
    # Invented words: a crowd of copies with other changes in each, a chain in
    # which only neighbours are alike, and texts that share a long passage.
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    texts = [None, "", " ", "one", "One", "two words", "two  WORDS", "é è ê ë", "x" * 30000]
    base = [word() for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 4)):
            copy[at] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(100)]
    for _ in range(15):
        texts.append(" ".join(chain))
        chain = chain[5:] + [word() for _ in range(5)]
    passage = [word() for _ in range(60)]
    texts += [" ".join([word() for _ in range(int(rng.integers(2, 60)))] + passage) for _ in range(60)]
    order = rng.permutation(len(texts))
    texts = {int(k): t for k, t in zip(order, texts)}
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in texts.items()], "doc_id long, text string, n int, key int").repartition(4)
    want = check(docs, texts)
    assert len({g for _, g in want.values()}) < len(texts) - 50
    assert jaccard_join.near_copies(docs.limit(0)).count() == 0
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in want.values()}


def test_stored_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    check(rows, {r.doc_id: r.text for r in rows.collect()})


def test_links_are_the_same_whichever_ngrams_count_as_common(spark, sf001, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in rows.collect()}
    found = np.unique(np.concatenate(list(jaccard_join.shingle_sets(pa.array(texts.values(), pa.string()), 4))))
    ranks = np.random.default_rng(4).integers(1, 64, len(found)).astype(np.uint64)
    for common in ((found[:0], ranks[:0]), (found, ranks)):
        monkeypatch.setattr(jaccard_join, "common_shingles", lambda docs, size: common)
        check(rows, texts)


def test_tree_passes_over_no_possible_pair():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.integers(1, 20, 300)[:, None], (300, jaccard_join.GROUPS)).astype(np.int32)
    points[150:] = np.maximum(0, points[:150] + rng.integers(-1, 2, (150, jaccard_join.GROUPS)))
    sizes = points.sum(1)
    tree = jaccard_join.CountTree(points, sizes)
    got = {(int(a), int(b)) for i, j in jaccard_join.tree_pairs(tree, tree, 85) for a, b in zip(i, j)}
    allowed = jaccard_join.may_link(points[:, None], points[None], sizes[:, None], sizes[None], 85)
    assert got == set(map(tuple, np.argwhere(allowed).tolist()))


def test_components(spark):
    rng = np.random.default_rng(2)
    links = [(k, k + 1) for k in range(200, 240)] + [(500, 500)] + rng.integers(0, 150, (80, 2)).tolist()
    ids = {x for pair in links for x in pair}
    frame = spark.createDataFrame([tuple(map(int, x)) for x in links], "a long, b long")
    got = {r.id: r.component for r in components(frame).collect()}
    assert got == {k: g for k, g in groups_of(links, ids).items() if k != g}
    assert components(frame.limit(0)).count() == 0


def test_pipeline(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema == docs.schema
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_language_stage_drops_only_texts_without_letters(spark):
    import corpus_pipeline

    texts = ["some words", "123 !!", None, "語", "", "É"]
    for language in (None, "en"):
        # A language on a text without letters teaches nothing.
        for named in (0, 1):
            rows = [(k, t, language if k == named else None) for k, t in enumerate(texts)]
            docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
            kept = corpus_pipeline.known_language(spark, docs, "")
            assert kept.schema == docs.schema
            assert sorted(kept.collect()) == [rows[0], rows[3], rows[5]]
