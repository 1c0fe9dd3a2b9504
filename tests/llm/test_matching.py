"""Benchmark overlap, url verdicts and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from staffline.llm import decontamination, topk_search, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def overlap(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        n = min(size, len(w))
        for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


# Made up: short items, repeated ones, items across a text's end, odd signs.
ITEMS = [(1, "One two three four"), (2, "three FOUR five"), (11, "é b"), (3, None), (4, ""), (5, "!!!"), (6, "one two three four"),
         (7, "x y z x y z x")]
TEXTS = ["one, two; three four five", "One two", "three four", None, "", "é-B", "x y z x y z x y z x", "two three",
         "a" * 5000, "four five one two three\x00four", "??", "É b"]


@pytest.mark.parametrize("part_bytes", [1 << 20, 20])
def test_overlap_with_a_benchmark(spark, part_bytes):
    docs = spark.createDataFrame([(k, t, 1, "n") for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string, spans int, items string").repartition(2)
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in decontamination.contamination(docs, bench, 4, part_bytes).collect()}
    assert got == {k: overlap(t, ITEMS, 4) for k, t in enumerate(TEXTS)}
    clean = decontamination.without_benchmark(docs, bench, 4)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, r in got.items() if not r[-1]}
    assert decontamination.contamination(docs, bench.limit(0), 4).where("contaminated").count() == 0
    assert decontamination.contamination(docs.limit(0), bench, 4).count() == 0


def test_overlap_in_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r[0]: tuple(r[1:]) for r in decontamination.document_contamination(spark, sf001).collect()}
    assert got == {r.doc_id: overlap(r.text, items, 10) for r in docs.collect()}
    assert any(r[-1] for r in got.values())


def verdict(url, kept):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [r for r in url_filter.SITE_RULES
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.text))
        return host, path, best.text, best.verdict
    return host, path, None, "allow" if url is None or kept.setdefault((host, path), url) == url else "block"


def check_urls(spark, urls):
    pages = spark.createDataFrame([(k, u, "x", True) for k, u in enumerate(urls)],
                                  "page_id long, url string, key string, spare boolean")
    kept = {}
    for u in sorted(u for u in urls if u is not None):
        verdict(u, kept)
    got = {r[0]: tuple(r[1:]) for r in url_filter.judged(pages).collect()}
    assert got == {k: verdict(u, kept) for k, u in enumerate(urls)}
    return got


def test_urls(spark):
    # Made up: no scheme, odd case, ports, rules that fit only in part.
    got = check_urls(spark, [None, "", "a.net/x", "http://A.NET/x", "http://net/", "http://a.net", "http://a.net?x/",
                             "https://b.example.NET/en/1", "https://b.example.net/EN/1", "http://xexample.com/de/1",
                             "http://example.com/de/1#a", "http://example.com/en/1", "http://example.com/en/1?x=1",
                             "http://example.com/en/1?x=1", "http://a.org/fr", "http://a.org/fr/", "://", "x://y://z/a"])
    assert got[11][-1] == "allow" and got[12][-1] == got[13][-1] == "block"
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_cascade_is_exact(spark):
    keys = [f"http://h{k % 97}.example.org/{k}" for k in range(6000)]
    listed = keys[::7]
    frame = lambda x: spark.createDataFrame([(k,) for k in x], "key string")
    levels = url_filter.cascade(frame(listed), frame(sorted(set(keys) - set(listed))))
    assert len(levels) > 1
    found = frame(keys).where(url_filter.in_cascade(url_filter.F.col("key"), levels))
    assert sorted(r.key for r in found.collect()) == sorted(listed)


def test_url_plans_stay_in_the_jvm(spark, sf001, capsys):
    url_filter.page_verdicts(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ReadSchema: struct<page_id:bigint,url:string>" in plan


def nearest_by_hand(rows, asked, top):
    fine = {k: np.floor(64 * np.array(v, float)).astype(int) for k, v in rows
            if v and None not in v and np.isfinite(v).all()}
    out = {}
    for q in asked:
        if q in fine:
            scored = [(-int(fine[q] @ v), k) for k, v in fine.items() if k != q and len(v) == len(fine[q])]
            for rank, (s, k) in enumerate(sorted(scored)[:top], 1):
                out[q, rank] = (k, -s)
    return out


@pytest.mark.parametrize("block_rows", [1 << 16, 70])
def test_nearest_vectors(spark, block_rows):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.4, 5).round(1).tolist()) for k in range(300)]
    rows += [(k, [0.5, -0.5, 0.0, 0.1, 0.2]) for k in range(300, 420)]  # one very common vector
    rows += [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0, 0.0]), (503, [float("nan")] * 5), (504, [1.0, 2.0]),
             (505, [float("inf")] * 5), (506, [0.0] * 5), (507, [-3.0, 3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = [k for k, _ in rows if k % 3 == 0]
    got = topk_search.nearest(frame, frame.where("vec_id % 3 = 0"), 7, block_rows=block_rows, block_queries=30)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == nearest_by_hand(rows, asked, 7)
    assert topk_search.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_nearest_vectors_with_very_large_components(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(0, 1, 4) * (10.0 ** rng.integers(0, 12) if k % 7 == 0 else 1)).tolist()) for k in range(200)]
    rows += [(300, [300_000.0, 0.0, 0.0, 0.0]), (301, [1e30, -1e30, 1e30, 0.0]), (302, [1e300, 0.0, 0.0, 0.0]), (303, [4e9] * 3)]
    fine = {k: [math.floor(64 * x) for x in v] for k, v in rows}
    want = {}
    for q in [k for k in fine if k % 3 == 0]:
        scores = [(-min(max(sum(a * b for a, b in zip(v, fine[q])), -1 << 63), (1 << 63) - 1), k)
                  for k, v in fine.items() if k != q and len(v) == len(fine[q])]
        want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(sorted(scores)[:7], 1)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk_search.nearest(frame, frame.where("vec_id % 3 = 0"), 7, block_rows=60, block_queries=30)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == want


def test_a_block_of_vectors_takes_little_memory():
    rng = np.random.default_rng(7)
    n, dim = topk_search.BLOCK_ROWS, 64
    vectors = rng.normal(0, 64, (n, dim)).astype(np.int32)
    table = lambda ids: pa.table({
        "id": ids, "dim": pa.array([dim] * len(ids), pa.int32()), "near": pa.array(list(vectors[ids]), pa.list_(pa.int32())),
        "far": pa.nulls(len(ids), pa.list_(pa.float64()))})
    rows, asked = table(np.arange(n)), table(np.arange(0, n, n // 8))
    tracemalloc.start()
    try:
        found = topk_search.search_block(rows, asked, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 8 * 5
    assert peak < 64 << 20


def test_nearest_embeddings(spark, sf01):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    got = topk_search.nearest_embeddings(spark, sf01)
    want = nearest_by_hand(rows, [k for k, _ in rows if k % 20 == 0], 20)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got.collect()} == want
