"""Mined phrases against counting every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from staffline.llm import phrases

PIECES = re.compile("[.,;:!?\x0a-\x0d]")
WORDS = re.compile("[^\x20\x09]+")


def by_hand(rows, least, top, longest=5):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in PIECES.split(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")):
            words = WORDS.findall(piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:i + k]) for p, a in found.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if a >= counts[(p[0], *p[i:i + k])]}
    ranked = {}
    for p, a in found.items():
        if p not in inside:
            n = total[p[0]]
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            l, r = min(cuts, key=lambda x: 1000 * a * n // (x[0] * x[1]))
            ranked.setdefault(p[0], []).append((-(1000 * a * n // (l * r)), -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang, own in ranked.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1))


def check(docs, rows, least, top=2000):
    got = phrases.mined(docs, least=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = by_hand(rows, least, top)
    assert sorted(map(tuple, got.collect())) == want
    return want


def test_made_texts(spark):
    # Invented words with planted phrases, phrases that overlap themselves, and odd texts.
    rng = np.random.default_rng(3)
    planted = ["red Hot chili", "a a a a", "ünder the Öld bridge now", "x y", "one, two. three"]
    rows = [(None, None), ("en", ""), ("en", "  "), ("en", "..,;"), ("fr", "b " * 9000), ("en", "a\ta\rb\nc\x0bd\x0ce")]
    for k in range(300):
        words = rng.choice([*"abcdefgh", *planted, "é", "."], 40).tolist()
        rows.append((["en", "fr", None, ""][k % 4], " ".join(words)))
    rows += [rows[-1]] * 5
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(3)
    assert len(check(docs, rows, 12)) > 200
    assert len(check(docs, rows, 12, top=7)) == 28
    assert phrases.mined(docs.limit(0)).count() == 0


def test_counts_beyond_64_bits(spark):
    numbers = spark.createDataFrame([(3 * 10**14, 9 * 10**15, 10**14, 10**14)], "a long, total long, l long, r long")
    assert numbers.selectExpr(phrases.SCORE).first()[0] == 1000 * 3 * 9 * 10**29 // 10**28


def test_stored_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text")
    check(rows, [tuple(r) for r in rows.collect()], 20)
