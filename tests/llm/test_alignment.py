"""Token groups of two tokenizers against a plain walk over the libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staffline.llm import alignment

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def by_hand(texts):
    first, second = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    first.encode_special_tokens = True
    first.no_truncation()
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    spell_a = lambda k: bytes(byte_of[c] for c in first.id_to_token(k))
    spell_b = lambda k: (bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k)
                         else second.id_to_piece(k).replace("▁", " ").encode())
    made, counts = {}, Counter()
    for doc, text in texts.items():
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
            a = b = []
        groups, links, own_a, own_b = [], [], [], []
        at_a = at_b = 0
        rest = list(b)
        for k in a:
            own_a.append(k)
            at_a += len(spell_a(k))
            while at_b < at_a:
                own_b.append(rest.pop(0))
                at_b += len(spell_b(own_b[-1]))
            if at_a == at_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((k, own_b[-1]))
                own_a, own_b = [], []
        made[doc] = (len(a), len(b), groups, links)
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {doc: (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                  hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, (n_a, n_b, groups, links) in made.items()}


def check(docs, texts, **options):
    got = alignment.aligned(docs, BYTE_FILE, PIECE_FILE, **options)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == by_hand(texts)


@pytest.mark.parametrize("most", [1 << 20, 16])
def test_odd_texts(spark, most):
    words = "some words that wouldn't line up: naïve façade 12345 straße 日本語の文 \U0001f600\U0001f44d‍ "
    texts = [None, "", " ", "   ", "a", " a", "a ", "a  b   c", "\n", "a\n b\r\n\tc  \t d", "x▁y", "▁", "é ﬁ 　 \xa0 z",
             "<|endoftext|>", "a <|endoftext|> b </s><s><unk>", "<0x41> \x00 \x01", "x" * 5000, words * 400, "日本" * 3000,
             "I'll we've 's 'S don't", "....;;;;!!!! ?!", words]
    texts = dict(enumerate(texts + [words]))
    docs = spark.createDataFrame([(k, t, 1, 2, "x") for k, t in texts.items()],
                                 "doc_id long, text string, n_a int, id int, links string").repartition(3)
    check(docs, texts, most=most)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string")
    assert alignment.aligned(docs).count() == 2
    assert alignment.aligned(docs.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    check(rows, {r.doc_id: r.text for r in rows.collect()})
