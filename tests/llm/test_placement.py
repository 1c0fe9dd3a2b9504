"""Shards, token counts and packing against plain recomputation."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from staffline.llm import packing, sharding, token_counts
from staffline.llm.bytepieces import PieceTable, default_tokenizer

# Made up for these tests: odd white space, contractions, special strings,
# scripts without blanks, ties and repeated rows.
TEXTS = [None, "", " ", "a", "it's they'll 'S !'s don't'", "  two  blanks \n\n x\t'll", "<|endoftext|> end", "語 テスト１２",
         "a\u00a0b\u0085c ½ x² \u0378", "same text", "same text", "tail  ", "word " * 5000, "x" * 30000, "1234567 12.5%"]
SCHEMA = "doc_id long, text string, ids string, _part string, length string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "a", "b", "c", "d") for k, t in enumerate(TEXTS)] + [(3, "a", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_tokenizers_own(tokenizer):
    rng = np.random.default_rng(5)
    signs = list("  ''slre\n1!é t\t-_") + ["\u3000", "\x1c", "ß"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(signs, 25)) for _ in range(2000)]
    table = PieceTable(default_tokenizer())
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time from the table
        assert [x.tolist() for x in table.ids(texts)] == want
        assert table.count(texts).tolist() == [len(x) for x in want]


def test_tokenizers_of_other_kinds_see_whole_texts():
    from tokenizers import Tokenizer

    path = default_tokenizer("word_bpe_49k.json")
    texts = ["Hello  World", "", "it's"]
    want = [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids) for t in texts]
    assert PieceTable(path).count(texts).tolist() == want


def test_token_counts(docs, tokenizer):
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs).collect()}
    want = set()
    for k, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.add((k, len((text or "").encode()), n, n > 1024))
    assert got == want


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 50_000).astype(np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in (2, 3, 17, 40, 41):
        old, new = sharding.jump_hash(keys, shards - 1), sharding.jump_hash(keys, shards)
        moved = old != new
        assert (new[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.01
        assert np.bincount(new, minlength=shards).min() > 0.8 * len(keys) / shards


def test_shards_have_gapless_slots(docs):
    rows = sharding.sharded(docs, 4).collect()
    assert len(rows) == len(TEXTS) + 1
    slots = defaultdict(list)
    for r in rows:
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 4)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_written_shards_hold_whole_documents(docs, scratch):
    sharding.write_shards(docs.select("doc_id", "text"), os.path.join(scratch, "out"), 4)
    back = docs.sparkSession.read.parquet(os.path.join(scratch, "out"))
    assert Counter(map(tuple, back.select("doc_id", "text").collect())) == Counter(
        map(tuple, docs.select("doc_id", "text").collect()))


def check_packing(rows, texts, tokenizer, room):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        parts = sorted(by_doc[k], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert len(parts) == -(-len(ids) // room)
        at = 0
        for r in parts:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room
    return len(by_sequence)


def test_packing_round_trip(docs, tokenizer):
    texts = dict(enumerate(TEXTS))
    rows = packing.packed(docs.dropDuplicates(["doc_id"])).collect()
    check_packing(rows, texts, tokenizer, 1024)
    kept = packing.packed(docs.where("doc_id = 4"), keep_ids=True).first()
    assert tokenizer.decode(kept.ids[:-1]) == TEXTS[4]
    assert packing.packed(docs.limit(0)).count() == 0


def test_packing_is_tight(spark, sf01, tokenizer):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = packing.packed(docs).collect()
    n = check_packing(rows, {r.doc_id: r.text for r in docs.collect()}, tokenizer, 1024)
    assert n <= 1.01 * sum(r.length for r in rows) / 1024 + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    sizes = np.minimum(1 + rng.exponential(60 * (seed + 1), 3000).astype(int), 256)
    counts = Counter(sizes.tolist())
    bins = defaultdict(list)
    for size, first, last, sequence, offset, times in packing.plan(counts, 256):
        assert last >= first
        for k in range(last - first + 1):
            bins[sequence + k // times].append((offset + k % times * size, size))
    assert Counter(s for b in bins.values() for _, s in b) == counts
    for b in bins.values():
        ends = [o + s for o, s in sorted(b)]
        assert [o for o, _ in sorted(b)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(bins) <= 1.02 * sizes.sum() / 256 + 1


def test_two_small_pieces_replace_one_that_leaves_a_gap():
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = [1, 1, 2]
    assert sorted(packing.fill_one(left, 10)) == [2, 2, 6]
