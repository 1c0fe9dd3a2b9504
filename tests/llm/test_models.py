"""Language, personal data and language model: rules recomputed by hand,
accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffline.llm import language_id, personal_data, recurrent_lm

# Made up for these tests.
ODD = [None, "", " \n", "123 !!", "a", "É", "the " * 4000, "語語", "x" * 20000, "a͸b \x00 c"]


def odd_docs(spark):
    rows = [(k, t, "en" if k % 2 else None, "x", 1.0) for k, t in enumerate(ODD)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double").repartition(3)


def grams_by_hand(text):
    out = Counter()
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    for word in words:
        out.update(word)
    line = " " + " ".join(words) + " "
    out.update(line[i:i + 2] for i in range(len(line) - 1) if words)
    out.update(line[i:i + 3] for i in range(len(line) - 2) if words and line[i + 1] != " ")
    return out


def test_grams_of_several_texts():
    texts = ["Ab, c", "", "!!", "é", "  x--y  ", "aa aa", "d"]
    for text, grams in zip(texts, language_id.text_grams(texts), strict=True):
        assert sorted(language_id.counted(grams)[1].tolist()) == sorted(grams_by_hand(text).values())


def test_out_of_place_distance():
    profiles = language_id.Profiles({"a": [5, 6, 7], "b": [7, 6, 5], "c": [9]}, 3)
    assert profiles.judge(np.array([5, 5, 5, 6, 6, 7], np.uint32)) == ("a", 1.0)
    assert profiles.judge(np.array([7, 7, 6], np.uint32)) == ("b", 1.0)
    assert profiles.judge(np.array([1, 2], np.uint32)) == ("a", 0.0)
    assert profiles.judge(np.zeros(0, np.uint32)) == ("und", 0.0)


def test_language_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text")
    rows = language_id.document_languages(spark, sf01).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.98


def test_languages_of_odd_rows(spark):
    docs = odd_docs(spark)
    got = language_id.with_language(docs, language_id.learn_profiles(docs)).select("row.doc_id", "lang_pred", "score").collect()
    assert len(got) == 2 * len(ODD)
    for r in got:
        letters = any(c.isalpha() for c in ODD[r.doc_id] or "")
        assert (r.lang_pred == "und") == (not letters)
    none = language_id.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language_id.with_language(docs, none).collect()} == {"und"}


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_hand(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m.group())
            if kind == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            if kind == "card":
                odd = sum(int(d) for d in digits[-1::-2])
                even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
                if not 16 <= len(digits) <= 19 or (odd + even) % 10:
                    continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    rng = np.random.default_rng(2)
    # Invented text of the signs that the patterns turn on.
    signs = list("0123456789" "444" "..@@++--  ()ab_%é\n")
    for _ in range(6000):
        text = "".join(rng.choice(signs, 60))
        assert personal_data.pattern_spans(text) == spans_by_hand(text)
    fixed = "x a.b@c.d_e@f.g.h 4111 1111 1111 1111, +1 (555) 010-9999. 10.0.0.255 1.2.3.4.5 256.1.1.1"
    assert personal_data.pattern_spans(fixed) == spans_by_hand(fixed) != []


def test_patterns_are_fast_on_long_runs():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "+1(" * 60_000, "a@" * 100_000, "a@b." * 50_000):
        personal_data.pattern_spans(text)


def test_field_labels_new_lines():
    rows = list(personal_data.example_lines(200, seed=99))
    words = [r[1].encode() for r in rows]
    ends = np.cumsum([len(w) for w in words])
    line = np.array([r[0] for r in rows])
    shapes = personal_data.word_shapes(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    got = personal_data.default_field().decode(personal_data.with_neighbours(shapes, line), line)
    want = np.array([personal_data.LABELS.index(r[2]) for r in rows])
    assert (got == want).mean() > 0.98 and (got == want)[want > 0].mean() > 0.95


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(4)
    field = personal_data.ShapeField()
    field.emit = rng.normal(size=(3, 6)).astype(np.float32)
    field.move = rng.normal(size=(6, 6)).astype(np.float32)
    line = np.array([0, 0, 0, 1, 2, 2])
    features = rng.normal(size=(6, 3)).astype(np.float32)
    scores = features @ field.emit
    got = field.decode(features, line)
    for rows in ([0, 1, 2], [3], [4, 5]):
        best = max(np.ndindex(*[6] * len(rows)), key=lambda y: sum(scores[r, k] for r, k in zip(rows, y))
                   + sum(field.move[a, b] for a, b in zip(y, y[1:])))
        assert got[rows].tolist() == list(best)


def test_personal_data_in_documents(spark):
    # Invented data.
    texts = ODD + ["é mail jo.12@mail3.example.com or +1 (017) 555-7713 now", 'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" x']
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.row.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for k, text in enumerate(texts):
        assert [tuple(s) for s in found[k].base] == spans_by_hand(text or "")
    (secret,) = found[len(texts) - 1].spans
    assert (secret.kind, texts[-1][secret.start:secret.end]) == ("secret", texts[-1].split('"')[1])
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert [got[k] for k in range(len(ODD))] == ODD
    assert got[len(ODD)] == "é mail <EMAIL> or <PHONE> now" and got[len(ODD) + 1] == 'token = "<SECRET>" x'


def test_secrets_with_few_digits():
    # Invented keys, and words that are none.
    keys = ["qGzRbXwTnKcVhLpJdMsY", "vT7kQxRmZbWcHnLpJdFs", "Xk2PqLmWzRtYbN9vCsGh"]
    plain = ["internationalisation", "INTERNATIONALISATION", "getElementsByClassName", "https://www.example.com/about/people",
             "some_long_name_of_a_table", "-" * 40, "語" * 20, "@someone", "a+b"]
    texts = [f"the key {k} is new" for k in keys] + [f"see {w} for more\nand {w}" for w in plain]
    found = personal_data.field_spans(pa.array(texts), personal_data.default_field())
    assert found == [[("secret", 8, 28)]] * len(keys) + [[]] * len(plain)


def test_spans_that_touch_no_known_one():
    rng = np.random.default_rng(0)
    for _ in range(300):
        spans, known = ([("x", int(a), int(a + n)) for a, n in zip(rng.integers(0, 60, k), rng.integers(1, 9, k))] for k in rng.integers(0, 8, 2))
        assert personal_data.untouched(spans, known) == [s for s in spans if all(s[2] <= a or s[1] >= b for _, a, b in known)]


def test_time_grows_with_the_finds_of_a_long_text():
    # Made-up addresses.
    texts = ["é " + " ".join(f"mail user{k}.q7@host{k % 50}.example.org now" for k in range(n)) for n in (4000, 16000)]
    field, took = personal_data.default_field(), []
    for text in texts:
        begin = time.process_time()
        base, full = personal_data.all_spans(pa.array([text]), field)
        took.append(time.process_time() - begin)
        assert [text[a:b] for _, a, b in base[0]] == re.findall(r"user\S+", text)
    assert took[1] < 10 * took[0]


def test_a_batch_is_searched_in_small_parts(spark, monkeypatch):
    def spans(texts, field):
        assert texts.nbytes < 1 << 19
        return [[]] * len(texts), [[]] * len(texts)

    monkeypatch.setattr(personal_data, "all_spans", spans)
    docs = spark.createDataFrame([(k, "a " * 4096) for k in range(100)], "doc_id long, text string").coalesce(1)
    assert personal_data.without_personal_data(docs, personal_data.ShapeField()).where("text is not null").count() == 100


def test_query_of_personal_data(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data.document_personal_data(spark, sf001).collect():
        base = spans_by_hand(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in base) for k in BASE)
        assert set(joined.split(",")) <= set(r.spans.split(",")) | {""}


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return [*WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")), None]


def check_scores(rows, texts, training):
    counts = Counter(t for text in training for t in tokens_of(text))
    whole = sum(counts.values())
    for r in rows:
        tokens = tokens_of(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (whole + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), whole)
        assert r.base_score == pytest.approx(base, rel=1e-9, abs=1e-9)
        assert math.isfinite(r.score)


def test_scores_of_documents(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    rows = recurrent_lm.document_scores(spark, sf01).collect()
    assert {r.doc_id: r.held_out for r in rows} == held
    check_scores(rows, texts, [t for k, t in texts.items() if not held[k]])
    new = [r for r in rows if r.held_out]
    assert sum(r.score for r in new) > 0.97 * sum(r.base_score for r in new)


def test_scores_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = recurrent_lm.scored(docs, docs).collect()
    assert len(rows) == 2 * len(ODD)
    check_scores(rows, ODD, ODD * 2)
    check_scores(recurrent_lm.scored(docs, docs.limit(0)).collect(), ODD, [])
    assert recurrent_lm.scored(docs.limit(0), docs).count() == 0


def test_every_document_teaches_the_network(spark):
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(half, "a b " * 20).otherwise("c d " * 20).alias("text"))
    rows = recurrent_lm.scored(docs.where("doc_id < 20"), docs).collect()
    assert len({round(r.base_score, 3) for r in rows}) == 2
    assert all(r.score > 0.5 * r.base_score for r in rows)


def test_training_leaves_no_token_out():
    for size in (1, 15, 100, 5000):
        network, seen = recurrent_lm.GatedNetwork(np.ones(recurrent_lm.HEAD), 1, 1), set()
        network.gradients = lambda window, state: (seen.update(window[1:].ravel().tolist()), ({}, state))[1]
        assert network.fit([np.arange(1, size + 1)]) == size
        assert seen == set(range(1, size + 1))


def test_word_probabilities_sum_to_one():
    counts = np.arange(2000, 0, -1)
    network = recurrent_lm.GatedNetwork(counts[:recurrent_lm.HEAD].astype(float), 50, 7)
    state = np.random.default_rng(0).normal(size=(recurrent_lm.HIDDEN, 1)).astype(np.float32)
    kinds = np.arange(recurrent_lm.HEAD + 2)
    logs = network.log_probability(np.repeat(state.T, len(kinds), 0), kinds)
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = recurrent_lm.GatedNetwork(np.ones(recurrent_lm.HEAD), 1, 1)
    network.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in network.weights.items()}
    window = rng.integers(0, recurrent_lm.HEAD + 2, (5, 3))
    begin = np.zeros((recurrent_lm.HIDDEN, 3))

    def loss():
        state, total = begin, 0.0
        for now, then in zip(window, window[1:]):
            state, _ = network.step(network.weights["enter"][now].T, state)
            total -= network.log_probability(state.T, then).sum()
        return total

    slopes, _ = network.gradients(window, begin)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), weight.shape)
        weight[at] += 1e-5
        high = loss()
        weight[at] -= 2e-5
        low = loss()
        weight[at] += 1e-5
        assert slopes[name][at] == pytest.approx((high - low) / 2e-5, rel=1e-3)


def test_gradients_of_words_without_a_place_in_the_classes():
    rng = np.random.default_rng(2)
    frequent, rare, hidden = recurrent_lm.FREQUENT, recurrent_lm.RARE, recurrent_lm.HIDDEN
    network = recurrent_lm.GatedNetwork(np.ones(recurrent_lm.HEAD), 1, 1)
    network.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in network.weights.items()}
    begin = np.zeros((hidden, 2))
    for window in (np.array([[frequent, rare], [rare, frequent], [frequent, frequent]]),
                   np.array([[frequent, 5], [5, rare], [40, 5], [rare, frequent]])):

        def loss():
            state, total = begin, 0.0
            for now, then in zip(window, window[1:]):
                state, _ = network.step(network.weights["enter"][now].T, state)
                total -= network.log_probability(state.T, then).sum()
            return total

        slopes, _ = network.gradients(window, begin)
        for kind in np.unique(window[:-1]):
            for at in ((kind, 0), (kind, hidden), (kind, 3 * hidden - 1)):
                weight = network.weights["enter"]
                weight[at] += 1e-5
                high = loss()
                weight[at] -= 2e-5
                low = loss()
                weight[at] += 1e-5
                assert slopes["enter"][at] == pytest.approx((high - low) / 2e-5, rel=1e-3, abs=1e-8)


def test_state_is_carried_to_a_documents_end():
    network = recurrent_lm.GatedNetwork(np.ones(recurrent_lm.HEAD), 1, 1)
    network.end = 0
    rng = np.random.default_rng(1)
    lengths = [1, 700, 3, 40]
    kinds = rng.integers(0, recurrent_lm.HEAD + 2, sum(lengths))
    first = np.concatenate([[0], np.cumsum(lengths)])
    for k, got in enumerate(network.score(kinds, first)):
        state, last, total = np.zeros((recurrent_lm.HIDDEN, 1), np.float32), np.array([0]), 0.0
        for kind in kinds[first[k]:first[k + 1]]:
            state, _ = network.step(network.weights["enter"][last].T, state)
            last = np.array([kind])
            total += network.log_probability(state.T, last)[0]
        assert got == pytest.approx(total / math.log(10), rel=1e-4)


def test_folds_follow_the_id(spark):
    rows = spark.range(50).select("id", language_id.fold(F.col("id"), 10).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 10 for r in rows)
