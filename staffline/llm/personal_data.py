"""Find personal data and secrets in texts.

Fixed patterns find what has a strict form. A linear-chain conditional random
field over the shapes of words finds more: secrets, and data in forms that the
patterns don't know. It learns from a small table of labelled words. Lines are
its sequences, and all lines of a slice of texts are decoded side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from staffline.llm.bytepieces import strings
from staffline.llm.textwords import NOT_SPACE, byte_set, map_texts, text_buffer, word_bounds

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS, "secret")
LABELLED_WORDS = 100_000  # the most labelled words that a model learns from
BLOCK_WORDS = 200_000     # words whose lines are decoded at once
SEARCH_BYTES = 1 << 18    # text searched at once; its words' features take over a hundred times as much

# Local parts are looked for backwards from each @, so that long runs without
# one cost nothing.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card numbers and phone numbers: (kind, start,
    end) in characters, by kind and then start."""
    out = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return out
    if "." in text:
        out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                                    for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m.group())) <= 15]
    return out


# Signs whose presence in a word is a feature of its own.
_SHAPES = np.zeros(256, np.uint16)
for _k, _table in enumerate((byte_set((97, 122)), byte_set((65, 90)), byte_set((48, 57)), byte_set((128, 255)),
                             *(byte_set(*((ord(c), ord(c)) for c in signs))
                               for signs in ("@", ".", "-", "+", "()", "\"'`", "=:", "_/", "!?*#$%&|,;")))):
    _SHAPES[_table] |= 1 << _k
_SHAPE_BITS = 13
_LENGTHS = np.array([2, 3, 5, 8, 12, 16, 20, 28, 40])
_FEATURES = _SHAPE_BITS + len(_LENGTHS) + 1 + 4 + 5


def word_shapes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shape features of words: kinds of characters, length, share of digits, and
    how often small letters, capitals and digits take turns. A small letter after
    a capital is no turn, so names made of several words have few."""
    out = np.zeros((len(starts), _FEATURES), np.float32)
    if not len(starts):
        return out
    spans = np.stack([starts, ends], 1).ravel()
    padded = np.append(_SHAPES[buffer], 0)
    bits = np.bitwise_or.reduceat(padded, spans)[::2]
    out[:, :_SHAPE_BITS] = (bits[:, None] >> np.arange(_SHAPE_BITS)) & 1
    length = ends - starts
    rows = np.arange(len(starts))
    out[rows, _SHAPE_BITS + np.searchsorted(_LENGTHS, length, "right")] = 1
    digits = np.add.reduceat(((padded >> 2) & 1).astype(np.int64), spans)[::2]
    out[rows, _SHAPE_BITS + len(_LENGTHS) + 1 + np.minimum(3, 4 * digits // np.maximum(length, 1))] = 1
    kind = padded & 7
    turn = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & ~((kind[:-1] == 2) & (kind[1:] == 1))
    before = np.append(0, np.cumsum(turn, dtype=np.int32))
    turns = before[ends - 1] - before[starts]
    out[rows, _FEATURES - 5 + np.where(turns == 0, 0, 1 + np.minimum(3, 8 * turns // length))] = 1
    return out


def with_neighbours(shapes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Features of each word, of the one before and after it in its line, and a constant."""
    same = line[1:] == line[:-1]
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    before[1:][same] = shapes[:-1][same]
    after[:-1][same] = shapes[1:][same]
    return np.concatenate([shapes, before, after, np.ones((len(shapes), 1), np.float32)], 1)


class LineTable:
    """Words of lines laid out as [position, line], longest lines first."""

    def __init__(self, line: np.ndarray) -> None:
        first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        length = np.diff(np.append(first, len(line)))
        order = np.argsort(-length, kind="stable")
        self.first, self.length = first[order], length[order]
        # open[t]: lines with a word at position t; these come first.
        self.open = [int(n) for n in np.searchsorted(-self.length, -np.arange(1, self.length[0] + 1), "right")]

    def at(self, position: int) -> np.ndarray:
        return self.first[:self.open[position]] + position


class ShapeField:
    """A linear-chain conditional random field: label weights for the features
    of a word, and weights for each label after each other one."""

    def __init__(self) -> None:
        self.emit = np.zeros((3 * _FEATURES + 1, len(LABELS)), np.float32)
        self.move = np.zeros((len(LABELS), len(LABELS)), np.float32)

    def fit(self, features: np.ndarray, line: np.ndarray, labels: np.ndarray, steps: int = 120,
            rate: float = 0.1, decay: float = 1e-3) -> ShapeField:
        """Raise the probability of the labels by gradient steps of adapted size
        (Adam), with the sums over all labellings from a forward and a backward pass."""
        table = LineTable(line)
        n = len(labels)
        gold = np.eye(len(LABELS), dtype=np.float32)[labels]
        same = line[1:] == line[:-1]
        gold_moves = gold[:-1][same].T @ gold[1:][same]
        state = [(w, np.zeros_like(w), np.zeros_like(w)) for w in (self.emit, self.move)]
        for step in range(1, steps + 1):
            scores = features @ self.emit
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            for t in range(len(table.open)):
                now = table.at(t)
                forward[now] = scores[now]
                if t:
                    forward[now] += np.logaddexp.reduce(forward[now - 1][:, :, None] + self.move, 1)
            for t in range(len(table.open) - 1, 0, -1):
                now = table.at(t)
                backward[now - 1] = np.logaddexp.reduce((scores[now] + backward[now])[:, None, :] + self.move, 2)
            share = forward + backward
            total = np.logaddexp.reduce(share, 1, keepdims=True)
            share = np.exp(share - total)
            pairs = (forward[:-1][same][:, :, None] + self.move
                     + (scores + backward)[1:][same][:, None, :] - total[1:][same][:, :, None])
            slopes = (features.T @ (gold - share), gold_moves - np.exp(pairs).sum(0))
            for (weight, mean, square), slope in zip(state, slopes):
                slope = slope / n - decay * weight
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return self

    def decode(self, features: np.ndarray, line: np.ndarray) -> np.ndarray:
        """The most probable labels of all lines (Viterbi)."""
        if not len(line):
            return np.zeros(0, np.int64)
        table = LineTable(line)
        best = features @ self.emit
        back = np.zeros(best.shape, np.int8)
        for t in range(1, len(table.open)):
            now = table.at(t)
            reach = best[now - 1][:, :, None] + self.move
            back[now] = reach.argmax(1)
            best[now] += reach.max(1)
        out = np.zeros(len(line), np.int64)
        last = table.first + table.length - 1
        out[last] = best[last].argmax(1)
        for t in range(len(table.open) - 1, 0, -1):
            now = table.at(t)
            out[now - 1] = back[now, out[now]]
        return out


def example_lines(lines: int = 400, seed: int = 7) -> Iterator[tuple[int, str, str]]:
    """Labelled words (line, word, label), made by rule: plain words and numbers
    with invented personal data and secrets between them."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzéüñ"))
    word = lambda low=1, high=12: "".join(rng.choice(letters, rng.integers(low, high)))
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *x: x[rng.integers(len(x))]

    def plain() -> str:
        w = word()
        return pick(w, w, w, w, w.upper(), w.capitalize(), w + pick(".", ",", "!!", "***", "%%%", "###", "&&&", "$$$"), "|", "=",
                    digits(rng.integers(1, 5)), digits(2) + "%", "(" + w + ")", digits(4) + "-" + digits(2), digits(1) + "." + digits(1),
                    word() + "-" + word(), "http://" + word() + ".org/" + digits(3), '"' + w + '"', w + digits(1), long())

    def long() -> str:
        parts = [word(3) for _ in range(rng.integers(2, 7))]
        return pick(word(12, 50), word(12, 50).upper(), "".join(p.capitalize() for p in parts), pick("_", "-", "/", ".").join(parts),
                    "https://www." + word(3) + ".com/" + "/".join(parts), pick(*"-=*_#.xé") * int(rng.integers(3, 60)), "@" + word(3), "+", "+" + word(),
                    "(" + digits(1) + ")", parts[0] + "@", "語" * int(rng.integers(1, 20)), word(2, 14).upper() + ".!!", word(2, 14).upper() + "!!", word(12, 30) + digits(rng.integers(1, 5)))

    def email() -> list[str]:
        return [pick(word(), word() + "." + digits(2)) + "@" + word(3) + pick(".", digits(1) + ".") + word(2, 4)]

    def ip() -> list[str]:
        return [".".join(str(rng.integers(1, 256)) for _ in range(4)) + pick("", "", ":" + digits(4), ",")]

    def card() -> list[str]:
        return pick([digits(16)], [digits(4) for _ in range(4)], ["-".join(digits(4) for _ in range(4))])

    def phone() -> list[str]:
        return pick(["+" + digits(1), "(" + digits(3) + ")", digits(3) + "-" + digits(4)], ["(" + digits(3) + ")", digits(3) + "-" + digits(4)],
                    ["+" + digits(11)], [digits(3) + "-" + digits(3) + "-" + digits(4)], ["+" + digits(2), digits(3), digits(4), digits(3)])

    def secret() -> list[str]:
        signs = list(pick("0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        key = "".join(rng.choice(signs, rng.integers(20, 50)))
        return [pick("", '"', "'") + key + pick("", '"', '",', "'")]

    for k in range(lines):
        for _ in range(rng.integers(1, 4)):
            for _ in range(rng.integers(0, 7)):
                yield k, plain(), "other"
            label = pick("other", "other", *LABELS[1:], "secret")
            if label != "other":
                for w in {"email": email, "ip": ip, "card": card, "phone": phone, "secret": secret}[label]():
                    yield k, w, label
            if label == "phone" and rng.random() < 0.3:
                yield k, *ip(), "ip"
            yield k, plain(), "other"


def learn_field(rows: list[tuple[int, str, str]]) -> ShapeField:
    """A field from labelled words in order."""
    words = [r[1].encode() for r in rows]
    ends = np.cumsum([len(w) for w in words])
    line = np.array([r[0] for r in rows])
    shapes = word_shapes(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    return ShapeField().fit(with_neighbours(shapes, line), line, np.array([LABELS.index(r[2]) for r in rows]))


@lru_cache(1)
def default_field() -> ShapeField:
    return learn_field(list(example_lines()))


def field_from(labelled: DataFrame) -> ShapeField:
    """A field from a small table (line, position, word, label); of a larger one
    the first 100,000 words count."""
    rows = labelled.where("word <> ''").orderBy("line", "position").limit(LABELLED_WORDS)
    return learn_field([(r.line, r.word, r.label) for r in rows.collect()])


_TRIM = " \t.,;:!?\"'`*#$%&|=<>[]{}"


def field_spans(texts: pa.Array, field: ShapeField) -> list[list[tuple[str, int, int]]]:
    """Spans that the field finds in each text: (kind, start, end) in characters.
    Signs around a find don't belong to it."""
    buffer, offsets = text_buffer(texts)
    out: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    if not len(buffer):
        return out
    new_line = buffer == 10
    new_line[offsets[:-1][offsets[:-1] < len(buffer)]] = True
    line_start = np.flatnonzero(new_line)
    starts, ends = word_bounds(buffer, offsets, NOT_SPACE)
    line = np.searchsorted(line_start, starts, "right") - 1
    if not len(line):
        return out
    shapes = word_shapes(buffer, starts, ends)
    # Blocks of whole lines; a longer line is a block of its own.
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    cuts = np.append(first[np.append(True, first[1:] // BLOCK_WORDS != first[:-1] // BLOCK_WORDS)], len(line))
    labels = np.concatenate([field.decode(with_neighbours(shapes[a:b], line[a:b]), line[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
    first = np.flatnonzero((labels > 0) & np.append(True, (labels[1:] != labels[:-1]) | (line[1:] != line[:-1])))
    # Characters before a find: bytes since its text's start, without those inside characters.
    inside = np.flatnonzero((buffer & 0xC0) == 0x80)
    owners = np.searchsorted(offsets, starts[first], "right") - 1
    begins = offsets[owners]
    before = starts[first] - begins - (np.searchsorted(inside, starts[first]) - np.searchsorted(inside, begins))
    for a, text, start in zip(first.tolist(), owners.tolist(), before.tolist()):
        b = a
        while b + 1 < len(labels) and labels[b + 1] == labels[a] and line[b + 1] == line[a]:
            b += 1
        low = int(starts[a])
        found = buffer[low:int(ends[b])].tobytes().decode("utf-8", "replace")
        inner = found.strip(_TRIM)
        if inner:
            start += len(found) - len(found.lstrip(_TRIM))
            out[text].append((LABELS[labels[a]], start, start + len(inner)))
    return out


def untouched(spans: list[tuple[str, int, int]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The ``spans`` that share no character with one of ``known``."""
    known = sorted(known, key=lambda s: s[1])
    starts = [s[1] for s in known]
    reach = [0, *accumulate((s[2] for s in known), max)]  # furthest end of the first known ones
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[1]]


def all_spans(texts: pa.Array, field: ShapeField) -> tuple[list, list]:
    """Per text the spans of the patterns, and these with the field's spans that
    touch none of them; both by kind and then start."""
    base = [pattern_spans(t) for t in strings(texts)]
    full = []
    for known, more in zip(base, field_spans(texts, field)):
        more = untouched(more, known)
        full.append(sorted(known + more, key=lambda x: (LABELS.index(x[0]), x[1])) if more else known)
    return base, full


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def personal_data(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """Find personal data and secrets in each document.

    Returns ``row`` (the document's own columns), base (spans of the patterns)
    and spans (all spans), each a list of kind, start and end in characters. A
    null or empty text has none; repeated rows are each searched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or default_field())
    as_rows = lambda found: [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
    fields = [StructField("base", ArrayType(SPAN)), StructField("spans", ArrayType(SPAN))]
    return map_texts(docs, "text", fields, lambda texts: [as_rows(x) for x in all_spans(texts, shared.value)],
                     SEARCH_BYTES)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind, like ``<EMAIL>``."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """The documents with personal data and secrets masked in their texts; null
    stays null, and other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(field or default_field())

    def work(texts: pa.Array) -> list:
        _, spans = all_spans(texts, shared.value)
        return [[t if t is None or not s else masked(t, s) for t, s in zip(texts.to_pylist(), spans)]]

    made = map_texts(docs, "text", [StructField("clean", StringType())], work, SEARCH_BYTES)
    return made.select(*[F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def span_text(spans) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: doc_id, finds of the patterns per kind,
    a hash of their spans, and all spans."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
