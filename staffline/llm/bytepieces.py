"""Token ids of whole texts through a table of distinct pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
blank before it, a number, a run of signs) and then merges bytes within each.
Few pre-tokens make up most of a corpus, so each distinct one goes through the
tokenizer once and its pieces are looked up from then on. Texts are cut with
vector operations over code points; the pieces themselves always come from the
tokenizer file.

The table belongs to one Python worker and has a fixed size, so memory is
bounded however many distinct words a corpus has.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from staffline.llm.textwords import mixed, span_hashes

TABLE_BITS = 20
WIDTH = 8  # a pre-token of more pieces is not kept in the table

SPACE, LETTER, NUMBER, SIGN, UNKNOWN = range(5)

#: Letters that make one pre-token with the apostrophe before them.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def char_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its kind and a random 64-bit code."""
    kind = np.full(0x110000, UNKNOWN, np.uint8)
    first = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    for point in range(0x110000):
        category = unicodedata.category(chr(point))
        if category != "Cn":
            kind[point] = first.get(category[0], SIGN)
    kind[9:14] = SPACE
    kind[0x85] = SPACE
    return kind, mixed(np.arange(1, 0x110001, dtype=np.uint64))


def pretoken_starts(chars: np.ndarray, kind: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First character of every pre-token, in order.

    Runs of letters, numbers or signs are pre-tokens and take one blank before
    them. The last white-space character before such a run stands apart from
    the white space before it. ``'s`` and the like are pre-tokens of their own
    where a sign run starts with the apostrophe.
    """
    n = len(chars)
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    space = kind == SPACE
    before_space = np.empty(n, bool)
    before_space[0] = False
    before_space[1:] = space[:-1]
    change = np.empty(n, bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    change |= text_start[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = chars[:-1] == 32
    blank_before &= ~text_start[:-1]
    start = change & ~(~space & blank_before)
    # The last white space of a run that other text follows.
    last = np.zeros(n, bool)
    last[:-1] = space[:-1] & ~space[1:] & ~text_start[1:-1]
    start |= last
    quotes = np.flatnonzero((chars == 39) & start)
    if len(quotes):
        ends = np.append(offsets[1:], n)[np.searchsorted(offsets[1:], quotes, "right")]
        at = lambda k: np.where(quotes + k < ends, chars[np.minimum(quotes + k, n - 1)], 0)
        one, two = at(1), at(2)
        length = np.zeros(len(quotes), np.int64)
        length[np.isin(one, [ord(c) for c in SHORT_ENDINGS])] = 2
        for pair in LONG_ENDINGS:
            length[(one == ord(pair[0])) & (two == ord(pair[1]))] = 3
        quotes, length, ends = quotes[length > 0], length[length > 0], ends[length > 0]
        start[quotes + 1] = False
        rest = quotes + length
        rest = rest[rest < ends]
        # A blank after the ending already starts the next pre-token itself.
        start[rest] = True
    return np.flatnonzero(start)


class PieceTable:
    """Pieces of pre-tokens, from a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.specials = [x["content"] for x in spec.get("added_tokens") or []]
        steps = spec.get("pre_tokenizer") or {}
        # Other kinds of tokenizer cut texts by other rules: they get whole texts.
        self.cuts = (steps.get("type") == "ByteLevel" and steps.get("use_regex", True)
                     and not steps.get("add_prefix_space") and not spec.get("normalizer"))
        self.merger = self._merger(spec)
        self.mask = np.uint64((1 << TABLE_BITS) - 1)
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.sizes = np.zeros(1 << TABLE_BITS, np.uint8)
        self.pieces = np.zeros((1 << TABLE_BITS, WIDTH), np.uint32)

    def _merger(self, spec: dict):
        """A faster encoder for single pre-tokens with the same merges, where
        the file numbers its tokens in merge order; else None."""
        import tiktoken

        model = spec["model"]
        if (not self.cuts or model.get("type") != "BPE" or model.get("ignore_merges")
                or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")):
            return None
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        ids = [model["vocab"].get(a + b) for a, b in pairs]
        if None in ids or any(a >= b for a, b in zip(ids, ids[1:])):
            return None
        # Printable stand-ins for bytes: themselves where printable, else from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
        special = set(self.specials)
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in model["vocab"].items() if token not in special}
        if any(bytes([b]) not in ranks for b in range(256)):
            return None
        return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of single pre-tokens, one after the other, and their bounds."""
        if self.merger is not None:
            encode = self.merger.encode_ordinary
            found = [encode(x) for x in words]
        else:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        begin = np.zeros(len(found) + 1, np.int64)
        np.cumsum([len(x) for x in found], out=begin[1:])
        return np.fromiter(chain.from_iterable(found), np.uint32, begin[-1]), begin

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _cut(self, texts: list[str]):
        """For each pre-token its slot in the table, its number of pieces and
        whether the table has it; where it hasn't, the slot is its first place
        in the returned pool of pieces. Last, each text's first pre-token."""
        kind_of, code_of = char_tables()
        joined = "".join(texts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(x) for x in texts], out=offsets[1:])
        if not len(chars):
            none = np.zeros(0, np.int64)
            return none, none, none.astype(bool), none, np.zeros(len(texts) + 1, np.int64)
        starts = pretoken_starts(chars, kind_of[chars], offsets[:-1][np.diff(offsets) > 0])
        ends = np.append(starts[1:], len(chars))
        hashes = span_hashes(code_of[chars], starts, ends)
        slots = (hashes & self.mask).astype(np.int64)
        found = (self.keys[slots] == hashes) & (self.sizes[slots] > 0)
        sizes = self.sizes[slots].astype(np.int64)
        lost = np.flatnonzero(~found)
        pool = np.zeros(0, np.uint32)
        if len(lost):
            keys, example, place = np.unique(hashes[lost], return_index=True, return_inverse=True)
            pool, begin = self._pieces([joined[a:b] for a, b in zip(starts[lost[example]].tolist(),
                                                                    ends[lost[example]].tolist())])
            counts = np.diff(begin)
            sizes[lost], slots[lost] = counts[place], begin[place]
            keep = np.flatnonzero((counts <= WIDTH) & (counts > 0))
            rows = np.zeros((len(keep), WIDTH), np.uint32)
            for k in range(WIDTH):
                more = np.flatnonzero(counts[keep] > k)
                rows[more, k] = pool[begin[keep[more]] + k]
            self._pending = ((keys[keep] & self.mask).astype(np.int64), keys[keep], counts[keep], rows)
        else:
            self._pending = None
        return slots, sizes, found, pool, np.searchsorted(starts, offsets)

    def _remember(self) -> None:
        if self._pending is not None:
            into, keys, counts, rows = self._pending
            # Of two words for one slot the later stays, in all columns alike.
            last = len(into) - 1 - np.unique(into[::-1], return_index=True)[1]
            self.keys[into[last]], self.sizes[into[last]], self.pieces[into[last]] = keys[last], counts[last], rows[last]

    def _apart(self, texts: list[str]) -> list[int]:
        """Texts that the tokenizer has to see whole: with special strings, or
        characters whose kind Python's tables don't know."""
        if not self.cuts:
            return list(range(len(texts)))
        kind_of, _ = char_tables()
        out = []
        for k, text in enumerate(texts):
            if any(s in text for s in self.specials):
                out.append(k)
            elif not text.isascii():
                points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
                if points.max() > 0x24F and (kind_of[points] == UNKNOWN).any():
                    out.append(k)
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Pieces of each text, without making its ids."""
        apart = self._apart(texts)
        rest = list(texts)
        for k in apart:
            rest[k] = ""
        _, sizes, _, _, first = self._cut(rest)
        if len(sizes):
            self._remember()
        total = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=total[1:])
        out = total[first[1:]] - total[first[:-1]]
        for k in apart:
            out[k] = len(self._whole(texts[k]))
        return out

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        apart = self._apart(texts)
        rest = list(texts)
        for k in apart:
            rest[k] = ""
        slots, sizes, found, pool, first = self._cut(rest)
        total = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=total[1:])
        flat = np.zeros(total[-1], np.uint32)
        if len(sizes):
            known = np.flatnonzero(found)
            for k in range(WIDTH):
                known = known[sizes[known] > k]
                flat[total[known] + k] = self.pieces[slots[known], k]
            lost = np.flatnonzero(~found)
            k = 0
            while len(lost := lost[sizes[lost] > k]):
                flat[total[lost] + k] = pool[slots[lost] + k]
                k += 1
            self._remember()
        out = [flat[total[a]:total[b]] for a, b in zip(first[:-1], first[1:])]
        for k in apart:
            out[k] = self._whole(texts[k])
        return out


@lru_cache(1)
def piece_table(path: str) -> PieceTable:
    """The worker's table for a tokenizer file."""
    return PieceTable(path)


def strings(texts: pa.Array) -> list[str]:
    return [x or "" for x in texts.to_pylist()]
