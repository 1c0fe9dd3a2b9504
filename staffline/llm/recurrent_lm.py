"""Score whole documents with a gated recurrent language model.

The words of all training documents are counted first. The most frequent words
form classes: the network gives the probability of a class and of the word in
it. All other words share two more classes, in which a word's probability comes
from its count. So every text gets a probability, whatever its words.

All training documents train the network (numpy, backpropagation through
windows of a fixed length). Tasks train from the same weights, each on its own
documents; then the weights are averaged for the next round. Scoring runs in
tasks too, many documents side by side, and carries the network's state from
window to window to a document's end.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from staffline.llm.language_id import fold
from staffline.llm.stored import stored
from staffline.llm.textwords import NOT_SPACE, map_texts, slices, split_words
from staffline.operators.ranking import checkpointed

SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 19   # words whose counts all executors get; others are joined
CLASSES, CLASS_WORDS = 32, 32
HIDDEN = 24
WINDOW = 16                # tokens that an error is carried back in training
STREAMS = 64               # texts read side by side in training at least
LONGEST_STREAM = 1024      # tokens of a stream, before more are read side by side
PASSES = 2                 # how often training reads each document
SHARES = 4                 # rounds of a pass, each over other documents
ROW_TOKENS = 600_000       # tokens that are cut into streams together
SUMS = 64                  # tasks that add up the weights of a round before the last ones do
SCORE_BYTES = 4 << 20
SCORED_TOKENS = 16_000    # tokens whose states are kept at once in scoring

END = np.uint64(1)         # stands for the end of a text among word hashes
HEAD = CLASSES * CLASS_WORDS
FREQUENT, RARE = HEAD, HEAD + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, place = np.unique(np.concatenate([k[0] for k in kept]), return_inverse=True)
        return words, np.bincount(place, np.concatenate([k[1] for k in kept]), len(words)).astype(np.int64)

    def rows(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for part in slices(batches, "text"):
        kept.append((END[None], np.array([part.num_rows])))
        kept.append(np.unique(split_words(part.column("text"), NOT_SPACE).hashes, return_counts=True))
        if len(kept) > 20:
            kept = [merged()]
            if len(kept[0][0]) > 500_000:  # enough for one task's memory
                yield rows(*kept.pop())
    if kept:
        yield rows(*merged())


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every distinct word (as a 64-bit hash) and of text ends."""
    return docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words, found by hash in a table of fixed size, and
    what the training tokens add up to."""

    keys: np.ndarray
    counts: np.ndarray    # 0 in free slots
    kinds: np.ndarray     # place among the classes' words, or FREQUENT
    tokens: int
    words: int

    def __post_init__(self) -> None:
        self.logs = np.log10(self.counts + SMOOTHING)
        used = self.counts > 0
        own = used & (self.kinds == FREQUENT)
        self.frequent_sum = math.log10(max(1.0, (self.counts[own] + SMOOTHING).sum()))
        self.rare_sum = math.log10(self.tokens - int(self.counts.sum()) + SMOOTHING * (self.words - int(used.sum()) + 1))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot and kind of each word; RARE if the table doesn't have it."""
        slots = (words & np.uint64(len(self.keys) - 1)).astype(np.int64)
        known = (self.keys[slots] == words) & (self.counts[slots] > 0)
        return slots, np.where(known, self.kinds[slots], RARE)


def vocabulary(counts: DataFrame, most: int = FREQUENT_WORDS) -> Vocabulary:
    """Pick the frequent words: all with at least the count that ``most`` words reach."""
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    step = F.floor(F.log2("n") * 8)
    sizes = {r["step"]: r["count"] for r in counts.groupBy(step.alias("step")).count().collect()}  # under 512 rows
    least, taken = math.inf, 0
    for s in sorted(sizes, reverse=True):
        taken += sizes[s]
        if taken > most:
            break
        least = s
    table = counts.where(step >= least).toArrow() if sizes and least < math.inf else None
    words = table["word"].to_numpy().view(np.uint64) if table else np.zeros(0, np.uint64)
    n = table["n"].to_numpy() if table else np.zeros(0, np.int64)
    order = np.lexsort((words, -n))
    words, n = words[order], n[order]
    size = 1 << max(10, math.ceil(math.log2(4 * most)))
    keys, found = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    kinds = np.full(size, FREQUENT, np.int32)
    # Of two words for one slot the more frequent stays; the other one is rare.
    slots, first = np.unique((words & np.uint64(size - 1)).astype(np.int64), return_index=True)
    keys[slots], found[slots] = words[first], n[first]
    head = np.sort(first)[:HEAD]
    kinds[(words[head] & np.uint64(size - 1)).astype(np.int64)] = np.arange(len(head))
    return Vocabulary(keys, found, kinds, total["n"] or 0, total["words"])


class GatedNetwork:
    """A gated recurrent unit with class-factored output.

    ``enter`` holds what each kind of token adds to the update gate, the reset
    gate and the new state; ``carry`` what the state adds. ``to_class`` and
    ``to_word`` turn a state into scores of classes and of a class's words.
    States are kept with one column per text or token, so that numpy works along them.
    """

    end = 0    # kind of a text's end
    steps = 0  # training steps so far; they get smaller

    def __init__(self, counts: np.ndarray, frequent: float, rare: float, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        counts = np.append(counts, np.zeros(HEAD - len(counts))).reshape(CLASSES, CLASS_WORDS) + SMOOTHING
        mass = np.concatenate([counts.sum(1), [frequent + SMOOTHING, rare + SMOOTHING]])
        self.weights = {
            "enter": small(HEAD + 2, 3 * HIDDEN), "carry": small(3 * HIDDEN, HIDDEN),
            "to_class": small(CLASSES + 2, HIDDEN), "class_bias": np.log(mass / mass.sum()).astype(np.float32)[:, None],
            "to_word": small(CLASSES, CLASS_WORDS, HIDDEN),
            "word_bias": np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)[:, :, None],
        }

    def step(self, entered: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after one more token of each text, given its rows of ``enter`` as columns."""
        carry = self.weights["carry"] @ state
        gates = entered[:2 * HIDDEN] + carry[:2 * HIDDEN]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset, carried = gates[:HIDDEN], gates[HIDDEN:], carry[2 * HIDDEN:]
        new = reset * carried
        new += entered[2 * HIDDEN:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, (state, keep, reset, new, carried)

    def log_probability(self, states: np.ndarray, kinds: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log probability of each token after its state: of its class,
        and of the word in the class for the classes' own words. With ``slopes``
        adds the loss's gradients there instead, and returns that of the states."""
        w = self.weights
        states = states.T
        classes = np.minimum(kinds // CLASS_WORDS, CLASSES) + (kinds == RARE)
        bounds = np.cumsum(np.bincount(classes, minlength=CLASSES + 1)[:CLASSES]).tolist()
        # The classes' own words, class by class.
        order = np.argsort(classes.astype(np.int16), kind="stable")[:bounds[-1]]
        parts = [(c, slice(low, high)) for c, (low, high) in enumerate(zip([0, *bounds], bounds)) if low < high]

        def chosen(scores: np.ndarray, choice: np.ndarray) -> np.ndarray | None:
            # Log probability of each column's choice, or with slopes the scores become the loss's.
            at = np.arange(len(choice))
            scores -= scores.max(0)
            logs = scores[choice, at].astype(np.float64) if slopes is None else None
            np.exp(scores, out=scores)
            total = scores.sum(0)
            if slopes is None:
                return logs - np.log(total)
            scores *= 1 / total
            scores[choice, at] -= 1

        scores = w["to_class"] @ states
        scores += w["class_bias"]
        found = chosen(scores, classes)
        if slopes is not None:
            slopes["to_class"] += scores @ states.T
            slopes["class_bias"] += scores.sum(1, keepdims=True)
            found = w["to_class"].T @ scores
        own = states.take(order, 1, mode="clip")
        scores = np.empty((CLASS_WORDS, len(order)), states.dtype)
        for c, part in parts:
            np.matmul(w["to_word"][c], own[:, part], out=scores[:, part])
            scores[:, part] += w["word_bias"][c]
        logs = chosen(scores, kinds[order] % CLASS_WORDS)
        if slopes is None:
            found[order] += logs
            return found
        back = np.empty_like(own)
        if parts:
            sums = np.add.reduceat(scores, [part.start for _, part in parts], 1)
            slopes["word_bias"][[c for c, _ in parts], :, 0] += sums.T
        for c, part in parts:
            slopes["to_word"][c] += scores[:, part] @ own[:, part].T
            np.matmul(w["to_word"][c].T, scores[:, part], out=back[:, part])
        for row, more in zip(found, back):
            row[order] += more
        return found.T

    def gradients(self, window: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients over a window [time, text] and the state behind it. The
        first row is what was read last; each row predicts the next."""
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        kinds, n = window[:-1].ravel(), window.shape[1]
        enter = np.ascontiguousarray(self.weights["enter"].T)
        states, notes = np.empty((HIDDEN, window.size), state.dtype), []
        states[:, :n] = state
        for at in range(0, len(kinds), n):
            state, note = self.step(enter.take(kinds[at:at + n], 1, mode="clip"), state)  # without a check of every kind
            states[:, at + n:at + 2 * n] = state
            notes.append((slice(at, at + n), *note))
        back = self.log_probability(states[:, n:].T, window[1:].ravel(), slopes).T
        later = np.zeros_like(state)
        # Slopes of the new state, of both gates, and of what the old state adds to the new one.
        found = np.empty((4, HIDDEN, len(kinds)), state.dtype)
        entered, carried_on = found[:3].reshape(3 * HIDDEN, -1), found[1:].reshape(3 * HIDDEN, -1)
        for own, before, keep, reset, new, carried in reversed(notes):
            d_new, d_keep, d_reset, d_carried = found[:, :, own]
            later += back[:, own]
            part = 1 - keep
            part *= later
            np.multiply(new, new, out=d_new)
            np.subtract(1, d_new, out=d_new)
            d_new *= part
            np.subtract(before, new, out=d_keep)
            d_keep *= keep
            d_keep *= part
            np.multiply(d_new, reset, out=d_carried)
            np.subtract(1, reset, out=d_reset)
            d_reset *= carried
            d_reset *= d_carried
            later *= keep
            later += self.weights["carry"].T @ carried_on[:, own]
        slopes["carry"] += carried_on @ states[:, :-n].T
        # Many tokens are of the last two kinds; products add theirs up faster.
        for kind in (FREQUENT, RARE):
            slopes["enter"][kind] = np.roll(entered @ (kinds == kind).astype(state.dtype), -HIDDEN)
        words = np.flatnonzero(kinds < HEAD)
        kinds = kinds[words]
        for k, row in enumerate(entered.take(words, 1, mode="clip"), -HIDDEN):
            slopes["enter"][:HEAD, k] = np.bincount(kinds, row, HEAD)
        return slopes, state

    def fit(self, rows: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """Train on long rows of token kinds, each cut into streams that are read
        side by side. Returns the number of tokens."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        count = total = 0
        for tokens in rows:
            total += len(tokens)
            # Streams of equal length that leave no token out; some overlap by one.
            streams = max(1, min(STREAMS, len(tokens) // WINDOW), len(tokens) // LONGEST_STREAM)
            length = -(-len(tokens) // streams)
            first = np.arange(streams) * len(tokens) // streams
            laid = np.append(self.end, tokens)[first + np.arange(length + 1)[:, None]]
            state = np.zeros((HIDDEN, streams), np.float32)
            for low in range(0, length, WINDOW):
                slopes, state = self.gradients(laid[low:low + WINDOW + 1], state)
                count += 1
                self.steps += 1
                size = rate / (1 + self.steps / 300) / (1 - 0.9 ** count)
                for k, slope in slopes.items():
                    mean, square = moments[k]
                    slope /= streams * WINDOW
                    mean += 0.1 * (slope - mean)
                    slope *= slope
                    square += 0.01 * (slope - square)
                    self.weights[k] -= size * mean / (np.sqrt(square / (1 - 0.99 ** count)) + 1e-8)
        return total

    def score(self, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of each text. Text k has the tokens from
        ``first[k]`` to ``first[k + 1]``; a text starts where another ended."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        start, length = first[:-1][order], length[order]
        out = np.zeros(len(length))
        if not len(length):
            return out
        enter = np.ascontiguousarray(self.weights["enter"].T)
        state = np.zeros((HIDDEN, len(length)), np.float32)
        last = np.zeros(len(length), np.int64) + self.end
        going = np.searchsorted(-length, -np.arange(length[0]), "left")  # texts that have a token there
        kept: list[tuple] = []
        at = held = 0
        while at < len(going):
            # Tokens up to the next text's end, of all texts still going.
            n = int(going[at])
            stop = min(int(np.searchsorted(-going, -n, "right")), at + max(1, SCORED_TOKENS // n))
            read = np.concatenate([last[None, :n], kinds[start[:n] + np.arange(at, stop)[:, None]]])
            last = read[-1]
            states = np.empty((HIDDEN, stop - at, n), np.float32)
            state = state[:, :n]
            for k, entered in enumerate(read[:-1]):
                state, _ = self.step(enter.take(entered, 1, mode="clip"), state)
                states[:, k] = state
            kept.append((states.reshape(HIDDEN, -1), read[1:].ravel(), np.tile(order[:n], stop - at)))
            held += n * (stop - at)
            at = stop
            # States are kept only until their tokens are scored.
            if held >= SCORED_TOKENS or at == len(going):
                states, targets, texts = (np.concatenate(x, -1) for x in zip(*kept))
                out += np.bincount(texts, self.log_probability(states.T, targets), len(out))
                kept, held = [], 0
        return out / math.log(10)


def with_ends(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, slots and kinds of all tokens, each text with its end, and each text's first token."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    found = [split_words(part.column("text"), NOT_SPACE) for part in slices(iter([batch]), "text")]
    hashes = np.concatenate([np.insert(part.hashes, part.first[1:], END) for part in found])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(part.first) + 1 for part in found])))
    return hashes, *words.find(hashes), first


def training_tokens(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Token kinds of all texts, cut once for all rounds: rows of ``share`` and
    ``kinds`` (16-bit numbers), each with the texts of one share in one slice."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SCORE_BYTES):
            _, _, kinds, first = with_ends(part.column("text"), vocabulary.value)
            share = np.repeat(part.column("share").to_numpy(), np.diff(first))
            rows = [(k, kinds[share == k].astype("<i2").tobytes()) for k in range(SHARES)]
            yield pa.RecordBatch.from_pydict({"share": pa.array([k for k, x in rows if x], pa.int32()),
                                              "kinds": pa.array([x for _, x in rows if x], pa.binary())})

    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARES)).cast("int")
    return stored(docs.select(share.alias("share"), "text").mapInArrow(cut, "share int, kinds binary"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Stored tokens in rows of at least ``ROW_TOKENS``, but for the last."""
    kept, held = [], 0
    for batch in batches:
        for row in batch.column("kinds"):
            kept.append(np.frombuffer(row.as_buffer(), "<i2"))
            held += len(kept[-1])
            if held >= ROW_TOKENS:
                yield np.concatenate(kept).astype(np.int64)
                kept, held = [], 0
    if kept:
        yield np.concatenate(kept).astype(np.int64)


def _mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, list] = {}
    for batch in batches:
        for name, n, values in zip(*(batch.column(c) for c in ("name", "n", "values"))):
            own = total.setdefault(name.as_py(), [0, 0.0])
            own[0] += n.as_py()
            own[1] = own[1] + n.as_py() * np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
    for name, (n, values) in total.items():
        yield pa.RecordBatch.from_pydict({"name": [name], "part": pa.array([0], pa.int32()), "n": [n],
                                          "values": [(values / n).astype(np.float32).tobytes()]})


def learn_network(docs: DataFrame, vocabulary: Broadcast) -> GatedNetwork:
    """Train on all ``docs``. In each round every task trains on its documents of
    one share, from the same weights; their mean, by tokens, starts the next
    round. The mean is taken in two steps, so that no task gets the weights of
    all others."""
    words = vocabulary.value
    order = np.argsort(words.kinds, kind="stable")
    head = order[:np.searchsorted(words.kinds[order], FREQUENT)]
    own = int(words.counts[head].sum())
    known = int(words.counts.sum())
    network = GatedNetwork(words.counts[head].astype(float), known - own, words.tokens - known)
    network.end = int(words.find(END[None])[1][0])
    tokens = training_tokens(docs, vocabulary)
    schema = "name string, part int, n long, values binary"
    for turn in range(PASSES * SHARES):
        shared = docs.sparkSession.sparkContext.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(shared.value)
            n = own.fit(_joined(batches))
            if n:
                made = own.weights | {"steps": np.array([own.steps], np.float32)}
                part = pa.array([TaskContext.get().partitionId() % SUMS] * len(made), pa.int32())
                yield pa.RecordBatch.from_pydict({"name": list(made), "part": part, "n": [n] * len(made),
                                                  "values": [w.tobytes() for w in made.values()]})

        found = tokens.where(F.col("share") == turn % SHARES).select("kinds").mapInArrow(train, schema)
        for keys in (["part"], ["name"]):
            found = found.repartition(*keys).mapInArrow(_mean_weights, schema)
        for r in found.collect():
            values = np.frombuffer(r["values"], np.float32)
            if r["name"] == "steps":
                network.steps = float(values[0])
            else:
                network.weights[r["name"]] = values.reshape(network.weights[r["name"]].shape).copy()
        shared.unpersist()
    return network


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of each text of ``docs``, learned from ``training``.

    Tokens are words up to white space, A-Z as a-z, and the text's end. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (each word by its smoothed count alone) and score (the
    network's). A null text is empty and has only its end. Repeated rows get
    equal scores, and with no training text every score is the smoothed one.
    """
    counts = checkpointed(word_counts(training))
    words = vocabulary(counts)
    vocabulary_shared = docs.sparkSession.sparkContext.broadcast(words)
    network_shared = docs.sparkSession.sparkContext.broadcast(learn_network(training, vocabulary_shared))
    whole = math.log10(words.tokens + SMOOTHING * (words.words + 1))

    def work(texts: pa.Array) -> list:
        words, network = vocabulary_shared.value, network_shared.value
        hashes, slots, kinds, first = with_ends(texts, words)
        logs = np.where(kinds == RARE, 0, words.logs[slots])
        total = lambda x: np.add.reduceat(x, first[:-1])
        rare = kinds == RARE
        frequent = kinds == FREQUENT
        score = network.score(kinds, first) + total(np.where(frequent, logs - words.frequent_sum, 0) - rare * words.rare_sum)
        ends = np.append(0, np.cumsum(rare))[first].astype(np.int32)
        return [np.diff(first), total((~rare).astype(np.int64)), total(logs), score,
                pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))]

    fields = [StructField("n_tokens", LongType()), StructField("n_found", LongType()), StructField("logs", DoubleType()),
              StructField("network", DoubleType()), StructField("rare", ArrayType(LongType()))]
    rows = checkpointed(map_texts(docs, "text", fields, work, SCORE_BYTES, ["doc_id"])
                        .select("row.doc_id", *[f.name for f in fields])
                        .withColumn("id", F.monotonically_increasing_id()))
    # The counts of the other words come by a join; unseen words have none.
    rare = (rows.select("id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("id")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count_if(F.col("n") > 0).alias("n_more")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "id", "left").select(
        "doc_id", "n_tokens", (F.col("n_found") + F.coalesce("n_more", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("network") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scored(docs, docs.where(fold(F.col("doc_id"), 10) != 0))
    return found.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"),
                        *[c for c in found.columns if c != "doc_id"])
