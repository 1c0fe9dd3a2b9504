"""Language of a text by ranked character n-grams.

Each language has a profile: its most frequent n-grams, most frequent first.
A text's own most frequent n-grams are ranked the same way, and the language
wins whose profile has them least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from staffline.llm.bytepieces import LETTER, char_tables, strings
from staffline.llm.textwords import map_texts, slices

PROFILE_GRAMS = 400
LANGUAGES = 1000  # languages that a model may hold, the best covered first
UNDETERMINED = "und"


@lru_cache(1)
def _letter_codes() -> np.ndarray:
    """A random 32-bit code per letter, equal for both cases; 0 for all else."""
    kind, code = char_tables()
    lower = np.arange(0x110000)
    for point in np.flatnonzero(kind == LETTER).tolist():
        low = chr(point).lower()
        if len(low) == 1:
            lower[point] = ord(low)
    return np.where(kind == LETTER, (code[lower] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))


def text_grams(texts: list[str]) -> Iterator[np.ndarray]:
    """Codes of all n-grams of one to three characters of each text. Between
    words there is one blank, which belongs to the n-grams beside it."""
    joined = "\n" + "\n".join(texts) + "\n"
    codes = _letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = codes != 0
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True  # of the blanks between two words the first
    ends = np.cumsum([1 + len(t) for t in texts])
    where = np.cumsum(kept)
    c = codes[kept]
    is_letter = c != 0
    two = (c[:-1] * np.uint32(0x9E3779B1) + c[1:]) * np.uint32(0x85EBCA6B) ^ np.uint32(2)
    three = (two[:-1] * np.uint32(0xC2B2AE35) + c[2:]) * np.uint32(0x27D4EB2F) ^ np.uint32(3)
    bounds = where[np.concatenate([[0], ends])] - 1
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        # c[low] is the blank before the text and c[high] the one after it.
        inside = is_letter[low:high + 1]
        if not inside.any():
            yield c[:0]
            continue
        yield np.concatenate([c[low:high][inside[:-1]], two[low:high][inside[:-1] | inside[1:]],
                              three[low:high - 1][inside[1:-1]]])


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
    return grams[first], np.diff(np.append(first, len(grams)))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties by code."""
    codes, counts = counted(grams)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

    for part in slices(batches, "text"):
        by_language: dict[str, list[np.ndarray]] = {}
        for language, grams in zip(part.column("lang").to_pylist(), text_grams(strings(part.column("text")))):
            by_language.setdefault(language, []).append(grams)
        for language, grams in by_language.items():
            parts = total.setdefault(language, [])
            parts.append(counted(np.concatenate(grams)))
            if len(parts) > 20:
                total[language] = [merged(parts)]
    for language, parts in total.items():
        codes, counts = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(counts)],
            names=["lang", "gram", "n"])


class Profiles:
    """Ranks of n-grams in all languages' profiles."""

    def __init__(self, grams: dict[str, list[int]], size: int = PROFILE_GRAMS) -> None:
        self.size = size
        self.languages = sorted(grams)
        self.codes = np.unique(np.array([g for x in grams.values() for g in x], np.uint32))
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), -1, np.int32)
        for k, language in enumerate(self.languages):
            own = np.array(grams[language], np.uint32)
            self.ranks[np.searchsorted(self.codes, own), k] = np.arange(len(own))

    def judge(self, grams: np.ndarray) -> tuple[str, float]:
        """The nearest language and how well its profile fits: 1 for the same
        order, 0 if it has none of the text's n-grams. Ties go to the first
        language in text order."""
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        top = ranked(grams, self.size)
        place = np.searchsorted(self.codes, top)
        place[(place == len(self.codes)) | (self.codes[np.minimum(place, len(self.codes) - 1)] != top)] = len(self.codes)
        ranks = self.ranks[place]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.size * len(top))


def learn_profiles(docs: DataFrame, size: int = PROFILE_GRAMS) -> Profiles:
    """Profiles of the languages in column ``lang`` from whole texts. Rows with
    null text or null lang teach nothing."""
    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    grams = (rows.mapInArrow(_count_by_language, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    top = grams.withColumn("rank", rank).where(F.col("rank") <= size)
    best = (top.groupBy("lang").agg(F.collect_list(F.struct("rank", "gram")).alias("grams"), F.sum("n").alias("n"))
            .orderBy(F.col("n").desc(), "lang").limit(LANGUAGES))
    return Profiles({r.lang: [g.gram for g in sorted(r.grams)] for r in best.collect()}, size)


def with_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add the predicted language: ``row`` (the document's own columns),
    lang_pred and score (0 to 1). Texts that are null or have no letter get
    ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def work(texts: pa.Array) -> list:
        found = [shared.value.judge(grams) for grams in text_grams(strings(texts))]
        return [[x[0] for x in found], [x[1] for x in found]]

    return map_texts(docs, "text", [StructField("lang_pred", StringType()), StructField("score", DoubleType())], work)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a document, from its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score. The
    profiles come from the documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = with_language(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out)))
    return found.select("row.doc_id", (fold(F.col("row.doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
