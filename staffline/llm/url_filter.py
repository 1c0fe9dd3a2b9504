"""Judge urls by site rules and an exact, join-free list of single urls.

A list of urls becomes a cascade of Bloom filters. The first filter holds the
listed urls. The second holds the other urls of the corpus that the first one
mistakes for listed, the third the listed urls that the second one mistakes,
and so on until no mistake is left. As every url that will be asked for is
known beforehand, the answers are exact, and each url is judged where it is
read. Everything here is DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.ranking import checkpointed

# Filters for up to this many listed keys (about 8 MB) are sent to all
# executors; a longer list is looked up with a join.
MAX_KEYS = 4_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Applies to a host with its subdomains and to paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """Lower-case host of a url; empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    host = F.regexp_extract(F.substr(url, F.length(rest) + 4), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a url without query and fragment; empty where there is none."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    path = F.regexp_extract(F.substr(url, F.length(rest) + 4), r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does."""
    out = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


@dataclass
class Level:
    """One Bloom filter: a one-row table with its bits as an array of longs."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed + i), key), F.lit(self.bits)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                 for p in self.positions(key)]
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out


def bloom_level(keys: DataFrame, count: int, rate: float, seed: int) -> Level:
    """A filter over column ``key`` that mistakes about ``rate`` of other keys."""
    hashes = max(1, round(math.log2(1 / rate)))
    bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    level = Level(keys, bits, hashes, seed)
    spots = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    words = (spots.groupBy(F.floor(F.col("at") / 64).cast("long").alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word")))
    dense = keys.sparkSession.range(bits // 64).join(words, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    rows = dense.agg(F.array_sort(F.collect_list(F.struct("id", "word"))).alias("rows"))
    level.words = checkpointed(rows.select(F.col("rows.word").alias("words")))
    return level


def cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from those of ``others``; both
    have distinct, non-null values in ``key`` and share none."""
    inside, outside = listed, others
    n_inside, n_outside = inside.count(), outside.count()
    levels: list[Level] = []
    while n_inside:
        # The first filter passes about as many others as there are listed keys.
        rate = 0.5 if levels else min(0.5, max(1e-6, 0.7 * n_inside / max(1, n_outside)))
        level = bloom_level(inside, n_inside, rate, 100 * len(levels))
        levels.append(level)
        mistaken = checkpointed(outside.where(level.holds(F.col("key"))))
        inside, outside = mistaken, inside
        n_inside, n_outside = mistaken.count(), n_inside
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the corpus is listed. A null key isn't."""
    out = F.lit(False)
    for level in reversed(levels):
        out = level.holds(key) & ~out
    return F.coalesce(out, F.lit(False))


def marked(df: DataFrame, key: Column, listed: DataFrame, universe: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``key`` is in ``listed``. ``universe`` holds every
    key that ``df`` may ask for (column ``key``, like ``listed``)."""
    listed = checkpointed(listed.where("key is not null").distinct())
    if listed.count() > MAX_KEYS:
        found = listed.select(F.col("key").alias("_listed"))
        return df.join(found, key == F.col("_listed"), "left").withColumn(name, F.col("_listed").isNotNull()).drop("_listed")
    others = universe.where("key is not null").distinct().join(listed, "key", "left_anti")
    return df.withColumn(name, in_cascade(key, cascade(listed, checkpointed(others))))


def spare_urls(pages: DataFrame) -> DataFrame:
    """Urls (column ``key``) that lead to a page which another url stands for:
    of the urls with the same host and path, all but the first in text order."""
    urls = pages.select(F.col("url").alias("key")).where("key is not null").distinct()
    first = (urls.groupBy(host_of(F.col("key")).alias("host"), path_of(F.col("key")).alias("path"))
             .agg(F.min("key").alias("key")))
    return urls.join(first.select("key"), "key", "left_anti")


def judged(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES) -> DataFrame:
    """Verdict for every page's url.

    The longest site rule that fits decides. Where none does, a url is blocked
    if it is only another spelling of a page's address (other query or
    fragment) and one url of that address is kept. Returns page_id, host, path,
    rule (null if none fits) and verdict. A null url and one without ``://``
    have an empty host and path and no rule. Repeated rows get equal verdicts.
    """
    url = F.col("url")
    rows = pages.select("page_id", "url")
    rows = marked(rows, url, spare_urls(pages), pages.select(url.alias("key")), "spare")
    rows = rows.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "spare")
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", F.when(F.col("spare"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page's url."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"))
