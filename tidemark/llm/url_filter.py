"""URL rules held in Bloom filter cascades.

A rule names a host and the start of a path, and fits that host with all its
subdomains.  A URL can only be met by a few candidate keys: its host's last
labels joined with the first characters of its path.  The rules of one kind are
put in a Bloom filter; the candidate keys of the whole corpus that it takes for
rules by mistake are put in a second filter, the rules that this one takes for
mistakes in a third, and so on until no mistake is left.  The cascade then
answers exactly for every key of that corpus, needs a few bits per rule however
large the corpus is, and is part of the expression that reads the URL: no join.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import materialize


@dataclass(frozen=True)
class Rule:
    """``host`` without a leading dot, ``path`` beginning with a slash."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host in lower case A-Z: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every key under which one of the rules could meet a URL, longest first."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.split(host, r"\.", -1)
    keys = []
    for n, length in shapes:
        fits = (F.size(labels) >= n) & (F.length(path) >= length)
        keys.append(F.when(fits, F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))))
    found = F.array_distinct(F.array_compact(F.array(*keys)))
    return F.reverse(F.array_sort(F.transform(found, lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words, probed at ``hashes`` places."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        bits = len(self.words) * 64
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + i)), F.lit(bits)) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        # One text holds all words, so the plan doesn't grow by an expression for each; Spark reads it once.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        return F.forall(F.array(*self.places(key)), lambda place: F.getbit(F.element_at(words, (F.floor(place / 64) + 1).cast("int")), (place % 64).cast("int")) == 1)


def build_level(keys: DataFrame, n: int, error: float, seed: int) -> Level:
    """A Bloom filter of the column ``key``; its set words, not the keys, reach the driver."""
    size = max(1, math.ceil(n * -math.log(error) / math.log(2) ** 2 / 64))
    empty = Level((0,) * size, max(1, round(-math.log2(error))), seed)
    places = keys.select(F.explode(F.array(*empty.places(F.col("key")))).alias("place"))
    set_words = (
        places.groupBy(F.floor(F.col("place") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits"))
        .collect()
    )
    words = dict.fromkeys(range(size), 0) | {r.word: r.bits for r in set_words}
    return Level(tuple(words[i] for i in range(size)), empty.hashes, seed)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def has(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: it is if the first level that lacks it is an even one."""
        found = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            found = F.when(level.has(key), found).otherwise(F.lit(i % 2 == 1))
        return found


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int, seed: int = 0) -> Cascade:
    """Cascade of the ``key`` values in ``listed``, exact for all of ``universe``.

    The first level lets through about as many other keys as there are listed
    ones, so what later levels encode doesn't grow with the corpus.  An empty list gives a
    cascade without levels, which holds nothing.
    """
    listed = materialize(listed.select("key").distinct())
    n = listed.count()
    if not n:
        return Cascade(())
    levels = [build_level(listed, n, min(0.5, n / max(universe_size, 1)), seed)]
    inside = listed
    mistaken = materialize(
        universe.select("key").where(levels[0].has(F.col("key"))).distinct().join(listed, "key", "left_anti")
    )
    while wrong := mistaken.count():
        levels.append(build_level(mistaken, wrong, 0.5, seed + len(levels)))
        inside, mistaken = mistaken, materialize(inside.where(levels[-1].has(F.col("key"))))
    return Cascade(tuple(levels))


def _listed_keys(cascade: Cascade, verdict: str) -> Column:
    met = F.filter("keys", lambda k: cascade.has(k["key"]))
    return F.transform(met, lambda k: F.struct(k["length"].alias("length"), k["key"].alias("key"), F.lit(verdict).alias("verdict")))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rule that decides about each URL and its verdict.

    Returns ``row`` (a struct of all columns of ``pages``), ``host``, ``path``,
    ``rule`` (the longest that fits, such as ``example.org/es/``, or NULL) and
    ``verdict``; URLs that no cascade lists get ``otherwise``.  NULL URLs and
    those without ``://`` have an empty host and path, so no rule fits them.
    The rules come from the caller and are small; the corpus only passes
    through the expression.
    """
    spark: SparkSession = pages.sparkSession
    parts = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), rules))
    universe = keyed.select(F.explode("keys.key").alias("key"))
    size = keyed.agg(F.sum(F.size("keys"))).first()[0] or 0
    hits = []
    for i, verdict in enumerate(sorted({r.verdict for r in rules})):
        listed = spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string")
        cascade = build_cascade(listed, universe, size, seed=100 * i)
        hits.append(_listed_keys(cascade, verdict))
    longest = F.array_max(F.concat(*hits)) if hits else F.lit(None).cast("struct<length:int,key:string,verdict:string>")
    return keyed.withColumn("met", longest).select(
        "row", "host", "path", F.col("met.key").alias("rule"), F.coalesce("met.verdict", F.lit(otherwise)).alias("verdict")
    )
