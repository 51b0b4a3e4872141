"""Toxicity by a weighted pattern grammar over clauses.

Words that matter get a symbol: insults, threats, the people addressed, negations
and verbs of reported speech.  Small finite-state transducers rewrite the
symbols of a clause one after another, marking insults and threats that have an
addressee, are negated or are reported.  What the composed grammar puts out
decides, not single words; the weight of each outcome is fitted to labelled
documents.  Insults that the word lists lack are learned from the same labels.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stage

#: Starting word lists, in English, French, German and Spanish.
INSULTS = """asshole bastard idiot imbecile moron scum scumbag stupid
abruti connard crétin débile imbécile ordure
abschaum arschloch dummkopf idiotin trottel vollidiot
cabrón escoria estúpido gilipollas idiota""".split()
THREATS = """kill murder strangle stab
étrangler égorger tuerai
umbringen töten erwürgen
matar mataré degollar""".split()
TARGETS = """you your yours he she they them him her
tu toi vous ton ta tes il elle ils elles
du dich dir ihr euch sie er
tú te ti usted ustedes él ella ellos""".split()
NEGATIONS = """not never no without isn't aren't don't
ne pas jamais sans
nicht nie kein keine ohne
nunca jamás sin ni""".split()
REPORTS = """said says called claimed wrote quoted reported
dit disait appelé écrit
sagte sagt nannte schrieb
dijo dice llamó escribió""".split()

INSULT, THREAT = "insult", "threat"
MARKS = ("aimed", "negated", "reported")
#: What the grammar can put out for a clause, and the weight of each before any label is seen.
OUTCOMES = [(kind, *on) for kind in (INSULT, THREAT) for on in product((False, True), repeat=3)]
PRIOR = np.array([-1.5, *(2.0 + 1.0 * aimed - 2.0 * negated - 2.0 * reported for _, aimed, negated, reported in OUTCOMES)])
CLAUSE_END = re.compile(r"[.!?;\n]")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Marker:
    """Transducer that marks the insults and threats up to ``span`` words after a cue.

    Its state is the number of words that the last cue still reaches; a
    ``span`` of None reaches to the end of the clause.
    """

    cue: str
    mark: str
    span: int | None

    def step(self, state: int, symbol: tuple[str, frozenset]) -> tuple[int, tuple[str, frozenset]]:
        kind, marks = symbol
        if kind == self.cue:
            return self.span or 1 << 30, symbol
        if kind in (INSULT, THREAT) and state > 0:
            symbol = (kind, marks | {self.mark})
        return max(0, state - 1), symbol


def compose(machines: list[Marker], clause: list[str]) -> list[tuple[str, frozenset]]:
    """What the machines put out for a clause when each reads what the one before it wrote."""
    states, out = [0] * len(machines), []
    for kind in clause:
        symbol = (kind, frozenset())
        for i, machine in enumerate(machines):
            states[i], symbol = machine.step(states[i], symbol)
        out.append(symbol)
    return out


BEFORE = [Marker("target", "aimed", 6), Marker("negation", "negated", 2), Marker("report", "reported", None)]
AFTER = [Marker("target", "aimed", 3)]


@dataclass(frozen=True)
class Grammar:
    """Word lists (``stems`` also meet longer words) and the weight of the bias and of each outcome."""

    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIOR)

    def outcomes(self, text: str | None) -> np.ndarray:
        """1 for the bias, then how often each outcome occurs, damped."""
        counts: Counter = Counter()
        text = (text or "").lower()
        ends: list[int] = []
        clauses: set[int] = set()
        for end, word in _finder(self.stems).iter(text):
            start = end - len(word) + 1
            if start and text[start - 1].isalnum():
                continue
            ends = ends or [*(m.start() for m in CLAUSE_END.finditer(text)), len(text)]
            nth = bisect_left(ends, start)
            if nth not in clauses:
                clauses.add(nth)
                counts.update(self.clause(text[ends[nth - 1] + 1 if nth else 0 : ends[nth]]))
        return np.array([1.0, *(np.log1p(counts[o]) for o in OUTCOMES)])

    def clause(self, clause: str) -> list[tuple]:
        kinds, stems = _symbols(), self.stems
        symbols = [kinds.get(w) or (INSULT if stems and w.startswith(stems) else "other") for w in TOKEN.findall(clause)]
        forward = compose(BEFORE, symbols)
        backward = compose(AFTER, symbols[::-1])[::-1]
        marked = [(kind, marks | more) for (kind, marks), (_, more) in zip(forward, backward, strict=True) if kind in (INSULT, THREAT)]
        return [(kind, *(m in marks for m in MARKS)) for kind, marks in marked]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.outcomes(text)))))


@lru_cache(maxsize=1)
def _symbols() -> dict[str, str]:
    lists = {"report": REPORTS, "negation": NEGATIONS, "target": TARGETS, THREAT: THREATS, INSULT: INSULTS}
    return {word: kind for kind, words in lists.items() for word in words}


@lru_cache(maxsize=4)
def _finder(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for word in {*INSULTS, *THREATS, *stems}:
        finder.add_word(word, word)
    finder.make_automaton()
    return finder


def _pairs(words: str) -> Column:
    return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.hash(F.get(words, i - 1)).alias("after")))


def learn_stems(sample: DataFrame, least: int = 6, odds: float = 3.5, most: int = 2000) -> tuple[str, ...]:
    """Beginnings of words that mark toxic documents, strongest first.

    ``sample`` has ``text`` and ``toxic``.  A beginning of 4 to 10 letters counts
    if it is met ``least`` times in toxic documents and its log odds are ``odds`` or
    more; of those that meet the same words the longest stays.  At most ``most``
    reach the driver.
    """
    toxic, clean = (F.count_if(F.col("toxic") == label) for label in (1, 0))
    n = sample.agg(toxic.alias("toxic"), clean.alias("clean")).first()
    # A word counts once for each word that it follows, so copies of a document count as one.
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("letters")).select("toxic", F.explode(_pairs("letters")).alias("pair"))
    words = words.select("toxic", "pair.*").where(F.length("word") >= 4).groupBy("word", "after").agg(F.min("toxic").alias("toxic"))
    words = words.groupBy("word").agg(toxic.alias("t"), clean.alias("c"))
    begins = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(10))), lambda k: F.substring("word", F.lit(1), k))
    stems = words.select(F.explode(begins).alias("stem"), "t", "c").groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    strength = F.log((F.col("t") + 0.5) / (n.toxic + 1)) - F.log((F.col("c") + 0.5) / (n.clean + 1))
    found = stems.where(F.col("t") >= least).withColumn("odds", strength).where(F.col("odds") >= odds)
    rows = found.orderBy(F.desc(F.col("odds") * F.sqrt("t")), F.desc(F.length("stem")), "stem").limit(most).collect()
    by = {r.stem: (r.t, r.c) for r in rows}
    longer = {stem[:k] for stem, n in by.items() for k in range(4, len(stem)) if by.get(stem[:k]) == n}
    return tuple(sorted(by.keys() - longer))


def fit_weights(outcomes: np.ndarray, toxic: np.ndarray, strength: float = 0.05) -> tuple[float, ...]:
    """Logistic regression by Newton steps; outcomes never seen keep their prior weight."""
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-outcomes @ weights))
        slope = outcomes.T @ (p - toxic) + strength * (weights - PRIOR)
        bend = (outcomes * (p * (1 - p))[:, None]).T @ outcomes + strength * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all, by the CRC-32 of its key as text."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 == 0


def learn_grammar(docs: DataFrame, labels: DataFrame, most: int = 20_000, text: str = "text", key: str = "doc_id") -> Grammar:
    """Grammar fitted to at most ``most`` labelled documents outside the held-out fifth.

    The documents are drawn by a hash of their key; repeated texts count once.
    ``labels`` has ``key`` and ``toxic`` (0 or 1; other values are ignored).
    Without any labelled toxic or clean document the grammar keeps its starting
    word lists and weights.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col(key)))
    drawn = usable.select(F.col(key).alias("key"), "toxic").dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(most)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key").where("text is not null")
    sample = stage(sample.select("toxic", "text"), "labelled-texts")
    distinct = sample.withColumn("same", F.xxhash64("text")).dropDuplicates(["same", "toxic"])
    grammar = Grammar(learn_stems(distinct))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "outcomes": [grammar.outcomes(t) for t in batch["text"]]})

    rows = sample.mapInPandas(measure, "toxic int, outcomes array<double>").toPandas()
    if rows["toxic"].nunique() < 2:
        return Grammar()
    return Grammar(grammar.stems, fit_weights(np.stack(rows["outcomes"]), rows["toxic"].to_numpy(dtype=float)))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score between 0 and 1 of a whole text; NULL and empty texts get the score of a text without matches."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score).astype(float)

    return score(F.coalesce(text, F.lit("")))
