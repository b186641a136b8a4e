"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, accents and
digits standing for letters become plain letters, everything else a space.
The lexicon holds whole words and word beginnings with a weight each; one
Aho-Corasick pass finds them all.  Phrases in which a listed word is harmless
cancel it.  The sum of weights is normalised by the text's length and turned
into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable

# Letters of other alphabets, digits and signs, and the Latin letters that they imitate.
LOOK_ALIKES = {form: plain for plain, forms in {
    "a": "аα4@", "b": "вβ", "c": "сς", "d": "ԁ", "e": "еε3", "g": "ɡ", "h": "һ", "i": "іιı1", "j": "ј",
    "k": "кκ", "l": "ӏ", "m": "м", "n": "ո", "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ",
    "v": "ѵν", "x": "хχ", "y": "уγ"}.items() for form in forms}


class _Folded(dict):
    def __missing__(self, code: int) -> str:
        text = unicodedata.normalize("NFKD", chr(code).lower())
        text = "".join(LOOK_ALIKES.get(c, c) for c in text if not unicodedata.combining(c))
        self[code] = text if text.isalpha() or not text else " "
        return self[code]


_FOLDED = _Folded()


def fold(text: str | None) -> str:
    """The text in plain lower-case letters, with a space before and after each word."""
    return f" {(text or '').translate(_FOLDED)} "


@dataclass
class ToxicityModel:
    """Weights of terms (`` word `` or `` beginning``), exceptions, and the final curve."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    intercept: float = -2.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def matches(self, folded: str) -> dict[int, float]:
        """Position of each listed word and its largest weight."""
        words: dict[int, float] = {}
        harmless = []
        if self.automaton.kind != ahocorasick.AHOCORASICK:
            return words
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                harmless.append((start, end))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        for start, end in harmless:
            for at in [k for k in words if start <= k < end]:
                del words[at]
        return words

    def strength(self, text: str | None) -> float:
        """Sum of weights over the logarithm of the length in hundreds of characters."""
        folded = fold(text)
        return sum(self.matches(folded).values()) / math.log2(2 + len(folded) / 100)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.strength(text)
                                                 + self.intercept))))


def _terms(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        words = set(fold(text).split())
        rows.append([f" {w} " for w in words] + list({f" {w[:n]}" for w in words for n in range(4, 9)
                                                      if len(w) > n}))
    return pa.array(rows, pa.list_(pa.string()))


def _phrases(model: ToxicityModel, text: str | None) -> set[str]:
    """Each listed word of a text with the whole word before it, and with the one after it."""
    folded = fold(text)
    found = model.matches(folded)
    if not found:
        return set()
    words = [(m.start() - 1, m.group()) for m in re.finditer("[^ ]+", folded)]
    return {f"{first} {second}" for (at, first), (after, second) in pairwise(words) if at in found or after in found}


def fit(docs: DataFrame, labels: DataFrame, most_labels: int = 40_000,
        least_sign: float = 8.0, least_weight: float = 2.0) -> ToxicityModel:
    """Learn the lexicon, its exceptions and the curve from ``labels(doc_id, toxic)``.

    At most ``most_labels`` labelled documents are used, chosen by a hash of
    their id; they also bound the lexicon, as five of them must share a term.
    A term's weight is its log odds in toxic over other texts; it is listed from
    ``least_weight`` if toxic texts with it exceed chance by ``least_sign`` standard
    deviations.  Labels without an id or a verdict are left out; of
    contradicting labels the toxic one counts.
    """
    sample = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL") \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    # Bounded by most_labels, so it may be sent to every task; the texts are read once.
    rows = durable(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"))
    counted = {r["toxic"]: r["n"] for r in
               sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = counted.get(1, 0), counted.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({})
    seen = rows.select("toxic", F.explode(F.arrow_udf(_terms, "array<string>")("text")).alias("term")) \
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
    bad, good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    weight = F.log(bad / (toxic + 1)) - F.log(good / (clean + 1))
    share = toxic / (toxic + clean)
    sign = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    listed = seen.where("bad >= 5").select("term", weight.alias("weight"), sign.alias("sign")) \
        .where((F.col("sign") >= least_sign) & (F.col("weight") >= least_weight)).collect()
    model = ToxicityModel({r["term"]: r["weight"] for r in listed})

    def phrases(texts: pa.Array) -> pa.Array:
        return pa.array([list(_phrases(model, text)) for text in texts.to_pylist()], pa.list_(pa.string()))

    harmless = rows.select("toxic", F.explode(F.arrow_udf(phrases, "array<string>")("text"))
                           .alias("phrase")) \
        .groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")) \
        .where("n - bad >= 5 AND bad * 10 <= n")
    model = ToxicityModel(model.weights, [r["phrase"] for r in harmless.collect()])

    def strengths(texts: pa.Array) -> pa.Array:
        return pa.array([model.strength(t) for t in texts.to_pylist()], pa.float64())

    points = rows.select("toxic", F.arrow_udf(strengths, "double")("text").alias("x")).collect()
    x, y = (np.array([r[c] for r in points], float) for c in ("x", "toxic"))
    return ToxicityModel(model.weights, model.exceptions, *_logistic(x, y))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and intercept of a ridge-penalised logistic curve, by Newton's method."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    b = np.zeros(2)
    ridge = np.diag([penalty, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        step = np.linalg.solve(a.T * (p * (1 - p)) @ a + ridge, a.T @ (y - p) - ridge @ b)
        b += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the model's score from 0 to 1 of each whole text.

    Null and empty texts are scored as texts without listed words.
    """
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn(column, F.arrow_udf(scores, "double").asNondeterministic()("text"))
