"""Phrases against counting every one of them in plain Python (made-up documents)."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import WORDS
from tipline.llm.collocations import (count_words, frequent_phrases, mine_collocations, number_words, places, send_places,
                                      sort_suffixes)


def plain_collocations(rows, least, most):
    found = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(len(words)):
                for length in range(1, 6):
                    if k + length <= len(words):
                        found["und" if lang is None else lang][tuple(words[k:k + length])] += 1
    result = []
    for lang, counts in found.items():
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        candidates = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        within = lambda p, q: any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1))
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and c >= a and within(p, q) for q, c in candidates.items()):
                continue
            score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank + 1, phrase.decode(), -a, l, r, n, -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(result)


def rows_of(seed):
    rng = random.Random(seed)
    mixed = [*WORDS, "Grün", "\xa0", "a\x1cb", "New York City hall", "New York City hall opens", "x.y", "tab\tbed", "é!"]
    rows = [(rng.choice(["en", "en", "fr", None, "und", ""]), " ".join(rng.choices(mixed, k=rng.randint(0, 60))))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, None), ("fr", "no end " * 3_000), *rows[:5]]


@pytest.mark.parametrize("seed, least, most", [(1, 4, 10_000), (2, 9, 25)])
def test_phrases_equal_plain_counting(spark, seed, least, most):
    rows = rows_of(seed)
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, n string")
    found = mine_collocations(docs.repartition(4), least, most).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, most) != []


def test_no_frequent_phrase_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "each word is here once"), ("en", None)], "lang string, text string")
    assert mine_collocations(docs, 2).isEmpty() and mine_collocations(docs.limit(0)).isEmpty()


def test_sorting_finds_every_shared_prefix():
    rng = np.random.default_rng(5)
    columns = [rng.integers(1, 4, 400).astype(np.int64) for _ in range(3)]
    columns[2][::7] = 0
    times = rng.integers(1, 5, 400)
    expected = Counter()
    for *words, n in zip(*columns, times.tolist()):
        for depth in range(1, 4):
            if words[depth - 1]:
                expected[tuple(map(int, words[:depth]))] += n
    found = {tuple(int(c[row]) for c in columns[:depth]): n for row, depth, n in sort_suffixes(columns, times, 60)}
    assert found == {p: n for p, n in expected.items() if n >= 60}


def test_every_phrase_belongs_to_one_place():
    rng = np.random.default_rng(6)
    run = np.append(rng.integers(0, 7, 2_000), 0).astype(np.uint32)
    expected = Counter()
    for k in range(len(run)):
        for length in range(2, 6):
            phrase = tuple(run[k:k + length].tolist())
            if len(phrase) == length and all(phrase):
                expected[phrase] += 1
    columns = places(run)
    found = list(frequent_phrases(np.stack([*columns, np.ones(len(columns[0]), np.uint32)]), 3))
    assert len(found) == len({tuple(words) for words, _ in found})
    assert {tuple(words): n for words, n in found} == {p: n for p, n in expected.items() if n >= 3}


def test_what_is_sent_grows_no_faster_than_the_text(spark):
    """Pairs of words are rare in the small text and frequent in the large one."""
    rng = random.Random(7)
    rows = [("en", " ".join(rng.choices(WORDS[:12], k=100)).encode()) for _ in range(200)]

    def sent(rows):
        texts = spark.createDataFrame(rows, "lang string, text binary").coalesce(1)
        hashes = spark.sparkContext.broadcast(number_words(count_words(texts, 40)))
        return send_places(texts, hashes).agg({"size": "sum"}).first()[0]

    assert 0 < sent(rows) <= 5 * sent(rows[:40])
