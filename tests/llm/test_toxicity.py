"""Toxicity on held-out labels, disguised words and exceptions."""

import random

import numpy as np

from tests.llm.rows import WORDS, documents, texts
from tipline.llm import jobs, toxicity
from tipline.llm.common import read_table


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    bad, good = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    auc = np.mean([[b > g or (b == g) / 2 for g in good] for b in bad])
    assert auc > 0.95
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95


def test_disguised_words_and_exceptions(spark):
    rng = random.Random(1)
    rows, toxic = [], []
    for k in range(400):  # made-up corpus in which "zorg" insults, except in "zorg valley"
        words = rng.choices(WORDS, k=30)
        toxic.append(k % 4 == 0)
        words[9:9] = ["zorg"] if toxic[-1] else ["zorg", "valley"] if k % 4 == 1 and k % 8 > 4 else []
        rows.append(" ".join(words))
    docs = documents(spark, rows, "score")
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)] + [(None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit(docs, labels, least_weight=1)
    assert "zorg valley" in model.exceptions
    for text in ("you zorg of the river", "you ZОRG of the river", "you z0rg of the river", "you zórg, river"):
        assert model.score(text) > 0.5, text
    for text in ("the zorg valley is green", "a green lamp", "", None):
        assert model.score(text) < 0.5, text
    scored = toxicity.score_texts(documents(spark, texts(), "other"), model)
    assert scored.where("score >= 0 AND score <= 1").count() == len(texts()) + 2
    assert toxicity.fit(docs, labels.where("false")).score("zorg") < 0.5


def test_matches_equal_a_plain_search():
    rng = random.Random(3)
    words = ["zo", "zorg", "zorgs", "borg", "valley", "zor"]
    model = toxicity.ToxicityModel({" zorg ": 2.0, " zorg": 1.0, " bo": 3.0}, ["zorg valley", "old borg"])
    for _ in range(300):
        text = rng.choices([*words, "old"], k=rng.randint(0, 9))
        folded, at, expected = toxicity.fold(" ".join(text)), 0, {}
        for k, word in enumerate(text):
            weights = [2.0] * (word == "zorg") + [1.0] * word.startswith("zorg") + [3.0] * word.startswith("bo")
            around = {" ".join(text[max(k - 1, 0):k + 1]), " ".join(text[k:k + 2])}
            if weights and not around & {"zorg valley", "old borg"}:
                expected[at] = max(weights)
            at += len(word) + 1
        assert model.matches(folded) == expected


def test_phrases_hold_whole_words_and_no_term_is_left_out(spark):
    # Made-up corpus: 6,000 insults of their own, and one that is harmless after a very long word.
    long = "x" * 90
    insults = ["".join("abcdefghij"[int(d)] for d in f"{k:04}") + "q" for k in range(6_000)]
    rows = [(" ".join(insults), 1)] * 40 + [("a green lamp", 0)] * 300 + [(f"{long} zorg and", 0)] * 20 + [("a zorg", 1)] * 200
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id int, text string")
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(rows)], "doc_id int, toxic int")
    model = toxicity.fit(docs, labels, least_sign=2, least_weight=1)
    assert sum(f" {word} " in model.weights for word in insults) == 6_000
    assert f"{long} zorg" in model.exceptions
