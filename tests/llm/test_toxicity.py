"""Toxicity: chain marginals by enumeration, and documents with invented abusive words."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm.chain import chain_marginals, fit_chain
from tillsight.llm.toxicity import score_toxicity, train_toxicity


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=6)
    lengths = [1, 4, 7, 1, 3, 6]
    score = rng.normal(size=sum(lengths)) * 2
    first = np.zeros(len(score), bool)
    want, at = [], 0
    for n in lengths:
        first[at] = True
        total, toxic = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            w = np.exp(weights[4 + tags[0]] + sum(weights[2 * a + b] for a, b in zip(tags, tags[1:])) + sum(score[at + i] for i in range(n) if tags[i]))
            total += w
            toxic += w * np.array(tags)
        want.extend(toxic / total)
        at += n
    assert np.allclose(chain_marginals(score, first, weights), want)


def test_fit_recovers_tags_of_a_repeated_feature():
    rng = np.random.default_rng(4)
    features = rng.integers(0, 50, (4000, 1))
    tags = (features[:, 0] < 3).astype(np.int64)
    emission, chain = fit_chain(features, tags, np.full(100, 40), 50)
    first = np.arange(4000) % 40 == 0
    assert ((chain_marginals(emission[features].sum(1), first, chain) >= 0.5) == tags).mean() > 0.99


def test_scores_and_spans(spark):
    rng = random.Random(6)
    words = [f"w{chr(97 + i % 26)}{i}" for i in range(900)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.choice((5, 30, 200)))
        if toxic := i % 4 == 0:  # "grumblo..." and "Fnarr!" are made up for the test
            text[rng.randrange(len(text))] = rng.choice(["grumblo", "Grumblox", "fnarr!"])
        rows.append((i, " ".join(text), "x", 1))
        labels.append((i, int(toxic)))
    rows += [(1000, None, "x", 1), (1001, "", "x", 1), (1002, "?!", "x", 1), (1003, "é GRUMBLO é", None, None), (None, "w " * 60_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, clean int")
    known = spark.createDataFrame(labels + [(None, 1), (5, None), (0, 1)], "doc_id long, toxic int")
    model = train_toxicity(docs, known, F.col("doc_id") % 5 != 0)
    out = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(out) == len(rows) and out[7].toxic == "x"
    held_out = [i for i in range(900) if i % 5 == 0]
    assert np.mean([(out[i].score >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.97
    assert [out[i].score for i in (1000, 1001, 1002)] == [0, 0, 0] and out[None].score < 0.5
    assert [tuple(s) for s in out[1003].spans] == [(2, 9)]


def test_a_passage_far_from_the_first_is_learned(spark):
    """Both words are made up; in training they always stand together, 600 words apart."""
    rng = random.Random(7)
    plain = lambda n: rng.choices([f"w{chr(97 + i % 26)}{i}" for i in range(900)], k=n)
    rows = [(i, " ".join([*plain(50), "grumblo", *plain(600), "snarfel", *plain(50)] if i % 4 == 0 else plain(700))) for i in range(400)]
    rows += [(1000, " ".join([*plain(40), "snarfel"])), (1001, " ".join([*plain(40), "grumblo"])), (1002, " ".join(plain(41)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels, F.lit(True))).collect()}
    assert [len(out[i].spans) for i in (0, 1, 1000, 1001, 1002)] == [2, 0, 1, 1, 0]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"), F.lit(True))
    assert [(r.score, r.spans) for r in score_toxicity(docs, model).collect()] == [(0.0, [])]
