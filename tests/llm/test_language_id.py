"""Language identification: presence rows by plain sets, and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm.language_id import BINS, identify_languages, presence, train_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["stra", "gen", "ung", "ich"], "cc": ["eau", "oix", "é", "que"]}


def test_presence_counts_distinct_grams_within_texts():
    texts = ["abab", "", "x", "ABAB", "bcd"]
    data = "".join(texts).encode()
    rows = presence(np.frombuffer(data, np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    grams = [{t.lower()[i:i + n] for n in (2, 3, 4) for i in range(len(t) - n + 1)} for t in texts]
    assert rows.shape == (5, BINS) and rows.sum(1).tolist() == [len(g) for g in grams]
    assert (rows[0] == rows[3]).all()


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choices(["aa", "bb", "cc"], (8, 1, 1))[0]
        rows.append((i, " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.choice((3, 40)))), lang, "x", 0.5))
    rows += [(1000, None, "aa", "x", 1.0), (1001, "", "aa", "x", 1.0), (1002, "12 !", "bb", "x", 1.0), (1003, "stragen" * 20_000, None, "x", 1.0),
             (None, "gen ung", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double")
    model = train_languages(docs, F.col("doc_id") % 4 != 2)
    out = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out.values())
    assert np.mean([out[i].lang_pred == rows[i][2] for i in range(2, 600, 4)]) > 0.97
    assert [out[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "bb", "bb"]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs, train_languages(docs, F.lit(True))).collect()] == [(1, "und", 0.0)]
