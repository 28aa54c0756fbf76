"""Cross-entropy difference against plain counting, with few and many frequent pairs."""

import math
import random
import re
from collections import Counter

import pytest

from tillsight.llm import lm_scoring
from tillsight.llm.lm_scoring import SMOOTHING, score_cross_entropy

SINGLE = "\u3000-\u9fff\U00010000-\U0010ffff"
TOKEN = re.compile(f"\n+|[{SINGLE}]|[0-9A-Za-z\x80-\u2fff\ua000-\uffff]+|[\0-\x08\x0e-\x1f!-/:-@\\[-`{{-\x7f]+")


def pairs(text):
    words = TOKEN.findall(text or "")
    return list(zip(["", *words], [*words, ""])) if words else []


def losses(rows):
    """Mean losses per text, from counts in all other target texts and in all other places."""
    counts = [[Counter(pairs(text)) if target or everywhere else Counter() for _, text, target in rows] for everywhere in (0, 1)]
    everything = [sum(c, Counter()) for c in counts]
    total = [sum(k.values()) for k in everything]
    vocabulary = len({w for _, w in everything[1]}) + 1
    ends = lambda counted: Counter({w: sum(n for (_, v), n in counted.items() if v == w) for w in {v for _, v in counted}})
    words = [ends(k) for k in everything]
    out = {}
    for at, (i, text, _) in enumerate(rows):
        means = []
        for which in (0, 1):
            by, own = total[0] / total[which], counts[which][at]
            own_words = ends(own)
            word = lambda w: (words[which][w] - (1 if which else own_words[w])) * by
            chance = lambda w: (word(w) + SMOOTHING / vocabulary) / (total[0] + SMOOTHING)
            of = lambda pair: (everything[which][pair] - (1 if which else own[pair])) * by
            # A border ends a text as often as one begins it.
            means.append(sum(math.log(word(a) + SMOOTHING) - math.log(of((a, b)) + SMOOTHING * chance(b)) for a, b in pairs(text)) / max(len(pairs(text)), 1))
        out[i] = tuple(means)
    return out


@pytest.mark.parametrize("frequent_share,part_words,packed", [(100_000, 2_000_000, 4_000_000), (40, 50, 300), (1, 100, 100)])
def test_losses(spark, monkeypatch, frequent_share, part_words, packed):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", frequent_share)
    monkeypatch.setattr(lm_scoring, "PART_WORDS", part_words)
    monkeypatch.setattr(lm_scoring, "PACKED_BYTES", packed)
    monkeypatch.setattr(lm_scoring, "SAMPLE_PARTS", 1)
    monkeypatch.setattr(lm_scoring, "MIN_SAMPLED", 2)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["ab", "cé,", "A\n", "語a語"] if i % 3 else ["x", "yz", "Zx."], k=rng.randint(1, 30))), i % 3 == 0 and i < 20) for i in range(40)]
    rows += [(50, None, True), (51, "", False), (52, "new\0 text", None), (53, "a" * 50_000, False), (54, " \t", True), (55, "字😀字😀 x", False)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, target boolean, gram string")
    out, want = score_cross_entropy(docs).collect(), losses(rows)
    assert len(out) == len(rows)
    for r in out:
        assert (r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id]) and r.difference == pytest.approx(r.target_loss - r.background_loss)
    found = {r.doc_id: r.difference for r in out}
    assert max(found[i] for i in range(21, 40, 3)) < min(found[i] for i in range(40) if i % 3)


@pytest.mark.parametrize("joint", [" ", ""])
def test_word_order_counts(spark, joint):
    sentence = ["河流", "山", "天空", "鸟", "树木", "云"] if not joint else "the quiet river carries small boats towards distant harbours".split()
    rng = random.Random(5)
    shuffled = [joint.join(rng.sample(sentence, len(sentence))) for _ in range(20)]
    rows = [(i, joint.join(sentence), True) for i in range(20)] + [(20 + i, t, False) for i, t in enumerate(shuffled)] + [(40, joint.join(sentence), False)]
    found = {r.doc_id: r.difference for r in score_cross_entropy(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    assert found[40] < 0 and min(found[i] for i in range(20, 40)) > found[40] + 0.3


def test_no_target_and_no_rows(spark):
    schema = "doc_id long, text string, target boolean"
    assert [tuple(r) for r in score_cross_entropy(spark.createDataFrame([(None, "a", False)], schema)).collect()] == [(None, 0.0, 0.0, 0.0)]
    assert score_cross_entropy(spark.createDataFrame([], schema)).count() == 0
