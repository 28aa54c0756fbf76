"""Phrases against plain counting, with samples that miss much or all."""

import random
import re
from collections import Counter

import pytest

from tillsight.llm import phrases
from tillsight.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, n string, key int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute(rows, min_count, top, covered):
    out = set()
    for lang in {r[2] or "und" for r in rows}:
        counts, n = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") != lang:
                continue
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("sample_parts,held,top", [(1, 10**6, 2000), (3, 50, 12), (10**9, 10**6, 2000)])
def test_phrases_match_plain_counts(spark, monkeypatch, sample_parts, held, top):
    monkeypatch.setattr(phrases, "SAMPLE_PARTS", sample_parts)
    monkeypatch.setattr(phrases, "HELD", held)
    rng = random.Random(4)
    words = ["New", "york", "city", "Ärger", "É", "x-1", "über", "a\0b", "the", "the the", " ", "日本"]
    fixed = ["new york city hall", "as soon as possible"]
    text = lambda: "".join(rng.choice(words + fixed) + rng.choice([" ", " ", "\t ", ", ", ".", "\n", "\r\n", " "]) for _ in range(rng.randint(1, 60)))
    rows = [(i, text(), rng.choice(["en", "en", "en", "de", None, "und"]), "x", 1) for i in range(300)]
    rows += [(None, None, "en", "x", 1), (5, "", "fr", "x", 1), (5, "the " * 5000, "en", "x", 1), (6, " ?!", None, None, None)]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), 9, top).collect()
    want = brute(rows, 9, top, 80)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {r.lang for r in found} == {"en", "de", "und"}


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, None, None, "", 1)], SCHEMA)).count() == 0
