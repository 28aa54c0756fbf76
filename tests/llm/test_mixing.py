"""Source mixing: targets by stepwise sharing, words taken near them."""

import math
import re
from collections import defaultdict

import pytest

from tillsight.llm.mixing import balance, mix_sources
from tillsight.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, source string, size string, target int"


def targets(sizes):
    """Share by weight; what a source cannot take is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    found, left = {}, float(sum(sizes.values()))
    while True:
        rest = [s for s in order if s not in found]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] >= 3 * sizes[s]]
        if not over:
            return found | share
        for s in over:
            found[s] = 3 * sizes[s]
            left -= 3 * sizes[s]


def test_words_taken_meet_targets(spark):
    rows, n = [], 0
    for source, docs in {"b": 300, "a": 80, "Z": 20, None: 5, "é": 100, "tiny": 2, "empty": 3}.items():
        for i in range(docs):
            n += 1
            rows.append((n, None if source == "empty" else "word\t" * (1 + i * i % 97 + (4000 if i == 50 else 0)), source, "x", 1))
    sizes = defaultdict(int)
    for _, t, s, *_ in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    out = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    source, taken, want = {r[0]: r[2] for r in rows}, defaultdict(int), targets(sizes)
    for r in out:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    for s, t in want.items():
        assert taken[s] == pytest.approx(t, rel=0.02, abs=2)
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    one = mix_sources(spark.createDataFrame([(None, "a b", None, "x", 1), (None, "a b", None, "x", 1), (1, " ", None, "x", 1)], SCHEMA)).collect()
    assert sorted(r.taken for r in one) == [0, 2, 2]


@pytest.mark.parametrize("share", [2.9999, 0.0001])
def test_targets_near_the_ends_are_met(spark, share):
    """Many one-word texts beside very long ones, which need tilts far apart."""
    sizes = [(1, 300), (20_000, 15), (500_000, 2)]
    schema = "source string, size long, n long"
    total = sum(size * n for size, n in sizes)
    lengths = spark.createDataFrame([("a", *row) for row in sizes] + [("b", 7, 10)], schema)
    targets = spark.createDataFrame([("a", total, total * share), ("b", 70, 75.0)], "source string, source_size long, target double")
    tilts = {r.source: r for r in balance(lengths, targets, Workspace(spark, "test")).collect()}
    taken = lambda source, rows: sum(3 / (1 + 2 * math.exp(min(-tilts[source].tilt * size / tilts[source].mean_size, 700))) * size * n for size, n in rows)
    assert taken("a", sizes) == pytest.approx(total * share, rel=2e-4)
    assert taken("b", [(7, 10)]) == pytest.approx(75, rel=2e-4)
