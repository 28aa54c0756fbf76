"""Exact duplicates against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tillsight.llm.exact_dedup import exact_duplicates
from tillsight.llm.fuse_filter import FuseFilter


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filter_has_no_misses_and_few_false_hits(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 2**64, n, dtype=np.uint64), rng.integers(0, 2**64, 50_000, dtype=np.uint64)
    made = FuseFilter.build(keys)
    assert made.contains(keys).all()
    assert made.contains(others).mean() < 0.01 or n < 3


def test_groups_and_keepers(spark):
    texts = ["a", "a ", "A", None, "", "", "é", "x" * 200_000, "x" * 200_000, "x" * 200_001] + ["hot"] * 500 + [f"t{i % 70}" for i in range(300)]
    rows = [(i * 7 % 1009, t, "clash", 3) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
            for i, t, *_ in rows}
    out = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, keep_id string, copies int"))
    assert out.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == want


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (4, "b"), (4, "b"), (3, "b")]
    out = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in out.collect())
    assert got == [(0, 0, 2, True), (0, 0, 2, True), (0, 4, 4, False), (3, 4, 4, False), (4, 4, 4, True), (4, 4, 4, True)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
