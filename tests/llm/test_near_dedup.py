"""Near duplicates against a brute-force comparison of shingle sets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import near_dedup
from tillsight.llm.near_dedup import BLOCK_DOCS, near_duplicates, spanning_links
from tillsight.llm.shingles import shingle_sets, superminhash

SCHEMA = "doc_id long, text string, cell string, component_id string, band int"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def result(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}


def test_copies_chains_and_odd_texts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    base = rng.choices(words, k=120)
    rows = [(50, " ".join(base)), (7, " ".join(base).upper()), (51, " ".join(base[6:])), (52, " ".join(base[12:] + ["tail"])),
            (53, " ".join(base[:40] + rng.choices(words, k=80)))]
    drift = list(base[::-1])
    for i in range(12):  # neighbours are similar, the ends of the chain are not
        drift[i * 9] = f"new{i}"
        rows.append((100 + i, " ".join(drift)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "two words"), (5, "Two words"), (6, "TWO  words\n"), (8, "É é"), (9, "é é"),
             (10, "x" * 70_000), (11, "x" * 70_000 + "y"), (12, "a b c d e"), (13, "a b c d"), (14, "longer " * 30_000)]
    assert result(spark, rows) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert rows == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_empty_table(spark):
    out = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"] and out.count() == 0


def test_group_larger_than_a_block(spark):
    n = BLOCK_DOCS * 2 + 30
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(90)), lambda i: F.when(i == F.pmod("id", F.lit(90)), F.concat(F.lit("own"), "id")).otherwise(i.cast("string"))))
    out = near_duplicates(spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert [tuple(r) for r in out.groupBy("component_id").count().collect()] == [(0, n)]


def test_large_cells_with_and_without_links_to_their_first_document(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 4)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    rows, text = [], list(base)
    for i in range(60):  # copies of one text, a text that drifts away from it, and copies too different to be linked
        if i % 3 == 1:
            text[i] = f"drift{i}"
        far = {k * 12: f"far{i}" for k in range(8)} if i % 3 == 2 else {rng.randrange(100): f"own{i}"}
        changed = text if i % 3 == 1 else [far.get(k, word) for k, word in enumerate(base)]
        rows.append((rng.randrange(10 ** 9), " ".join(changed)))
    found = expected(rows)
    assert 1 < len({component for _, component, _ in found.values()}) < 40
    assert result(spark, rows) == found


def test_blocks_compare_only_across():
    sets = [np.arange(20, dtype=np.uint64), np.arange(21, dtype=np.uint64), np.arange(500, 510, dtype=np.uint64)]
    assert spanning_links(np.array([3, 2, 9]), sets, np.array([0, 0, 0])) in ([(3, 2)], [(2, 3)])
    assert spanning_links(np.array([3, 2, 9]), sets, np.array([0, 0, 1])) == []


@pytest.mark.parametrize("size,common", [(3, 2), (60, 40), (900, 700)])
def test_signature_estimates_similarity(size, common):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 2 * size - common).astype(np.uint64)
        both = np.concatenate([pool[:size], pool[size - common:]])
        a, b = superminhash(both, np.array([0, size, 2 * size]))
        errors.append((a == b).mean() - common / (2 * size - common))
    assert abs(np.mean(errors)) < 0.03


def test_shingles_stop_at_text_borders():
    data = np.frombuffer(b"a b c d e fa b c d e f", np.uint8)
    hashes, bounds = shingle_sets(data, np.array([0, 11, 22]))
    assert bounds.tolist() == [0, 2, 4] and (hashes[:2] == hashes[2:]).all()
