"""Sharding: balance, whole groups, gapless slots and limited movement."""

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tillsight.llm.sharding import assign_shards


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))


def test_balanced_and_copies_together(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("é"), F.pmod("id", F.lit(4000))), F.lit(9)).alias("text"),
                                    F.lit("x").alias("shard"), F.lit("x").alias("arc"))
    rows = assign_shards(docs, 8).collect()
    sizes, homes = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        homes[r.text_crc32].add(r.shard)
    assert len(rows) == 6000 and set(sizes) == set(range(8))
    assert max(sizes.values()) <= 1.006 * sum(sizes.values()) / 8
    assert all(len(s) == 1 for s in homes.values())
    check_slots(rows)


def test_one_text_on_most_rows_is_spread(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot " * 20)).otherwise(F.col("id").cast("string")).alias("text"))
    rows = assign_shards(docs, 8).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) <= 1.03 * sum(sizes.values()) / 8
    check_slots(rows)


def test_growing_moves_few_documents(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), F.lit(20)).alias("text"))
    before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_odd_rows(spark):
    rows = [(None, None), (1, None), (1, "a"), (1, "a"), (2, ""), (3, "é" * 40_000)]
    out = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted((r["size"], r.text_crc32) for r in out) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    check_slots(out)
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
