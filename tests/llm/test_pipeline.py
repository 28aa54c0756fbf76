"""The corpus pipeline on a small corpus with odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(3000)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 5 == 0:  # "blargish" is an insult made up for the test
            text[7] = text[30] = "blargish"
        labels.append((i, 1, int(i % 5 == 0)))
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 1))
    rows += [(1000, rows[1][1], "en", "s0", 1), (1001, rows[2][1] + " more", "en", None, 1), (1002, None, None, None, None), (1003, "", "en", "s1", 0),
             (None, "without id", "en", "s1", 0), (1004, "said twice", "en", "s1", 0), (1004, "said twice", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = corpus_pipeline.read_table(spark, scratch, "documents")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = [i for i in range(600) if i % 5]
    extra = [1000, 1001, 1002, 1003, None, 1004, 1004]
    order = lambda found: sorted(found, key=lambda i: (i is None, i))
    assert order(ids["toxicity"]) == order(clean + extra)
    assert order(ids["exact copies"]) == order([i for i in clean if i != 1] + [1000, 1001, 1003, None, 1004])
    assert order(ids["near copies"]) == order([i for i in clean if i != 1] + [1000, 1003, None, 1004])
    assert set(ids["source mix"]) <= set(ids["near copies"]) and max(map(ids["source mix"].count, ids["source mix"])) <= 3
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, scratch)
    assert encoded.filter("restored").count() == docs.count()


def test_runs_on_empty_tables(spark, scratch):
    spark.range(0).selectExpr("id AS doc_id", "'' AS text", "'' AS lang", "'' AS source", "0 AS n_chars").write.parquet(f"{scratch}/documents.parquet")
    spark.range(0).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(1).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
