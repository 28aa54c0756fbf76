"""Corpus queries over a folder of tables: their folds, and labels that a prediction may not know."""

import zlib

import pytest
from pyspark.sql import functions as F

from tillsight.llm import queries


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def changed_copy(spark, source, target, documents=lambda t: t, labels=lambda t: t):
    for name, change in (("documents", documents), ("labels", labels)):
        change(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return target


def test_held_out_toxicity_labels_change_nothing(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    flipped = F.when(queries.fold(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")).cast("int")
    found, again = ({r.doc_id: r for r in queries.document_toxicity(spark, folder).collect()}
                    for folder in (source, changed_copy(spark, source, scratch, labels=lambda t: t.withColumn("toxic", flipped))))
    assert all(r.held_out == (fold(i, 5) == 0) and r.predicted == (r.score >= 0.5) for i, r in found.items())
    assert {i: r.score for i, r in found.items()} == pytest.approx({i: r.score for i, r in again.items()}, abs=1e-6)


def test_held_out_languages_change_nothing(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    renamed = F.when(queries.fold(4) == 2, F.lit("xx")).otherwise(F.col("lang"))
    found, again = ({r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
                    for folder in (source, changed_copy(spark, source, scratch, documents=lambda t: t.withColumn("lang", renamed))))
    assert all(r.held_out == (fold(i, 4) == 2) for i, r in found.items())
    assert {i: r.lang_pred for i, r in found.items()} == {i: r.lang_pred for i, r in again.items()}
