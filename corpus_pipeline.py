"""Prepare a text corpus for language-model training, stage by stage.

Toxic documents go, then exact copies, then near copies; the sources of what is
left are mixed to their targets, and the mix is encoded for training.  Each
stage is a function of ``(spark, docs, data_dir)``; all but the last return the
columns of ``docs``.  A stage's result is written before the next one reads it,
so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.exact_dedup import exact_duplicates
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_dedup import near_duplicates
from tillsight.llm.pieces import encode_and_verify, load_codec
from tillsight.llm.queries import fold, read_table
from tillsight.llm.toxicity import score_toxicity, train_toxicity
from tillsight.llm.workspace import Workspace
from tillsight.operators.joins import bounded_broadcast


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that score 0.5 or more for toxicity."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), fold(5) != 0)
    rest = [c for c in docs.columns if c != "text"]
    whole = docs.select("text", F.struct(*rest).alias("rest"))
    return score_toxicity(whole, model).filter("score < 0.5").select("text", "rest.*").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each exact text, that with the largest ``doc_id``."""
    groups = exact_duplicates(docs)
    text = ["doc_id", "text_sha256"]
    whole = docs.select(F.struct("*").alias("document"), "doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))

    def among(rows: DataFrame, how: str) -> DataFrame:
        other = bounded_broadcast(rows.select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")))
        return whole.join(other, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("digest")), how)

    kept = groups.filter("kept").groupBy(*text).count()
    repeated = kept.filter("count > 1")
    if repeated.isEmpty():
        return among(groups.filter("not kept").distinct(), "left_anti").select("document.*")
    gone = groups.filter("not kept").select(*text).union(repeated.select(*text)).distinct()
    return among(gone, "left_anti").union(among(repeated, "left_semi").dropDuplicates(text)).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(bounded_broadcast(gone), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target."""
    changed = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).filter("copies != 1 and id is not null")
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id")).join(bounded_broadcast(changed), "id", "left")
    return whole.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)).cast("int")))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document of the mix and check that decoding restores it."""
    return encode_and_verify(docs, load_codec())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, data_dir), f"stage-{i}")
        if i:
            work.drop(f"stage-{i - 1}")
    return docs
