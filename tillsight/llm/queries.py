"""Corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and applies one operator, with its
production parameters, to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.exact_dedup import exact_duplicates
from tillsight.llm.language_id import identify_languages, train_languages
from tillsight.llm.license_scan import scan_licenses
from tillsight.llm.lm_scoring import score_cross_entropy
from tillsight.llm.metric_tree import scaled_components, top_products
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_dedup import near_duplicates
from tillsight.llm.phrases import mine_phrases
from tillsight.llm.pieces import encode_and_verify, load_codec
from tillsight.llm.sharding import assign_shards
from tillsight.llm.toxicity import score_toxicity, train_toxicity
from tillsight.llm.warc import page_number, read_archives, write_archives
from tillsight.operators.joins import bounded_broadcast
from tillsight.session import new_run_dir

SHARDS = 8
NEIGHBOURS = 5
QUERY_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of a document when documents are split for training and testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    return identify_languages(docs, train_languages(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned from four fifths of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), fold(5) == 0
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a gapless place in it for every document, with shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix in which every source meets its target."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, decoded again as a check."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), load_codec())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows with the largest inner products for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled_components(F.col("embedding")).alias("components"))
    return top_products(vectors, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_cross_entropy(docs.join(bounded_broadcast(good), "doc_id", "left"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from the web archives that it was written to."""
    archives = f"{new_run_dir(spark, 'web-archives')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archives)
    # The digest of a payload is that of the bytes read; a revisit has the one that it was stored with.
    digest = F.coalesce(F.sha2("payload", 256), F.col("payload_digest"))
    length = F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes"))
    return read_archives(spark, archives).select(
        page_number(F.col("record_id")).alias("page_id"), length.alias("payload_bytes"), digest.alias("payload_digest"), "record_type",
        page_number(F.col("refers_to")).alias("refers_to"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of every language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
