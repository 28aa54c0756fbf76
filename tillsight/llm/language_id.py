"""Language identification with string kernels.

The kernel of two texts is the number of byte n-grams of 2 to 4 bytes that both
hold (each counts once), divided by the geometric mean of their own numbers:
a blended-spectrum presence kernel.  Nyström landmarks, some training texts,
stand for the whole kernel matrix: every text is described by its kernel values
with them, and one ridge regression per language learns from these values.

Presence vectors are bits in ``BINS`` hash bins, so kernel values of a batch
are one matrix product.  Since the kernel is linear in a text's presence
vector up to its norm, landmarks and regression fold into one matrix, and
scoring a batch takes a single product with it.

Training reads at most about ``TRAINING_TEXTS`` labelled texts, the same number
for each language, chosen by a hash.  A text without a letter is ``und`` with
score 0, as is every text when no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import LOWER, text_chunks
from tillsight.operators.joins import bounded_broadcast

TRAINING_TEXTS = 2_000
LANDMARKS = 400
RIDGE = 1e-3
ORDERS = (2, 3, 4)
BINS = 2 ** 15
UNKNOWN = "und"
_ROWS = 64


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 0/1 row per text: which n-gram bins its whole text holds."""
    texts = len(offsets) - 1
    held = np.zeros(texts * BINS, np.float32)
    codes = LOWER[data].astype(np.uint32)
    owner = np.repeat(np.arange(texts, dtype=np.int64) * BINS, np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    gram = codes
    for order in range(2, max(ORDERS) + 1):
        gram = gram[:len(data) - order + 1] * np.uint32(0x01000193) + codes[order - 1:][:max(len(data) - order + 1, 0)]
        if order in ORDERS:
            inside = np.arange(len(gram)) + order <= ends[:len(gram)]
            bins = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)
            held[(owner[:len(gram)] + bins)[inside]] = 1
    return held.reshape(texts, BINS)


def presence_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Presence rows of a text column, ``_ROWS`` texts at a time."""
    for first, end, data, offsets in text_chunks(column):
        for i in range(0, end - first, _ROWS):
            part = offsets[i:i + _ROWS + 1]
            yield first + i, presence(data[part[0]:part[-1]], part - part[0])


def _unpack(bits: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit_languages(bits: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström landmarks; ``bits`` holds packed presence rows."""
    names = sorted(set(languages))
    landmarks = _unpack(bits[np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)])
    kernel = np.vstack([_unpack(bits[i:i + _ROWS]) @ landmarks.T for i in range(0, len(bits), _ROWS)]).astype(np.float64)
    among = landmarks @ landmarks.T
    targets = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    offset = targets.mean(0)
    system = kernel.T @ kernel + RIDGE * len(bits) * (among + 1e-3 * np.eye(len(among)))
    dual = np.linalg.solve(system, kernel.T @ (targets - offset))
    return LanguageModel(names, landmarks.T @ dual.astype(np.float32), offset)


def train_languages(docs: DataFrame, usable: Column) -> LanguageModel | None:
    """Learn from ``docs(doc_id, text, lang)`` where ``usable`` holds and the language is known."""
    known = docs.filter(usable).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    totals = known.groupBy("lang").count()
    share = F.lit(TRAINING_TEXTS) / F.greatest(F.col("languages"), F.lit(1)) / F.col("count")
    shares = totals.crossJoin(totals.agg(F.count("*").alias("languages"))).select("lang", share.alias("share"))
    chosen = known.join(bounded_broadcast(shares), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in presence_blocks(batch.column("text")):
                bits = np.packbits(rows.astype(bool), axis=1)
                yield pa.record_batch([batch.column("lang").slice(first, len(rows)), pa.array([r.tobytes() for r in bits], pa.binary())], names=["lang", "bits"])

    sample = chosen.select("text", "lang").mapInArrow(pack, "lang string, bits binary").toPandas()
    if sample.empty:
        return None
    # Landmarks are taken at even steps of this order, so every language has its share.
    sample = sample.sort_values(["lang", "bits"])
    return fit_languages(np.frombuffer(b"".join(sample.bits), np.uint8).reshape(len(sample), -1), sample.lang.to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``."""
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for first, rows in presence_blocks(batch.column("text")):
                values = (rows @ m.weights) / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1)) + m.offset
                ok = lettered[first:first + len(rows)]
                best = np.where(ok, values.argmax(1), len(m.languages))
                certain = np.where(ok, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
                yield pa.record_batch([batch.column("doc_id").slice(first, len(rows)), pa.array(names[best], pa.string()), pa.array(certain.astype(np.float64))],
                                      names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered).mapInArrow(score, "doc_id long, lang_pred string, score double")
