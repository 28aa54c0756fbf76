"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only whether a document is toxic, so tokens are labelled first: a
token of a toxic document is toxic if its word, or the word's beginning, stands
in far more toxic than clean documents.  The chain learns from these tagged
tokens, with the word and its beginnings as features, so that it also knows
inflected forms.  Forward-backward marginals then give each token's
probability.  A logistic curve over a document's expected number of toxic
tokens, its highest marginal and its length, fitted to the document labels,
turns them into the document's score.

Training takes about ``TRAINING_DOCS`` labelled documents per label, chosen by a
hash and stored, so the corpus is read once for them.  Of texts that are nearly
equal one counts, else the words of a toxic text with many copies would look
toxic themselves.  The whole texts are cut
into runs of ``RUN_TOKENS`` tokens.  The chain learns from about
``TRAINING_RUNS`` runs of each of three kinds, again chosen by a hash: those that
hold a toxic token, those that only hold words common in toxic documents, and
all others.  Scoring reads every whole text in one scan, without a shuffle.

A text without words (null, empty or punctuation) scores 0.  Labels that are
null are left out; several labels of one document count as toxic if any is.
Without both labels nothing can be learned and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.chain import chain_marginals, fit_chain
from tillsight.llm.shingles import shingle_sets, superminhash
from tillsight.llm.words import ALNUM, Words, split_words, text_chunks
from tillsight.llm.workspace import Workspace

# Labelled documents per label that training reads, and runs of tokens of each kind that the chain learns from.
TRAINING_DOCS = 3_000
TRAINING_RUNS = 3_000
RUN_TOKENS = 80
BINS = 2 ** 18
# A feature marks tokens as toxic if toxic documents hold it this many times as often (as a logarithm),
# and if chance would hardly do so (twice the log-likelihood ratio).
MIN_LOG_ODDS = 2.5
MIN_EVIDENCE = 20.0
PREFIXES = (5, 6, 7, 8)
FAINT = 0.1
MINIMA = 4
_MINIMA_COLUMNS = [f"minimum_{i}" for i in range(MINIMA)]
CLEAN_RUN, DOUBTFUL_RUN, TOXIC_RUN = range(3)
SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    emission: np.ndarray
    chain: np.ndarray
    curve: np.ndarray


def token_features(words: Words) -> np.ndarray:
    """Weight numbers of each token: its word and the word's beginnings."""
    return np.stack([((h ^ np.uint64(i * 0x5851F42D4C957F2D % 2**64)) % np.uint64(BINS)).astype(np.int64) for i, h in enumerate(words.hashes(PREFIXES))], 1)


def summarise(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: 1, log(1 + expected toxic tokens), highest marginal, log(1 + tokens).

    Faint marginals do not count, else any long text would gather some tokens.
    """
    sums = np.concatenate(([0.0], np.cumsum(np.where(p >= FAINT, p, 0))))
    counts = np.diff(bounds)
    highest = np.zeros(len(counts))
    filled = counts > 0
    if filled.any():
        highest[filled] = np.maximum.reduceat(p, bounds[:-1][filled])
    return np.stack([np.ones(len(counts)), np.log1p(np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)), highest, np.log1p(counts)], 1)


def _first_tokens(words: Words) -> np.ndarray:
    first = np.zeros(len(words.starts), bool)
    first[words.bounds[:-1][words.counts() > 0]] = True
    return first


def score_texts(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Add ``score`` and ``spans`` to batches with a ``text`` column; offsets count characters."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets, ALNUM)
            p = chain_marginals(model.emission[token_features(words)].sum(1), _first_tokens(words), model.chain)
            score = np.where(words.counts() > 0, 1 / (1 + np.exp(-np.clip(summarise(p, words.bounds) @ model.curve, -500, 500))), 0.0)
            toxic = np.flatnonzero(p >= 0.5)
            characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            home = np.searchsorted(words.bounds, toxic, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array((characters[x[toxic]] - characters[offsets[home]]).astype(np.int32)) for x in (words.starts, words.ends)], ["start", "end"])
            rows = batch.slice(first, end - first)
            yield pa.record_batch([*rows.columns, pa.array(score), pa.ListArray.from_arrays(pa.array(np.searchsorted(toxic, words.bounds).astype(np.int32)), spans)],
                                  names=[*rows.schema.names, "score", "spans"])


def _minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimum hashes of each text's shingles, which texts that are nearly equal share."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            minima = superminhash(*shingle_sets(data, offsets), ranks=MINIMA)
            rows = batch.slice(first, end - first)
            yield pa.record_batch([rows.column("row"), rows.column("toxic"), *(pa.array(m.astype(np.int64)) for m in minima.T)], names=["row", "toxic", *_MINIMA_COLUMNS])


def without_copies(sample: DataFrame) -> DataFrame:
    """Of the texts of ``sample(row, text, toxic)`` with one label that share a minimum hash, the first, for each of the hashes in turn."""
    rows = sample.mapInArrow(_minima, "row long, toxic int, " + ", ".join(f"{c} long" for c in _MINIMA_COLUMNS))
    for column in _MINIMA_COLUMNS:
        rest = [c for c in rows.columns if c not in ("toxic", column)]
        rows = rows.groupBy("toxic", column).agg(*[F.min_by(c, "row").alias(c) for c in rest]).select("toxic", *rest)
    # The sample has a few thousand rows at most.
    return sample.join(F.broadcast(rows.select("row")), "row").select("text", "toxic")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the toxic and clean documents that hold it."""
    counts = np.zeros((2, BINS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets, ALNUM)
            held = np.unique(words.texts()[:, None] * BINS + token_features(words))
            label = toxic[first + held // BINS]
            for k in (0, 1):
                counts[k] += np.bincount(held[label == k] % BINS, minlength=BINS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.record_batch([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["feature", "clean", "toxic"])


def _tagged_runs(batches: Iterator[pa.RecordBatch], odds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All runs of tokens of the documents, with features and tags."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words = split_words(data, offsets, ALNUM)
            features = token_features(words).astype(np.int32)
            strength = odds[features].max(1)
            tags = ((strength > MIN_LOG_ODDS) & (toxic[first:end] == 1)[words.texts()]).astype(np.int8)
            kind = np.where(tags, TOXIC_RUN, np.where(strength > 0, DOUBTFUL_RUN, CLEAN_RUN))
            runs = [(i, min(i + RUN_TOKENS, b)) for a, b in zip(words.bounds[:-1], words.bounds[1:]) for i in range(a, b, RUN_TOKENS)]
            yield pa.record_batch([pa.array([x[i:j].tobytes() for i, j in runs], pa.binary()) for x in (features, tags)]
                                  + [pa.array([int(kind[i:j].max()) for i, j in runs], pa.int32())], names=["features", "tags", "kind"])


def _hashed_share(total: int, wanted: int, *columns: str) -> Column:
    """Chooses about ``wanted`` of ``total`` rows by a hash of ``columns``, or all if there are fewer."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) < F.lit(wanted / max(total, 1) * 1_000_000)


def toxic_log_odds(clean: np.ndarray, toxic: np.ndarray, all_clean: int, all_toxic: int) -> np.ndarray:
    """Log-odds of features from the documents of either label that hold them; minus infinity without evidence."""
    held = clean + toxic
    share = all_toxic / (all_clean + all_toxic)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (held * share)), 0) + np.where(clean > 0, clean * np.log(clean / (held * (1 - share))), 0))
    odds = np.log((toxic + 0.5) / all_toxic) - np.log((clean + 0.5) / all_clean)
    return np.where(evidence >= MIN_EVIDENCE, odds, -np.inf)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel | None:
    """Fit the model to ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, where ``usable`` holds for ``doc_id``."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).filter(usable).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return None
    chosen = known.filter(F.when(F.col("toxic") == 1, _hashed_share(totals[1], TRAINING_DOCS, "doc_id")).otherwise(_hashed_share(totals[0], TRAINING_DOCS, "doc_id")))
    work = Workspace(docs.sparkSession, "toxicity")
    sample = work.keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.monotonically_increasing_id().alias("row"), "text", "toxic"), "labelled")
    sample = work.keep(without_copies(sample), "sample")

    counts = sample.mapInArrow(_document_counts, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    used = dict(sample.groupBy("toxic").count().collect())
    if len(used) < 2:
        return None
    odds = np.full(BINS, -np.inf)
    odds[counts.feature] = toxic_log_odds(counts.clean.to_numpy(), counts.toxic.to_numpy(), used[0], used[1])

    runs = work.keep(sample.mapInArrow(lambda batches: _tagged_runs(batches, odds), "features binary, tags binary, kind int"), "runs")
    wanted = [runs.filter(F.col("kind") == kind).filter(_hashed_share(n, TRAINING_RUNS, "features")) for kind, n in runs.groupBy("kind").count().collect()]
    tagged = reduce(DataFrame.union, wanted, runs.limit(0)).select("features", "tags").toPandas().sort_values(["features", "tags"])
    tags = np.frombuffer(b"".join(tagged.tags), np.int8).astype(np.int64)
    features = np.frombuffer(b"".join(tagged.features), np.int32).reshape(len(tags), -1)
    emission, chain = fit_chain(features, tags, tagged.tags.str.len().to_numpy(), BINS)
    emission = emission.astype(np.float32)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets, ALNUM)
                p = chain_marginals(emission[token_features(words)].sum(1), _first_tokens(words), chain)
                x = summarise(p, words.bounds)
                yield pa.record_batch([*map(pa.array, x.T), batch.column("toxic").slice(first, end - first)], names=["a", "b", "c", "d", "toxic"])

    x = sample.mapInArrow(summaries, "a double, b double, c double, d double, toxic int").toPandas().sort_values(["a", "b", "c", "d"]).to_numpy()
    return ToxicityModel(emission, chain, _fit_curve(x[:, :4], x[:, 4]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans``, the character offsets of toxic tokens."""
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "spans": F.array().cast(SPANS)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", score double, spans {SPANS}"
    return docs.mapInArrow(lambda batches: score_texts(batches, shared.value), schema)
