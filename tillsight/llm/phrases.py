"""Collocations: phrases whose words stand together more often than chance, by Toivonen's algorithm.

A phrase can only be frequent if its parts are.  So a sample of the documents
proposes phrases, and one pass over all documents counts exactly, besides every
word, each phrase whose beginning and end (all words but the last, all but the
first) were proposed.  That covers the proposals and their negative border, the
shortest phrases that the sample did not propose.  If one of the border is
frequent, the sample has missed something: the phrase joins the proposals and a
further pass counts what has come into reach by it, until nothing new is
frequent.  The result is exact whatever the sample holds.

Proposals reach the tasks as a filter of fixed size.  A wrong hit costs a needless
count and changes no result.  Counts are gathered in tasks before they are
shuffled, so a phrase that stands everywhere weighs no more than others.

Phrases are numbered by 64-bit hashes of language and words.  Texts are
lower-cased (A-Z) and cut into pieces at punctuation and line ends, words are
what white space parts within a piece.  A null text is empty and a null language
is ``und``.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.words import SPACED, Words, mix, split_words, text_chunks
from tillsight.llm.workspace import Workspace

LONGEST = 4
MIN_COUNT = 30
# One document in so many proposes phrases.
SAMPLE_PARTS = 16
# Distinct phrases that a task holds before it hands them on.
HELD = 1_000_000
FILTER_BITS = 26
# Examples of phrases are looked for in the first sixteenth of the documents, then up to a quarter, then in the rest.
EXAMPLE_PARTS = (1, 4, 16)
RANKING_PARTS = 64
_SLICE_BITS = 19

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_STEP = np.uint64(0xD1342543DE82EF95)
# The lowest bits of a phrase's number tell how many words it has.
_SIZE = np.uint64(7)


@dataclass(frozen=True)
class Proposals:
    """A set of phrase numbers as one bit for each value of their highest bits; it may hold more, but never less."""

    bits: np.ndarray

    def hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)

    @classmethod
    def of(cls, keys: DataFrame) -> Proposals:
        """Tasks make slices of the filter, so the driver gets its bits and no phrases."""
        def slice_bits(rows: pa.Table) -> pa.Table:
            place = rows["key"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            bits = np.zeros(1 << _SLICE_BITS, bool)
            bits[place & np.uint64((1 << _SLICE_BITS) - 1)] = True
            return pa.table({"slice": [int(place[0] >> np.uint64(_SLICE_BITS))], "bits": [zlib.compress(np.packbits(bits).tobytes(), 1)]})

        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        size = 1 << _SLICE_BITS - 3
        number = F.shiftrightunsigned("key", 64 - FILTER_BITS + _SLICE_BITS)
        for row in keys.select("key").groupBy(number).applyInArrow(slice_bits, "slice long, bits binary").collect():
            bits[row.slice * size:(row.slice + 1) * size] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
        return cls(bits)


def language_key(lang: Column) -> Column:
    """The number of a language's phrase without words."""
    return F.xxhash64(lang).bitwiseAND(F.lit(~7).cast("long"))


def phrase_keys(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> tuple[Words, list[np.ndarray], list[np.ndarray]]:
    """For 0 to ``LONGEST`` words from each word of a chunk: the phrase's number, and whether it stands within one piece."""
    words = split_words(data, offsets, SPACED & ~_BREAKS)
    hashes, n = words.hashes()[0], len(words.starts)
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.starts] if n else np.zeros(0, np.int32)
    text = words.texts()
    joined = np.zeros(n, bool)
    joined[1:] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    keys, inside = [languages.view(np.uint64)[text]], [np.ones(n, bool)]
    for size in range(1, LONGEST + 1):
        key, within = np.zeros(n, np.uint64), np.zeros(n, bool)
        reach = max(n - size + 1, 0)
        key[:reach] = mix(keys[-1][:reach] * _STEP + hashes[size - 1:]) & ~_SIZE | np.uint64(size)
        within[:reach] = inside[-1][:reach] & (joined[size - 1:] if size > 1 else True)
        keys.append(key)
        inside.append(within)
    return words, keys, inside


def _in_reach(proposals: Proposals, keys: list[np.ndarray], size: int) -> np.ndarray:
    """Whether the beginning and the end of each phrase were proposed."""
    held = proposals.hold(keys[size - 1])
    return held & np.append(held[1:], False)


def count_phrases(docs: DataFrame, proposals: Proposals | None = None, counted: Proposals | None = None) -> DataFrame:
    """``key, n``: places of the phrases in reach of ``proposals`` but not of ``counted``; without proposals, of all.

    Words and languages are counted unless ``counted`` is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast((proposals, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposals, counted = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

        rows = lambda keys, n: pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
        for batch in batches:
            languages = batch.column("language").to_numpy()
            for first, end, data, offsets in text_chunks(batch.column("text")):
                _, keys, inside = phrase_keys(data, offsets, languages[first:end])
                found = [] if counted else [keys[0], keys[1]]
                for size in range(2, LONGEST + 1):
                    chosen = inside[size]
                    if proposals:
                        chosen = chosen & _in_reach(proposals, keys, size)
                    if counted:
                        chosen = chosen & ~_in_reach(counted, keys, size)
                    found.append(keys[size][chosen])
                held.append(np.unique(np.concatenate(found), return_counts=True))
                if sum(len(k) for k, _ in held) > HELD:
                    held = [merged()]
                    if len(held[0][0]) > HELD // 2:
                        yield rows(*held.pop())
        if held:
            yield rows(*merged())

    return docs.select("text", "language").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int, work: Workspace) -> DataFrame:
    """``key, n`` of all words, phrases and languages with at least ``min_count`` places."""
    sample = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(SAMPLE_PARTS)) == 0)
    proposed = work.keep(count_phrases(sample).where(F.col("n") >= max(min_count // SAMPLE_PARTS, 2)), "proposed")
    proposals, counted, turns = Proposals.of(proposed), None, []
    while True:
        turns.append(work.keep(count_phrases(docs, proposals, counted).where(F.col("n") >= min_count), f"frequent-{len(turns)}"))
        shared = docs.sparkSession.sparkContext.broadcast(proposals)

        def missed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy().view(np.uint64)
                grows = (keys & _SIZE > 0) & (keys & _SIZE < LONGEST)
                yield pa.record_batch([pa.array(keys[grows & ~shared.value.hold(keys)].view(np.int64))], names=["key"])

        failures = work.keep(turns[-1].select("key").mapInArrow(missed, "key long"), f"failures-{len(turns)}")
        if failures.isEmpty():
            break
        counted, proposals = proposals, Proposals(proposals.bits | Proposals.of(failures).bits)
    frequent = turns[0]
    for more in turns[1:]:
        frequent = frequent.union(more)
    return frequent


def examples(docs: DataFrame, wanted: DataFrame, reach: Proposals, describe: Callable[..., list[pa.Array]], columns: str, work: Workspace, name: str) -> DataFrame:
    """``key`` and the ``columns`` that ``describe`` makes of one place of every ``wanted`` phrase.

    A few documents show most phrases, and only those still missing are looked
    for in the next ones, so every document is read at most once.
    """
    schema, found = f"key long, {columns}", []
    names = [column.split()[0] for column in schema.split(", ")]
    part = F.pmod(F.xxhash64(F.lit("example"), "doc_id"), F.lit(EXAMPLE_PARTS[-1]))
    for first, end in zip((0, *EXAMPLE_PARTS), EXAMPLE_PARTS):
        shared = docs.sparkSession.sparkContext.broadcast((Proposals.of(wanted), reach))

        def show(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (missing, reach), seen = shared.value, np.zeros(0, np.uint64)
            for batch in batches:
                languages = batch.column("language").to_numpy()
                for start, stop, data, offsets in text_chunks(batch.column("text")):
                    words, keys, inside = phrase_keys(data, offsets, languages[start:stop])
                    langs = batch.column("lang").slice(start, stop - start)
                    for size in range(2, LONGEST + 1):
                        places = np.flatnonzero(inside[size] & missing.hold(keys[size]) & _in_reach(reach, keys, size))
                        new, at = np.unique(keys[size][places], return_index=True)
                        fresh = ~np.isin(new, seen)
                        seen = np.concatenate((seen if len(seen) < HELD else seen[:0], new[fresh]))
                        yield pa.record_batch([pa.array(new[fresh].view(np.int64)), *describe(words, keys, size, places[at[fresh]], langs)], names=names)

        shown = docs.where((part >= first) & (part < end)).select("text", "lang", "language").mapInArrow(show, schema)
        shown = shown.groupBy("key").agg(*[F.first(c).alias(c) for c in names[1:]]).join(wanted.select("key"), "key", "left_semi")
        found.append(work.keep(shown, f"{name}-{first}"))
        wanted = work.keep(wanted.select("key").join(found[-1], "key", "left_anti"), f"{name}-missing-{first}")
        if wanted.isEmpty():
            break
    return reduce(DataFrame.union, found)


def _parts(words: Words, keys: list[np.ndarray], size: int, at: np.ndarray, langs: pa.Array) -> list[pa.Array]:
    """The number of each phrase's language, and those of its first and last words for every cut."""
    borders = np.arange(0, len(at) * (size - 1) + 1, size - 1, dtype=np.int32)
    lists = lambda columns: pa.ListArray.from_arrays(borders, np.stack(columns, 1).view(np.int64).ravel())
    return [pa.array(keys[0][at].view(np.int64)), lists([keys[k][at] for k in range(1, size)]), lists([keys[size - k][at + k] for k in range(1, size)])]


def _spelling(words: Words, keys: list[np.ndarray], size: int, at: np.ndarray, langs: pa.Array) -> list[pa.Array]:
    """The language and the words of each phrase."""
    spelled = [b" ".join(words.data[words.starts[j]:words.ends[j]].tobytes() for j in range(i, i + size)).decode() for i in at.tolist()]
    return [langs.take(pa.array(np.searchsorted(words.bounds, at, side="right") - 1)), pa.array(spelled, pa.string())]


def score_phrases(parts: DataFrame, frequent: DataFrame, covered_percent: int) -> DataFrame:
    """``key, language, a, l, r, score`` of the phrases that no longer one covers."""
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    places = lambda key, n: frequent.select(F.col("key").alias(key), F.col("n").alias(n))
    counted = parts.join(places("key", "a"), "key")
    cuts = counted.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts")) \
                  .select("key", "a", "cut", F.col("parts.firsts").alias("first"), F.col("parts.rests").alias("rest")) \
                  .join(places("first", "l"), "first").join(places("rest", "r"), "rest") \
                  .withColumn("all", exact("l") + exact("r")).withColumn("times", exact("a") * 2_000_000).withColumn("score", F.expr("times div all").cast("long"))
    lowest = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    # Of all longer phrases around a phrase, one with a single word more has the most places.
    around = counted.select(F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("key"), "a").groupBy("key").agg(F.max("a").alias("around"))
    return counted.join(around, "key", "left").where(F.coalesce(exact("around") * 100 < exact("a") * covered_percent, F.lit(True))) \
                  .join(lowest, "key").select("key", "language", "a", "lowest.l", "lowest.r", "lowest.score")


def _ranked(rows: DataFrame, group: str, rank: Column, order: list[Column], top: int) -> DataFrame:
    """The rows ranked up to ``top`` in their part of a ``group``; a group is dealt to parts, so no task holds all of it."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(RANKING_PARTS)))
    return dealt.withColumn("place", rank.over(Window.partitionBy(group, "part").orderBy(*order))).where(F.col("place") <= top).drop("part", "place")


def leading(scored: DataFrame, top: int, work: Workspace) -> DataFrame:
    """The ``top`` phrases of each language by score and places, with all that equal the last of them."""
    order = [F.desc("score"), F.desc("a")]
    near = work.keep(_ranked(scored, "language", F.rank(), order, top), "near")
    levels = near.groupBy("language", "score", "a").agg(F.count("*").alias("n"))
    better = F.sum("n").over(Window.partitionBy("language").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.withColumn("better", F.coalesce(better, F.lit(0))).where(F.col("better") < top)
    return near.join(levels.select("language", "score", "a"), ["language", "score", "a"])


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language of ``docs(doc_id, text, lang)``.

    A phrase of ``a`` places is cut into two parts of ``l`` and ``r`` places; its
    score is ``2,000,000 * a / (l + r)``, rounded down, at the cut where it is
    lowest.  A phrase is left out if a longer one around it has at least
    ``covered_percent`` of its places.  ``n`` is the number of words of the
    language.
    """
    work = Workspace(docs.sparkSession, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select("doc_id", "text", lang.alias("lang"), language_key(lang).alias("language"))
    frequent = work.keep(frequent_phrases(texts, min_count, work), "frequent")
    reach = Proposals.of(frequent)
    parts = examples(texts, frequent.where(F.col("key").bitwiseAND(7) >= 2), reach, _parts, "language long, firsts array<long>, rests array<long>", work, "parts")
    chosen = work.keep(leading(score_phrases(parts, frequent, covered_percent), top, work), "chosen")
    spelled = examples(texts, chosen, reach, _spelling, "lang string, phrase string", work, "spelled")

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    words = frequent.select(F.col("key").alias("language"), "n")
    best = _ranked(chosen.join(spelled, "key").join(words, "language"), "lang", F.row_number(), order, top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top) \
               .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
