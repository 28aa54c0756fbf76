"""Cross-entropy difference of a target and a background language model.

Both models predict each word from the one before it, with the same vocabulary
and the same smoothing: counts of word pairs are interpolated with those of
words.  The background is the whole corpus, the target a chosen part of it.
Background counts are scaled down to the target's number of words, which matches
the two in how strongly smoothing acts.  The target never knows the document
that it scores: a target text's own words and pairs are taken off its counts
first, so all texts are judged alike.  In the background, which holds every text,
each place of a word is judged by all other places, so a new word tells nothing
there, while a text that repeats itself is further from the target.

Words are runs of letters and digits, runs of other signs, and line breaks;
case counts.  In scripts written without spaces, each character is a word.  A
border before the first word and after the last one counts as a word too.  Words
are numbered by 31-bit hashes: among ten million different ones, about one in
200 shares its number.

A document's score is the mean per word of ``target loss - background loss`` in
nats: the lower, the more it resembles the target.

Counts and documents meet in one shuffle, at every size.  Each document sends its
distinct pairs, packed, to the part that counts their second word; that part
knows all counts that the losses need, and sends back the documents' sums.  So
no task holds the whole table of pairs.  Very frequent words and pairs, which
would fill a part, are counted before; a frequent word's pairs are dealt
to all parts, and a frequent pair's loss is added where the document is read.

A text without words (null, empty or white space) has losses of 0, as has every
text if the target has no words.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import ALNUM, SPACED, Words, mix, text_chunks
from tillsight.llm.workspace import Workspace

SMOOTHING = 2.0
# Words and pairs are frequent if they make up more than one in so many; one row in SAMPLE_PARTS tells which they are.
FREQUENT_SHARE = 100_000
SAMPLE_PARTS = 64
MIN_SAMPLED = 30
# Words of the corpus per part, and bytes of text that are packed together.
PART_WORDS = 2_000_000
PACKED_BYTES = 4_000_000
# The vocabulary's size is told by its lowest word numbers.
LOWEST_WORDS = 1024

# Words have positive numbers of WORD_BITS; a pair is ``first << 32 | second``, 0 stands for all words.
BORDER = 1
WORD_BITS = 31
WORD_MASK = 2**32 - 1

_BYTES = np.arange(256)
_SINGLE = 3
_KINDS = np.where((_BYTES >= 0xE3) & (_BYTES <= 0xE9) | (_BYTES >= 0xF0), _SINGLE, np.where(ALNUM | (_BYTES >= 65) & (_BYTES <= 90), 1, np.where(SPACED, 2, 0))).astype(np.uint8)
_KINDS[10] = 4


def split_tokens(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of a chunk, as the models see them."""
    kinds = _KINDS[data]
    single = kinds == _SINGLE
    leads = np.flatnonzero(single)
    for k in (1, 2):
        kinds[leads + k] = _SINGLE
    kinds[leads[data[leads] >= 0xF0] + 3] = _SINGLE
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = (kinds[1:] != kinds[:-1]) | single[1:]
    fresh[offsets] = True
    borders = np.flatnonzero(fresh)
    inside = kinds[borders[:-1]] > 0
    starts = borders[:-1][inside]
    return Words(data, starts, borders[1:][inside], np.searchsorted(starts, offsets))


def word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring words, borders included, and where those of each text begin and end."""
    words = split_tokens(data, offsets)
    numbers = np.maximum(words.hashes()[0] >> np.uint64(64 - WORD_BITS), np.uint64(BORDER + 1))
    size = words.counts()
    line = np.append(np.insert(numbers, words.bounds[:-1][size > 0], BORDER), np.uint64(BORDER))
    pairs = (line[:-1] << np.uint64(32) | line[1:]).view(np.int64)
    return pairs, np.concatenate(([0], np.cumsum(size + (size > 0))))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class Counts:
    """What all tasks know: totals, the size of the vocabulary, and the counts of the frequent words and pairs."""

    words: int
    target_words: int
    vocabulary: float
    grams: np.ndarray
    everywhere: np.ndarray
    in_target: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words or pairs stand among the frequent ones, and whether they do."""
        return _find(self.grams, grams)

    def losses(self, n: np.ndarray, own: np.ndarray, target: np.ndarray, pair: tuple[np.ndarray, np.ndarray], word: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Target and background losses of pairs that stand ``n`` times in a document, which holds their second word ``own`` times.

        ``pair`` and ``word`` are counts in the target and everywhere.  Each
        word stands as often before another one as after one, so its count here also
        serves the pair that it begins.
        """
        out = []
        for of_pair, of_word, scale, left_out in ((pair[0], word[0], 1.0, (n * target, own * target)), (pair[1], word[1], self.target_words / self.words, (1, 1))):
            of_pair, of_word = (of_pair - left_out[0]) * scale, (of_word - left_out[1]) * scale
            chance = (of_word + SMOOTHING / self.vocabulary) / (self.target_words + SMOOTHING)
            out.append(n * (np.log(of_word + SMOOTHING) - np.log(of_pair + SMOOTHING * chance)))
        return out


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words and pairs, chunk by chunk."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            pairs, _ = word_pairs(data, offsets)
            grams, n = np.unique(np.concatenate((pairs, pairs & WORD_MASK)), return_counts=True)
            yield pa.record_batch([pa.array(grams), pa.array(n)], names=["gram", "n"])


def _count_frequent(batches: Iterator[pa.RecordBatch], grams: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of ``grams`` and of all words (gram 0), and the lowest word numbers."""
    counts, lowest = np.zeros((2, len(grams)), np.int64), np.zeros(0, np.int64)
    for batch in batches:
        marked = batch.column("target").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            pairs, bounds = word_pairs(data, offsets)
            target, words = np.repeat(marked[first:end], np.diff(bounds)), pairs & WORD_MASK
            counts[:, 0] += len(pairs), target.sum()
            for keys in (pairs, words):
                at, found = _find(grams, keys)
                for k, chosen in enumerate((found, found & target)):
                    counts[k] += np.bincount(at[chosen], minlength=len(grams))
            low = words if len(lowest) < LOWEST_WORDS else words[words < lowest[-1]]
            lowest = np.unique(np.concatenate((lowest, low)))[:LOWEST_WORDS]
    for what, numbers, (n, n_target) in (("gram", grams, counts), ("lowest", lowest, np.zeros((2, len(lowest)), np.int64))):
        yield pa.record_batch([pa.array([what] * len(numbers), pa.string()), *map(pa.array, (numbers, n, n_target))], names=["what", "number", "n", "n_target"])


def count_frequent(docs: DataFrame, work: Workspace) -> Counts | None:
    """The exact counts of everything frequent in ``docs(row, text, target)``; None without rows."""
    sample = work.keep(docs.where(F.col("row") % SAMPLE_PARTS == 0).select("text").mapInArrow(_count_all, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "sample")
    size = sample.where(F.col("gram") <= WORD_MASK).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = sample.where((F.col("n") >= MIN_SAMPLED) & (F.col("n") > size / FREQUENT_SHARE)).select("gram").toArrow()["gram"].to_numpy()
    grams = np.union1d(often, [0])
    shared = docs.sparkSession.sparkContext.broadcast(grams)
    counted = docs.select("text", "target").mapInArrow(lambda batches: _count_frequent(batches, shared.value), "what string, number long, n long, n_target long")
    counted = work.keep(counted.groupBy("what", "number").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "frequent")
    lowest = [r.number for r in counted.where("what = 'lowest'").orderBy("number").limit(LOWEST_WORDS).collect()]
    grams, everywhere, in_target = (column.to_numpy() for column in counted.where("what = 'gram'").drop("what").orderBy("number").toArrow().columns)
    if not len(grams):
        return None
    vocabulary = len(lowest) if len(lowest) < LOWEST_WORDS else (LOWEST_WORDS - 1) * 2**WORD_BITS / lowest[-1]
    return Counts(int(everywhere[0]), int(in_target[0]), vocabulary + 1, grams, everywhere, in_target)


# Sums belong to the documents at some places of the chunk that begins with ``row``.
_SUMS = "row long, doc_id array<long>, length array<long>, at array<int>, target_loss array<float>, background_loss array<float>"
_SUMS_TYPES = [pa.int64(), *[pa.list_(pa.int64())] * 2, pa.list_(pa.int32()), *[pa.list_(pa.float32())] * 2]
_PACKED = f"part int, n int, packed binary, {_SUMS}"
_PACKED_TYPES = [pa.int32(), pa.int32(), pa.binary(), *_SUMS_TYPES]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _pack(batches: Iterator[pa.RecordBatch], counts: Counts, parts: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct pairs per document for every part, and a row with its documents and what is known of their losses."""
    for batch in batches:
        rows, marked = batch.column("row").to_numpy(), batch.column("target").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_chunks(batch.column("text"), PACKED_BYTES):
            pairs, bounds = word_pairs(data, offsets)
            home = np.repeat(np.arange(end - first), np.diff(bounds)) << 32 | pairs & WORD_MASK
            order = np.lexsort((pairs, home))
            pairs, home = pairs[order], home[order]
            new_home = np.append(True, home[1:] != home[:-1])[:len(home)]
            start = np.flatnonzero(new_home | np.append(True, pairs[1:] != pairs[:-1])[:len(home)])
            n, own = np.diff(np.append(start, len(pairs))), np.diff(np.append(np.flatnonzero(new_home), len(pairs)))[np.cumsum(new_home)[start] - 1]
            pairs, text = pairs[start], home[start] >> 32
            target = marked[first:end][text]

            (at, known), (word, frequent) = counts.find(pairs), counts.find(pairs & WORD_MASK)
            of = lambda places: (counts.in_target[places], counts.everywhere[places])
            losses = counts.losses(n[known], own[known], target[known], of(at[known]), of(word[known]))
            sums = [np.bincount(text[known], loss, end - first) for loss in losses]
            documents = [batch.column("doc_id").slice(first, end - first).to_pylist(), np.diff(bounds), np.arange(end - first), *sums]
            out = [(int(rows[first]) % parts, 0, b"", int(rows[first]), *documents)]

            part = (mix(np.where(frequent, pairs, pairs & WORD_MASK).view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.flatnonzero(~known)
            order = order[np.argsort(part[order], kind="stable")]
            columns = np.stack([pairs[order] >> 32, pairs[order] & WORD_MASK, text[order] * 2 + target[order], n[order], own[order]]).astype(np.uint32)
            borders = np.append(np.flatnonzero(np.append(True, np.diff(part[order]))[:len(order)]), len(order))
            for a, b in zip(borders[:-1], borders[1:]):
                out.append((int(part[order[a]]), int(b - a), pa.compress(columns[:, a:b].tobytes(), "zstd", asbytes=True), int(rows[first]), *[None] * 5))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), _PACKED_TYPES)], names=_names(_PACKED))


def _counted(keys: np.ndarray, n: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how often its key stands in the target and everywhere."""
    found, at = np.unique(keys, return_inverse=True)
    return np.bincount(at, n * target, len(found))[at], np.bincount(at, n, len(found))[at]


def _sum_losses(group: pa.Table, counts: Counts) -> pa.Table:
    """The losses that the pairs of one part add to the documents of each chunk."""
    known, packed = (group.filter(chosen) for chosen in (pc.equal(group["n"], 0), pc.greater(group["n"], 0)))
    known = known.select(_names(_SUMS))
    if not len(packed):
        return known
    sizes = packed["n"].to_numpy()
    columns = np.concatenate([np.frombuffer(pa.decompress(p.as_py(), 20 * n, "zstd"), np.uint32).reshape(5, n) for p, n in zip(packed["packed"], sizes.tolist())], 1).astype(np.int64)
    words, text, n, own = columns[1:]
    target, pairs = text & 1, columns[0] << 32 | words
    at, frequent = counts.find(words)
    of_word = tuple(np.where(frequent, table[at], local) for table, local in zip((counts.in_target, counts.everywhere), _counted(words, n, target)))
    losses = counts.losses(n, own, target, _counted(pairs, n, target), of_word)

    chunk = np.repeat(np.arange(len(sizes)), sizes)
    start = np.flatnonzero(np.append(True, (np.diff(chunk) != 0) | (np.diff(text) != 0)))
    borders = pa.array(np.searchsorted(chunk[start], np.arange(len(sizes) + 1)).astype(np.int32))
    lists = [(text[start] >> 1).astype(np.int32), *[np.add.reduceat(loss, start).astype(np.float32) for loss in losses]]
    nothing = pa.nulls(len(sizes), _SUMS_TYPES[1])
    summed = [packed["row"].combine_chunks(), nothing, nothing, *[pa.ListArray.from_arrays(borders, values) for values in lists]]
    return pa.concat_tables([known.cast(pa.schema(list(zip(_names(_SUMS), _SUMS_TYPES)))), pa.table(summed, names=_names(_SUMS))])


def _mean_losses(group: pa.Table) -> pa.Table:
    """The mean losses of a chunk's documents, from the sums of all parts."""
    documents = group.filter(pc.is_valid(group["doc_id"]))
    length = documents["length"].combine_chunks().flatten().to_numpy()
    at = group["at"].combine_chunks().flatten().to_numpy()
    means = [np.bincount(at, group[c].combine_chunks().flatten().to_numpy(), len(length)) / np.maximum(length, 1) for c in ("target_loss", "background_loss")]
    return pa.table([documents["doc_id"].combine_chunks().flatten(), *means], names=["doc_id", "target_loss", "background_loss"])


def score_cross_entropy(docs: DataFrame) -> DataFrame:
    """``doc_id, target_loss, background_loss, difference`` for every row of ``docs(doc_id, text, target)``."""
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = count_frequent(docs, Workspace(docs.sparkSession, "lm-scoring"))
    if counts is None or not counts.target_words:
        return docs.select("doc_id", *[F.lit(0.0).alias(c) for c in ("target_loss", "background_loss", "difference")])
    shared, parts = docs.sparkSession.sparkContext.broadcast(counts), counts.words // PART_WORDS + 1
    sums = docs.mapInArrow(lambda batches: _pack(batches, shared.value, parts), _PACKED).groupBy("part").applyInArrow(lambda group: _sum_losses(group, shared.value), _SUMS)
    scored = sums.groupBy("row").applyInArrow(_mean_losses, "doc_id long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
