"""Near-duplicate documents by word shingles: SuperMinHash, banding, exact verification, union-find.

1. One scan turns every whole text into its set of five-word shingles, a
   SuperMinHash signature and band keys.  Texts with equal sets form one class
   and go on as their smallest document.
2. Documents that share a band key meet in a cell named by the smallest
   document of that bucket.  A document enters each cell once however many
   bands lead there, so a group of near copies shares few cells.
3. A second scan collects the shingle sets of the documents in cells.  Within a
   cell all pairs are compared exactly, by counting common shingles with a
   matrix product; only the links that join the cell's components leave the
   task.  A large cell is cut into blocks that are spread over tasks, so no task
   holds a whole group.  Its members first meet the cell's smallest document.
   Those similar to it are connected already and need no comparison with each
   other, only with the rest.  So a large group of copies costs one comparison
   each, and no link between components is lost.
4. Union-find over the links names each component by its smallest document.

With 32 bands of 4 values, two sets at the limit of 0.75 miss each other in
all bands with probability 6e-6, less above it.

Null or empty texts, and texts of white space, have an empty set and are linked
with nothing.  Rows repeating a ``doc_id`` are one document.  A document
without ``doc_id`` is kept and compared with nothing.  Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shingles import RANKS, shingle_sets, superminhash
from tillsight.llm.words import mix, text_chunks
from tillsight.llm.workspace import Workspace
from tillsight.operators.components import connected_components
from tillsight.operators.joins import bounded_broadcast

BAND_VALUES = 4
MIN_SIMILARITY_PERCENT = 75
BLOCK_DOCS = 256
_UNIVERSE_SLICE = 4096


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint and band keys of each text."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            shingles, bounds = shingle_sets(data, offsets)
            signature = superminhash(shingles, bounds).astype(np.uint64)
            keys = np.zeros((end - first, RANKS // BAND_VALUES), np.uint64) + np.arange(RANKS // BAND_VALUES, dtype=np.uint64)
            for k in range(BAND_VALUES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, k::BAND_VALUES])
            sums = [np.concatenate(([0], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64))) for salt in (1, 2)]
            low, high = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
            width = keys.shape[1]
            yield pa.record_batch([
                batch.column("doc_id").slice(first, end - first), pa.array(np.diff(bounds)),
                pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, width * (end - first) + 1, width, dtype=np.int32)),
                                         pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of each text, as bytes."""
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            shingles, bounds = shingle_sets(data, offsets)
            yield pa.record_batch([
                batch.column("doc_id").slice(first, end - first),
                pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["doc_id", "shingles"])


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets from two lists."""
    sizes = [len(s) for s in (*left, *right)]
    values, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.bincount(place, minlength=len(values)) > 1
    column = (np.cumsum(shared) - 1)[place]
    owner, column = owner[shared[place]], column[shared[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(shared.sum()), _UNIVERSE_SLICE):
        a, b = np.searchsorted(column, (start, start + _UNIVERSE_SLICE))
        present = np.zeros((len(sizes), min(_UNIVERSE_SLICE, int(shared.sum()) - start)), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        total += np.rint(present[:len(left)] @ present[len(left):].T).astype(np.int64)
    return total


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents of one or two blocks which chains of similar pairs connect.

    With two blocks only pairs across them are compared; each block is compared
    with itself elsewhere.  Each link leads to the first row of its component.
    """
    first = blocks == blocks[0]
    left, right = (np.flatnonzero(first), np.flatnonzero(~first)) if not first.all() else (np.arange(len(ids)),) * 2
    sizes = np.array([len(s) for s in sets], np.int64)
    common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
    union = sizes[left][:, None] + sizes[right][None, :] - common
    a, b = np.nonzero((100 * common >= MIN_SIMILARITY_PERCENT * union) & (common > 0))
    a, b = left[a], right[b]
    root = np.arange(len(ids))
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each cell part; rows arrive sorted by cell and pair of blocks."""
    key, rows = None, []

    def links() -> pa.RecordBatch:
        found = []
        if len(rows) > 1:
            found = spanning_links(np.array([r[0] for r in rows]), [np.frombuffer(r[2], np.uint64) for r in rows],
                                   np.array([r[1] for r in rows]))
        return pa.record_batch([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())],
                               names=["a", "b"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("cell", "low_block", "high_block", "doc_id", "block", "shingles")]
        for cell, low, high, doc_id, block, shingles in zip(*columns):
            if (cell, low, high) != key:
                if len(rows) > 1:
                    yield links()
                key, rows = (cell, low, high), []
            rows.append((doc_id, block, shingles))
    yield links()


def _block(docs: Column) -> Column:
    """A block for a document, of as many as ``docs`` documents need."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(docs / BLOCK_DOCS))


def _with_first_document(cells: DataFrame, large: DataFrame) -> DataFrame:
    """The blocks of each large cell, each beside the cell's first document, which stands alone in block -1."""
    members = cells.join(large, "cell").filter("doc_id != cell").select("cell", "doc_id", _block(F.col("docs")).alias("block"))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("docs") / BLOCK_DOCS) - 1)
    first = large.select("cell", F.col("cell").alias("doc_id"), F.lit(-1).cast("long").alias("block"), F.explode(blocks).alias("high_block"))
    return members.withColumn("high_block", F.col("block")).unionByName(first).withColumn("low_block", F.lit(-1).cast("long"))


def _with_unlinked_documents(cells: DataFrame, large: DataFrame, first_links: DataFrame) -> DataFrame:
    """Pairs of blocks of each large cell in which a document without a link to the cell's first one takes part.

    Linked documents fill the first blocks, the others those after them.
    """
    linked = first_links.select(F.col("b").alias("cell"), F.col("a").alias("doc_id"), F.lit(True).alias("linked"))
    members = cells.join(large, "cell").join(linked, ["cell", "doc_id"], "left") \
                   .withColumn("linked", F.coalesce("linked", F.col("doc_id") == F.col("cell")))
    counts = members.groupBy("cell").agg(F.count_if("linked").alias("near"), F.count_if(~F.col("linked")).alias("far")).filter("far > 0")
    near_blocks, far_blocks = (F.ceil(F.col(c) / BLOCK_DOCS) for c in ("near", "far"))
    others = F.sequence(F.when(F.col("linked"), near_blocks).otherwise(F.lit(0).cast("long")), near_blocks + far_blocks - 1)
    return members.join(counts, "cell") \
                  .withColumn("block", F.when(F.col("linked"), _block(F.col("near"))).otherwise(near_blocks + _block(F.col("far")))) \
                  .withColumn("other", F.explode(others)) \
                  .select("cell", "doc_id", "block", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``."""
    spark = docs.sparkSession
    work = Workspace(spark, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    described = work.keep(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>"), "described")
    comparable = described.filter("doc_id is not null and n_shingles > 0")
    classes = work.keep(comparable.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("doc_id")), "classes")

    keys = work.keep(comparable.join(classes, ["set_low", "set_high", "doc_id"], "left_semi")
                     .select("doc_id", F.explode("bands").alias("band")), "keys")
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")).filter("cell != last")
    buckets = work.keep(buckets.select("band", "cell"), "buckets")
    cells = work.keep(keys.join(buckets, "band").select("cell", "doc_id").distinct(), "cells")
    work.drop("keys")

    members = cells.select("doc_id").distinct()
    sets = work.keep(texts.join(bounded_broadcast(members), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"), "sets")
    part = ["cell", "low_block", "high_block"]

    def link(parts: DataFrame) -> DataFrame:
        return parts.join(sets, "doc_id").repartition(*part).sortWithinPartitions(*part, "block") \
                    .select(*part, "doc_id", "block", "shingles").mapInArrow(_link_cells, "a long, b long")

    sizes = work.keep(cells.groupBy("cell").agg(F.count("*").alias("docs")), "cell-sizes")
    large = sizes.filter(F.col("docs") > BLOCK_DOCS)
    small = cells.join(large, "cell", "left_anti").select(*[F.lit(0).cast("long").alias(c) for c in ("block", "low_block", "high_block")], "cell", "doc_id")
    first_links = work.keep(link(_with_first_document(cells, large)), "first-links")
    links = work.keep(link(small.unionByName(_with_unlinked_documents(cells, large, first_links))), "links").union(first_links)
    work.drop("sets")

    components = connected_components(links, work.keep)
    named = work.keep(classes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                      .select("set_low", "set_high", F.coalesce("component", "doc_id").alias("component_id")), "named-classes")
    joined = described.drop("bands").join(named, ["set_low", "set_high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (joined.select("doc_id", "n_shingles", component.alias("component_id"))
                  .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                  .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
