"""Exact duplicate texts across immutable snapshots, screened by binary fuse filters.

A snapshot holds one row per distinct text that was taken in: its SHA-256, the
number of its copies and the largest ``doc_id``.  It is never changed, so each
of its digest ranges gets a static filter.  A new batch is first grouped by
digest on its own.  The filters then tell which of its texts cannot be known;
only the others join the snapshot's exact rows, where all 32 digest bytes and
the text length must agree.

A table without a history is taken in two steps, one half of the documents as
the snapshot and the other half as the batch.

Null counts as an empty text.  Of equal texts the row with the largest
``doc_id`` stays.  Rows repeating that ``doc_id`` are one document and stay
together; rows without one stay only if no copy has any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.fuse_filter import FuseFilter
from tillsight.llm.workspace import Workspace

# Digest ranges of a snapshot: at least so many, and one more for every so many texts.
MIN_RANGES = 256
RANGE_TEXTS = 250_000

DIGEST = ["text_sha256", "n_bytes"]


@dataclass(frozen=True)
class Snapshot:
    texts: DataFrame
    filters: DataFrame
    ranges: int


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the digest and length of its whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                       F.octet_length(text).alias("n_bytes"))


def group_copies(digested: DataFrame) -> DataFrame:
    """One row per distinct text; copies are counted before the shuffle."""
    return digested.groupBy(*DIGEST).agg(F.count("*").alias("copies"), F.max("doc_id").alias("keep_id"))


def _key(ranges: int) -> list:
    """A 64-bit key for the filters and the range of a digest."""
    key = F.xxhash64("text_sha256")
    return [key.alias("key"), F.pmod(F.hash("text_sha256"), F.lit(ranges)).alias("range")]


def _build_filter(rows: pd.DataFrame) -> pd.DataFrame:
    made = FuseFilter.build(rows["key"].to_numpy().view(np.uint64))
    return pd.DataFrame({"range": rows["range"].iloc[:1], "seed": made.seed, "segments": made.segments,
                         "segment_cells": made.segment_cells, "cells": [made.table.tobytes()]})


def _screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(len(rows), bool)
    if len(filters) and len(rows):
        f = filters.iloc[0]
        made = FuseFilter(int(f.seed), int(f.segments), int(f.segment_cells), np.frombuffer(f.cells, np.uint8))
        known = made.contains(rows["key"].to_numpy().view(np.uint64))
    return rows[[*DIGEST, "copies", "keep_id"]].assign(maybe_known=known)


def write_snapshot(groups: DataFrame, work: Workspace) -> Snapshot:
    """Store the distinct texts of a first batch and build the filter of each digest range."""
    texts = work.keep(groups, "snapshot")
    ranges = MIN_RANGES + texts.count() // RANGE_TEXTS
    filters = texts.select(*_key(ranges)).groupBy("range").applyInPandas(
        _build_filter, "range int, seed int, segments int, segment_cells int, cells binary")
    return Snapshot(texts, work.keep(filters, "filters"), ranges)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``maybe_known``: false only for texts that the snapshot certainly lacks."""
    keyed = groups.select("*", *_key(snapshot.ranges))
    return keyed.groupBy("range").cogroup(snapshot.filters.groupBy("range")).applyInPandas(
        _screen, "text_sha256 string, n_bytes int, copies long, keep_id long, maybe_known boolean")


def merge_batch(groups: DataFrame, snapshot: Snapshot, work: Workspace) -> DataFrame:
    """The groups of snapshot and batch together; only possibly known texts join the snapshot."""
    screened = work.keep(screen(groups, snapshot), "screened")
    new = screened.filter("not maybe_known").drop("maybe_known")
    known = screened.filter("maybe_known").select(*DIGEST, F.col("copies").alias("more"), F.col("keep_id").alias("new_id"))
    joined = snapshot.texts.join(known, DIGEST, "full").select(
        *DIGEST, (F.coalesce("copies", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("copies"),
        F.greatest("keep_id", "new_id").alias("keep_id"))
    return joined.unionByName(new)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text)``."""
    work = Workspace(docs.sparkSession, "exact-dedup")
    digested = work.keep(digests(docs), "digests")
    late = F.pmod(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.lit(2)) == 1
    snapshot = write_snapshot(group_copies(digested.filter(~late)), work)
    groups = work.keep(merge_batch(group_copies(digested.filter(late)), snapshot, work), "groups")
    return digested.join(groups, DIGEST).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")
