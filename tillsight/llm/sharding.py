"""Shards of nearly equal bytes from a consistent-hash ring with bounded loads.

Every text has a place on a ring, given by its hash, and every shard owns many
points of it (virtual nodes).  A key belongs to the next point clockwise; if
that shard has no room left, it goes on to the next shard that has.  Balance is
thus guaranteed, and adding a shard or documents moves few keys.

Equal texts share a key, so copies stay in one shard.  Keys are placed by arcs
of the ring: the arcs' sizes are summed by Spark, and only those sums, at most
``ARCS`` rows, are walked in order.  The largest arcs go first, and an arc that
fits nowhere whole (a text whose copies fill a large part of a shard) is cut by
document into ``PIECES`` parts that walk the ring on their own.

A null text has no bytes; every document counts one byte more than its text.
Missing and repeated ``doc_id`` values are placed like others.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.numbering import number_within
from tillsight.llm.workspace import Workspace

VIRTUAL_NODES = 128
ARCS = 16_384
PIECES = 1024
SLACK = 0.005


class Ring:
    """Shards with room on a ring of virtual nodes."""

    def __init__(self, shards: int, room: float, virtual_nodes: int = VIRTUAL_NODES):
        self.points = sorted((zlib.crc32(f"{shard}/{v}".encode()), shard) for shard in range(shards) for v in range(virtual_nodes))
        self.room = [room] * shards

    def place(self, position: int, size: int, force: bool = False) -> int | None:
        """The first shard clockwise from ``position`` with room for ``size``; with ``force`` the emptiest if none has."""
        start = bisect.bisect_left(self.points, (position,))
        for i in range(len(self.points)):
            shard = self.points[(start + i) % len(self.points)][1]
            if self.room[shard] >= size:
                self.room[shard] -= size
                return shard
        if not force:
            return None
        shard = max(range(len(self.room)), key=self.room.__getitem__)
        self.room[shard] -= size
        return shard


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs(doc_id, text)``."""
    spark = docs.sparkSession
    work = Workspace(spark, "sharding")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = work.keep(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ARCS)).cast("int").alias("arc"),
        F.pmod(F.xxhash64(F.lit("piece"), "doc_id"), F.lit(PIECES)).cast("int").alias("piece")), "sized")

    arcs = {r.arc: r.size for r in sized.groupBy("arc").agg(F.sum("size").alias("size")).collect()}
    ring = Ring(shards, sum(arcs.values()) / shards * (1 + SLACK))
    step = 2**32 // ARCS
    placed, cut = [], []
    for arc, size in sorted(arcs.items(), key=lambda x: (-x[1], x[0])):
        shard = ring.place(arc * step, size)
        (cut if shard is None else placed).append((arc, -1, shard))
    if cut:
        pieces = sized.filter(F.col("arc").isin([arc for arc, *_ in cut])).groupBy("piece").agg(F.sum("size").alias("size"))
        for r in sorted(pieces.collect(), key=lambda r: (-r["size"], r.piece)):
            placed += [(arc, r.piece, shard) for shard in [ring.place(r.piece * (2**32 // PIECES), r["size"], force=True)] for arc, *_ in cut]
    where = spark.createDataFrame(placed, "arc int, part int, shard int")
    part = F.when(F.col("arc").isin([arc for arc, *_ in cut]), F.col("piece")).otherwise(F.lit(-1))
    sharded = sized.withColumn("part", part).join(F.broadcast(where), ["arc", "part"])
    sharded = work.keep(sharded.select("doc_id", "size", "text_crc32", "shard"), "sharded")
    return number_within(sharded, ["shard"], ["doc_id", "text_crc32"], "slot", work)
