"""Mix sources to token targets by entropy balancing.

Every source gets a target number of words: its share by weight of all words,
but at most ``MAX_REPEATS`` times what it has; what it cannot take is shared
among the others by weight.

Entropy balancing then finds the document rates (expected copies between 0 and
``MAX_REPEATS``) that stay closest, in relative entropy, to taking every
document once, while the source's words meet its target.  The solution tilts
the odds of a document exponentially in its length, by one dual variable per
source.  Newton steps solve the convex dual for all sources at once; each step
is one aggregation over the counts of documents by source and length, which
hold all that the rates depend on.  The interval known to hold the solution is
kept as well: until it has both ends, steps at most double the tilt, and a step
that leaves it, or follows one that gained little, is replaced by halving it.
So every target between nothing and ``MAX_REPEATS`` times the source is met.

Rates become whole copies by carrying the rounding error from the longest
documents of a source to the shortest, so the words taken miss the target by no
more than the shortest documents can mend.  Documents of one source and length
share their copies by a hash order, so reruns agree.

Tables of sources and of lengths per source are small, and Spark broadcasts
them while they are.

A null or blank text has no words and takes none.  A null source is a source
of its own, the last.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.numbering import number_within
from tillsight.llm.workspace import Workspace

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
TOLERANCE = 1e-4
FIRST_STEP = 8.0
# Doubling and halving end long before; it only keeps an error in the data from running on.
MAX_STEPS = 300


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, size, n``.

    Sources are filled like vessels of different height: all take the same
    amount per weight until they are full, so sorting them by the amount at
    which each is full gives the common level directly.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighted = ranked.withColumn("weight", F.element_at(weights, (F.pmod("place", F.lit(len(WEIGHTS))) + 1).cast("int"))) \
                     .withColumn("most", F.col("source_size") * F.lit(float(MAX_REPEATS)))
    height = F.col("most") / F.col("weight")
    fuller = Window.orderBy(height, "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
    # The level is right at the lowest vessel that it does not fill.
    levels = weighted.select("*", height.alias("height"), level.alias("level"))
    common = F.min(F.when(F.col("height") > F.col("level"), F.struct("height", "place", "level"))).over(everything)["level"]
    amount = F.least(F.col("most"), F.coalesce(common * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", amount.alias("target"))


def rate(tilt: Column, length: Column) -> Column:
    """Expected copies: 1 without tilt, towards 0 or ``MAX_REPEATS`` with it."""
    return F.lit(float(MAX_REPEATS)) / (1 + F.lit(MAX_REPEATS - 1.0) * F.exp(-tilt * length))


def balance(sizes: DataFrame, targets: DataFrame, work: Workspace) -> DataFrame:
    """``source, tilt`` that makes each source's expected words meet its target."""
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    # Lengths are measured in mean lengths, which keeps the tilts of all sources in one range.
    scaled = work.keep(sizes.alias("s").join(targets.alias("t"), same)
                       .filter("size > 0 and target > 0 and target < source_size * %d" % MAX_REPEATS)
                       .select("s.source", "size", "n", "target", "source_size"), "lengths")
    means = scaled.groupBy("source").agg((F.first("source_size") / F.sum("n")).alias("mean_size"), F.first("target").alias("target"))
    state = work.keep(means.select("source", "mean_size", "target", F.lit(0.0).alias("tilt"), F.lit(float("-inf")).alias("low"),
                                   F.lit(float("inf")).alias("high"), F.lit(float("inf")).alias("gap"), F.lit(False).alias("met")), "tilts-0")
    for step in range(1, MAX_STEPS + 1):
        taken = rate(F.col("t.tilt"), F.col("size") / F.col("mean_size"))
        slope = taken * (1 - taken / MAX_REPEATS) * F.col("size") / F.col("mean_size")
        sums = scaled.alias("s").join(state.alias("t"), same).groupBy("t.source").agg(
            F.sum(taken * F.col("size") * F.col("n")).alias("words"), F.sum(slope * F.col("size") * F.col("n")).alias("slope"),
            *[F.first(f"t.{c}").alias(c) for c in ("mean_size", "target", "tilt", "low", "high", "gap")])
        gap = F.col("target") - F.col("words")
        moved = sums.withColumn("gained", F.abs(gap) <= F.abs("gap") / 2).withColumn("gap", gap) \
                    .withColumn("met", F.abs("gap") <= TOLERANCE * F.col("target")) \
                    .withColumn("low", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("low"))) \
                    .withColumn("high", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("high"))) \
                    .withColumn("newton", F.col("tilt") + F.try_divide("gap", "slope"))
        far = F.abs("tilt") + FIRST_STEP
        useful = F.col("gained") & F.col("newton").between(F.col("tilt") - far, F.col("tilt") + far) & (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        enclosed = (F.col("low") > float("-inf")) & (F.col("high") < float("inf"))
        tilt = F.when(F.col("met"), F.col("tilt")).when(useful, F.col("newton")).when(enclosed, (F.col("low") + F.col("high")) / 2) \
                .otherwise(F.col("tilt") + F.signum("gap") * far)
        state = work.keep(moved.select("source", "mean_size", "target", tilt.alias("tilt"), "low", "high", "gap", "met"), f"tilts-{step}")
        if state.filter("not met").isEmpty():
            return state.select("source", "mean_size", "tilt")
    raise RuntimeError(f"no balance after {MAX_STEPS} steps")


def _round_rates(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the lengths of one source, longest first, each mending the error so far."""
    rows, owed, copies = rows.sort_values("size", ascending=False), 0.0, []
    for size, n, expected in zip(rows["size"], rows["n"], rows["expected"]):
        owed += expected * size
        copies.append(min(max(round(owed / size), 0), n * MAX_REPEATS))
        owed -= copies[-1] * size
    return rows[["source", "size", "n"]].assign(copies=copies)


def copies_by_length(sizes: DataFrame, targets: DataFrame, tilts: DataFrame) -> DataFrame:
    """``source, size, n, copies``: whole copies that all documents of a length take together."""
    rated = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
                 .join(tilts.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")), "left")
    # A source without a tilt has words and takes as many as it may.
    expected = F.when(F.col("tilt").isNull(), F.lit(float(MAX_REPEATS))).otherwise(rate(F.col("tilt"), F.col("size") / F.col("mean_size")))
    return rated.filter("size > 0").select("s.source", "size", "n", (expected * F.col("n")).alias("expected")) \
                .groupBy("source").applyInPandas(_round_rates, "source string, size long, n long, copies long")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row of ``docs(doc_id, text, source)``."""
    work = Workspace(docs.sparkSession, "mixing")
    counted = work.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "counted")
    sizes = work.keep(counted.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    targets = work.keep(source_targets(sizes), "targets")
    copies = work.keep(copies_by_length(sizes, targets, balance(sizes, targets, work)), "copies")

    numbered = number_within(counted, ["source", "size"], ["doc_id"], "place", work, cells=64)
    with_copies = numbered.alias("d").join(copies.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.size") == F.col("c.size")), "left") \
                          .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    share = lambda place: F.floor(place * F.col("copies") / F.col("n"))
    taken = F.coalesce(share(F.col("place") + 1) - share(F.col("place")), F.lit(0)).cast("long")
    return with_copies.select("doc_id", "d.size", "source_size", "target", taken.alias("copies"), (taken * F.col("d.size")).alias("taken"))
