"""The customer segmentation job.

Stages, each a DataFrame plan:

1. check the inputs;
2. clean the till lines of the window and summarise them per receipt -- the
   only shuffle of line-level data;
3. build customer profiles from the master export and loyalty enrolments;
4. roll receipts up to per-customer metrics and write them once, so both
   segmentations (rules and K-Means) start from the same stored table;
5. score, segment, cluster, attach demographics and a branch name;
6. write the customer table and append the segment counts to the run history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.operators.branches import (attach_branch_name, backfill_branch_name, branch_line_counts,
                                          branch_lookup, home_branch)
from tillsight.operators.clustering import KMeansRun
from tillsight.operators.customers import customer_profiles
from tillsight.operators.joins import bounded_broadcast
from tillsight.operators.lines import clean_trx_lines, receipt_summary
from tillsight.operators.metrics import rfm_metrics
from tillsight.operators.reports import segment_counts
from tillsight.operators.scoring import SCORE_COLUMNS, rfm_scores, with_rule_segment
from tillsight.sources.sinks import read_back, write_and_read, write_table
from tillsight.sources.tables import Inputs, validate_inputs

DEMOGRAPHIC_COLUMNS = ("name", "email", "phone", "branch_no", "predicted_gender", "age")
RULES_ONLY_COLUMNS = SCORE_COLUMNS + ("segment",) + DEMOGRAPHIC_COLUMNS + ("branch_name",)
CLUSTERED_COLUMNS = (SCORE_COLUMNS[:5] + ("cluster", "cluster_segment") + SCORE_COLUMNS[5:]
                     + ("segment",) + DEMOGRAPHIC_COLUMNS + ("branch_name",))


@dataclass
class Stages:
    """Lazy plans of the shared stages of one run."""

    params: RunParams
    inputs: Inputs
    clean: DataFrame
    receipts: DataFrame
    profiles: DataFrame

    def metrics(self) -> DataFrame:
        return rfm_metrics(self.receipts, self.profiles, self.params.as_of)

    def lookup(self) -> DataFrame | None:
        """The branch lookup, size-checked once and then broadcast wherever it is joined."""
        if self.inputs.branches is None:
            return None
        if not hasattr(self, "_lookup"):
            self._lookup = bounded_broadcast(branch_lookup(self.inputs.branches))
        return self._lookup


def stages(inputs: Inputs, params: RunParams, validate: bool = True) -> Stages:
    params = params.resolved()
    if validate:
        inputs = validate_inputs(inputs)
    clean = clean_trx_lines(inputs.trx_lines, params)
    return Stages(params=params, inputs=inputs, clean=clean, receipts=receipt_summary(clean),
                  profiles=customer_profiles(inputs.states, inputs.loyalty, inputs.first_names, params))


def materialize(spark: SparkSession, st: Stages, work_dir: str) -> Stages:
    """Write receipts and profiles once and continue from the written tables."""
    receipts = write_and_read(spark, st.receipts, f"{work_dir}/receipts")
    profiles = write_and_read(spark, st.profiles, f"{work_dir}/profiles")
    return Stages(params=st.params, inputs=st.inputs, clean=st.clean, receipts=receipts, profiles=profiles)


def enrich(scored: DataFrame, st: Stages) -> DataFrame:
    """Attach demographics from the profile and a branch name (registered, else inferred)."""
    demo = st.profiles.select("customer_id", *DEMOGRAPHIC_COLUMNS)
    table = scored.join(demo, "customer_id", "left")
    lookup = st.lookup()
    attached = attach_branch_name(table, lookup)
    home = home_branch(branch_line_counts(st.receipts))
    return backfill_branch_name(attached, home, lookup).drop("branch_source")


def rules_only_table(metrics: DataFrame, st: Stages) -> DataFrame:
    scored = with_rule_segment(rfm_scores(metrics, st.params.rules), st.params.rules)
    return enrich(scored, st).select(*RULES_ONLY_COLUMNS)


@dataclass
class SegmentationResult:
    customers: DataFrame
    counts: DataFrame
    metrics: DataFrame
    profiles: DataFrame


def _run_key(params: RunParams) -> str:
    return params.as_of.strftime("%Y%m%d%H%M%S")


def write_segment_counts(spark: SparkSession, customers: DataFrame, params: RunParams, history_dir: str) -> DataFrame:
    """Append this run's counts to the history, replacing an earlier run with the same ``as_of``."""
    counts = segment_counts(customers, params.as_of)
    path = f"{history_dir}/run={_run_key(params)}"
    write_table(counts, path)
    return read_back(spark, path, counts.schema).orderBy(F.col("count").desc(), F.col("segment").asc())


def segment_customers(spark: SparkSession, inputs: Inputs, params: RunParams, output_dir: str,
                      with_clusters: bool = True) -> SegmentationResult:
    """Run the whole segmentation and write its tables below ``output_dir``.

    Written: ``receipts`` and ``profiles`` (intermediate), ``customer_metrics``
    (persisted once for both segmentations), ``kmeans_centres`` (with
    clusters), ``customers`` and the ``segment_counts`` run history.  Fails,
    writing nothing, when ``states`` or ``trx_lines`` is missing or empty.
    """
    st = materialize(spark, stages(inputs, params), f"{output_dir}/work")
    params = st.params
    metrics = write_and_read(spark, st.metrics(), f"{output_dir}/customer_metrics")
    table = rules_only_table(metrics, st)
    if with_clusters:
        run = KMeansRun(spark, metrics, params, f"{output_dir}/work/kmeans")
        write_table(run.saved_centres(), f"{output_dir}/kmeans_centres")
        table = table.join(run.segments(), "customer_id", "left").select(*CLUSTERED_COLUMNS)
    customers = write_and_read(spark, table, f"{output_dir}/customers")
    counts = write_segment_counts(spark, customers, params, f"{output_dir}/segment_counts")
    return SegmentationResult(customers=customers, counts=counts, metrics=metrics, profiles=st.profiles)
