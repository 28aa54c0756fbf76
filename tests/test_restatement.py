"""Restated runs against two separate runs over the lines known to each."""

from pyspark.sql import functions as F

from tillsight.config import YEAR_2024
from tillsight.functions.dates import ts_literal
from tillsight.operators import lines as L
from tillsight.operators.customers import customer_profiles
from tillsight.operators.metrics import rfm_metrics
from tillsight.operators.scoring import rfm_scores, with_rule_segment
from tillsight.plans.restatement import restate
from tillsight.sources.tables import read_inputs


def one_run(lines, profiles):
    """The published steps, over lines that are told apart already."""
    clean = L.clean_trx_lines(lines, YEAR_2024)
    metrics = rfm_metrics(L.receipt_summary(clean), profiles, YEAR_2024.as_of)
    return {r.customer_id: (r.monetary, r.segment) for r in with_rule_segment(rfm_scores(metrics)).collect()}


def test_both_runs_match_separate_ones(spark, data_root, scratch):
    inputs = read_inputs(spark, f"{data_root}/sf0.01")
    profiles = customer_profiles(inputs.states, inputs.loyalty, None, YEAR_2024)
    # Made up for the test: a receipt of 2024 that a new customer's store sent in long after.
    late = inputs.trx_lines.where("loyalty_account is not null").limit(1).select(
        F.lit(-5).cast("long").alias("loyalty_account"), F.lit("2024-05-05 10:00:00").cast("timestamp_ntz").alias("date"), F.lit("Sale").alias("trx_type"),
        F.lit(700.0).alias("sale_value"), F.lit(1).alias("qty"), F.lit(-9).cast("long").alias("transaction_id"), "branch",
        F.lit("2025-02-01 00:00:00").cast("timestamp_ntz").alias("loaded_at"))
    lines = inputs.trx_lines.union(late)
    known = L.dedup_trx_lines(lines).where(F.col("loaded_at") <= ts_literal(YEAR_2024.as_of))
    published, restated = one_run(known, profiles), one_run(lines, profiles)
    missing = L.clean_trx_lines(lines, YEAR_2024).exceptAll(L.clean_trx_lines(known, YEAR_2024)).where("customer_id is not null")
    late_lines = dict(missing.groupBy("customer_id").count().collect())
    want = {(c, late_lines.get(c, 0), *published.get(c, (None, "Absent")), *restated[c]) for c in restated
            if c in late_lines or published.get(c, (None, "Absent"))[1] != restated[c][1]}
    found = restate(spark, lines, profiles, YEAR_2024, scratch).select(
        "customer_id", "late_lines", "monetary_published", "segment_published", "monetary_restated", "segment_restated").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(c == -5 and segment == "Absent" for c, _, _, segment, *_ in want)
