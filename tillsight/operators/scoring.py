"""Scores and rule segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import ScoreRules
from tillsight.functions import scores as S
from tillsight.operators.metrics import fill_score_inputs

SCORE_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "loyalty_days",
                 "r_score", "f_score", "m_score", "l_score", "rfm_score", "total_score")


def with_scores(filled: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    r = S.recency_score(F.col("recency"), rules)
    f = S.frequency_score(F.col("frequency"), rules)
    m = S.monetary_score(F.col("monetary"), rules)
    l = S.loyalty_score(F.col("loyalty_days"), rules)
    scored = (filled.withColumn("r_score", r).withColumn("f_score", f)
                    .withColumn("m_score", m).withColumn("l_score", l))
    return (scored.withColumn("rfm_score", S.rfm_score(F.col("r_score"), F.col("f_score"), F.col("m_score")))
                  .withColumn("total_score", S.total_score(F.col("r_score"), F.col("f_score"),
                                                           F.col("m_score"), F.col("l_score"))))


def rfm_scores(metrics: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Fill gaps (median tenure, zero otherwise) and score R, F, M and L from 1 to 4."""
    return with_scores(fill_score_inputs(metrics), rules).select(*SCORE_COLUMNS)


def with_rule_segment(scored: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    return scored.withColumn("segment", S.rule_segment(
        F.col("r_score"), F.col("f_score"), F.col("m_score"), F.col("l_score"), F.col("total_score"), rules))


def rule_segments(scored: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    return with_rule_segment(scored, rules).select(
        "customer_id", "r_score", "f_score", "m_score", "l_score", "total_score", "segment")


def score_grid(segmented: DataFrame) -> DataFrame:
    """Customers per (R, F, M, L) combination with the combination's composite scores and segment."""
    return (segmented.groupBy("r_score", "f_score", "m_score", "l_score")
                     .agg(F.count(F.lit(1)).alias("customers"),
                          F.first("segment").alias("segment"))
                     .select("r_score", "f_score", "m_score", "l_score",
                             S.rfm_score(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_score"),
                             S.total_score(F.col("r_score"), F.col("f_score"), F.col("m_score"),
                                           F.col("l_score")).alias("total_score"),
                             "segment", "customers"))
