"""Scores, segments and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.config import ScoreRules


def recency_score(days: Column, rules: ScoreRules = ScoreRules()) -> Column:
    b4, b3, b2 = rules.recency_bands
    return (F.when(days <= b4, 4).when(days <= b3, 3).when(days <= b2, 2).otherwise(1)).cast("int")


def frequency_score(freq: Column, rules: ScoreRules = ScoreRules()) -> Column:
    b4, b3, b2 = rules.frequency_bands
    return (F.when(freq >= b4, 4).when(freq == b3, 3).when(freq == b2, 2).otherwise(1)).cast("int")


def monetary_score(value: Column, rules: ScoreRules = ScoreRules()) -> Column:
    b4, b3, b2 = rules.monetary_bands
    return (F.when(value >= b4, 4).when(value >= b3, 3).when(value >= b2, 2).otherwise(1)).cast("int")


def loyalty_score(days: Column, rules: ScoreRules = ScoreRules()) -> Column:
    b4, b3, b2 = rules.loyalty_bands
    return (F.when(days >= b4, 4).when(days >= b3, 3).when(days >= b2, 2).otherwise(1)).cast("int")


def rfm_score(r: Column, f: Column, m: Column) -> Column:
    """The three digits R, F, M read as one number, 111 to 444."""
    return (r * 100 + f * 10 + m).cast("int")


def total_score(r: Column, f: Column, m: Column, l: Column) -> Column:
    return (r + f + m + l).cast("int")


def rule_segment(r: Column, f: Column, m: Column, l: Column, total: Column,
                 rules: ScoreRules = ScoreRules()) -> Column:
    """First matching rule wins: High Value, Active, Infrequent, else Inactive."""
    high, active, infrequent, inactive = rules.rule_labels
    return (F.when(((r >= 3) & (f >= 3) & (m >= 3)) | (total >= 15), F.lit(high))
             .when(((f >= 3) | (l >= 3)) & (r >= 2), F.lit(active))
             .when(((m >= 2) | (f >= 2)) & (r <= 2), F.lit(infrequent))
             .otherwise(F.lit(inactive)))


def rule_order(segment: Column, rules: ScoreRules = ScoreRules()) -> Column:
    """Report position of a rule segment (High Value first)."""
    expr = None
    for pos, label in enumerate(rules.rule_labels):
        expr = (F.when(segment == label, pos) if expr is None else expr.when(segment == label, pos))
    return expr.otherwise(len(rules.rule_labels))


def round_half_even_2(x: Column) -> Column:
    """Round to two places with halves to even on the double value (rint(x*100)/100)."""
    return F.bround(x * 100.0, 0) / 100.0


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit("unknown"))
             .when(age < 18, F.lit("<18"))
             .when(age <= 24, F.lit("18-24"))
             .when(age <= 34, F.lit("25-34"))
             .when(age <= 44, F.lit("35-44"))
             .when(age <= 54, F.lit("45-54"))
             .when(age <= 64, F.lit("55-64"))
             .otherwise(F.lit("65+")))
