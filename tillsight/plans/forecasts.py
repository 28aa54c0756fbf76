"""What customers will do next, learned from what similar customers did before.

A forecast looks at the customers of a year before a cutoff and asks what they
do in the days after it.  The model learns from the same question asked one
horizon earlier, whose answer is known at the cutoff.  So nothing dated after the
cutoff can reach a forecast; the true outcome only stands beside it.

Features describe a customer's purchases by time alone: how many and for how much
in the last month, quarter, half year and year, how long ago, and how regular.
Training and applying are distributed Spark ML jobs, and the fitted pipeline is
saved for later use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import RunParams
from tillsight.functions.dates import ts_literal
from tillsight.functions.money import money
from tillsight.operators.lines import clean_trx_lines
from tillsight.sources.sinks import write_and_read

# Purchases are counted over the last so many days.
SPANS = (30, 90, 180, 365)
DAY = 86_400.0
FEATURES = [f"{what}_{days}" for days in SPANS for what in ("receipts", "value")] + ["days_since_last", "days_since_first", "usual_gap", "overdue"]


def years_after(moment: dt.datetime, years: int) -> dt.datetime:
    """The same moment in another year; 1 March stands for a missing 29 February."""
    try:
        return moment.replace(year=moment.year + years)
    except ValueError:
        return moment.replace(year=moment.year + years, month=3, day=1)


def purchase_features(lines: DataFrame, cutoff: dt.datetime, params: RunParams) -> DataFrame:
    """``customer_id`` and ``FEATURES`` of every customer with a retained line in the year up to ``cutoff``."""
    clean = clean_trx_lines(lines, replace(params, start=years_after(cutoff, -1), end=cutoff)).where("customer_id is not null")
    age = (F.unix_micros(ts_literal(cutoff).cast("timestamp")) - F.unix_micros(F.col("date").cast("timestamp"))) / (DAY * 1e6)
    receipts = clean.withColumn("age", age).groupBy("customer_id", "transaction_id") \
                    .agg(F.min("age").alias("age"), F.max("age").alias("oldest"), F.sum(money(F.col("line_value"))).alias("value"))
    recent = lambda days: F.col("age") < days + 1.0
    per_customer = receipts.groupBy("customer_id").agg(
        *[F.count_if(recent(days)).cast("double").alias(f"receipts_{days}") for days in SPANS],
        *[F.coalesce(F.sum(F.when(recent(days), F.col("value"))), F.lit(0)).cast("double").alias(f"value_{days}") for days in SPANS],
        F.min("age").alias("days_since_last"), F.max("oldest").alias("days_since_first"))
    # Someone who usually comes every ten days and was last seen forty days ago is overdue.
    gap = (F.col("days_since_first") - F.col("days_since_last") + 30.0) / F.greatest(F.col(f"receipts_{SPANS[-1]}"), F.lit(1.0))
    return per_customer.withColumn("usual_gap", gap).withColumn("overdue", F.col("days_since_last") / F.col("usual_gap")) \
                       .select("customer_id", *[(F.signum(c) * F.log1p(F.abs(c))).alias(c) for c in FEATURES])


def outcomes(lines: DataFrame, cutoff: dt.datetime, until: dt.datetime, params: RunParams) -> DataFrame:
    """``customer_id, bought, value`` of everyone with a retained line after ``cutoff`` and up to ``until``."""
    after = clean_trx_lines(lines.where(F.col("date") > ts_literal(cutoff)), replace(params, start=cutoff, end=until)).where("customer_id is not null")
    return after.groupBy("customer_id").agg(F.bool_or(F.col("trx_type") == params.rules.sale_type).alias("bought"), F.sum(money(F.col("line_value"))).cast("double").alias("value"))


def _with_outcomes(features: DataFrame, after: DataFrame) -> DataFrame:
    return features.join(after, "customer_id", "left").withColumns({"bought": F.coalesce("bought", F.lit(False)), "value": F.coalesce("value", F.lit(0.0))})


def _forecast(lines: DataFrame, cutoff: dt.datetime, earlier: dt.datetime, until: dt.datetime, params: RunParams, fit: Callable[[DataFrame], PipelineModel],
              forecast: Column, fallback: float, out: str) -> DataFrame:
    """``customer_id, forecast, bought, value``: fit to the outcomes between ``earlier`` and ``cutoff``, save the model and apply it at ``cutoff``."""
    spark = lines.sparkSession
    known = write_and_read(spark, _with_outcomes(purchase_features(lines, earlier, params), outcomes(lines, earlier, cutoff, params)), f"{out}/training")
    now = write_and_read(spark, purchase_features(lines, cutoff, params), f"{out}/features")
    if known.isEmpty():
        applied = now.withColumn("forecast", F.lit(fallback))
    else:
        fit(known).write().save(f"{out}/model")
        applied = PipelineModel.load(f"{out}/model").transform(now).withColumn("forecast", forecast)
    return write_and_read(spark, _with_outcomes(applied.select("customer_id", "forecast"), outcomes(lines, cutoff, until, params)), f"{out}/forecast")


def fit_propensity(known: DataFrame) -> PipelineModel:
    """Logistic regression on whether a customer bought."""
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), StandardScaler(inputCol="features", outputCol="scaled"),
             LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.001)]
    return Pipeline(stages=steps).fit(known.withColumn("label", F.col("bought").cast("double")))


def fit_value(known: DataFrame) -> PipelineModel:
    """Linear regression on the logarithm of spend, scaled back so that forecasts add up to the true total.

    A few accounts spend a thousand times the usual, and would decide a fit to
    the amounts themselves.
    """
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LinearRegression(labelCol="label", regParam=0.01)]
    model = Pipeline(stages=steps).fit(known.withColumn("label", F.log1p(F.greatest("value", F.lit(0.0)))))
    amount = "greatest(expm1(prediction), 0)"
    total = model.transform(known).agg(F.sum("value").alias("true"), F.sum(F.expr(amount)).alias("forecast")).first()
    scale = max(total.true, 0.0) / total.forecast if total.forecast else 0.0
    return PipelineModel([*model.stages, SQLTransformer(statement=f"SELECT *, {scale!r}D * {amount} AS amount FROM __THIS__")])


def repurchase_propensity(lines: DataFrame, cutoff: dt.datetime, days: int, params: RunParams, out: str) -> DataFrame:
    """``customer_id, propensity, bought``: the chance of a sale within ``days`` after ``cutoff``, and whether there was one.

    Below ``out`` stand the fitted model, its training rows and the forecast.
    Without customers to learn from, every chance is one half.
    """
    span = dt.timedelta(days=days)
    found = _forecast(lines, cutoff, cutoff - span, cutoff + span, params, fit_propensity, vector_to_array("probability")[1], 0.5, out)
    return found.select("customer_id", F.col("forecast").alias("propensity"), "bought")


def customer_value(lines: DataFrame, cutoff: dt.datetime, params: RunParams, out: str) -> DataFrame:
    """``customer_id, expected_value, actual_value``: forecast and true net spend in the year after ``cutoff``.

    Below ``out`` stand the fitted model, its training rows and the forecast.
    Without customers to learn from, every forecast is zero.
    """
    earlier, until = years_after(cutoff, -1), years_after(cutoff, 1)
    found = _forecast(lines, cutoff, earlier, until, params, fit_value, F.col("amount"), 0.0, out)
    return found.select("customer_id", F.col("forecast").alias("expected_value"), F.col("value").alias("actual_value"))
