"""Forecasts: quality against the true outcome, no look ahead, saved models and tables without a past."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillsight.config import YEAR_2024
from tillsight.plans import forecasts
from tillsight.sources.tables import read_table

OCTOBER, JANUARY = dt.datetime(2024, 10, 1), dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "trx_lines")


def test_propensity_beats_the_common_share(lines, scratch):
    found = forecasts.repurchase_propensity(lines, OCTOBER, 90, YEAR_2024, f"{scratch}/run").toPandas()
    share = found.bought.mean()
    assert found.customer_id.is_unique and found.propensity.between(0, 1).all()
    assert ((found.propensity - found.bought) ** 2).mean() <= 0.95 * share * (1 - share)
    assert PipelineModel.load(f"{scratch}/run/model").stages


def test_value_forecast_ranks_customers(lines, scratch):
    found = forecasts.customer_value(lines, JANUARY, YEAR_2024, f"{scratch}/run").toPandas()
    actual, expected = found.actual_value.to_numpy(), found.expected_value.to_numpy()
    more = actual[:, None] > actual[None]
    right = (expected[:, None] > expected[None])[more].mean() + (expected[:, None] == expected[None])[more].mean() / 2
    assert right >= 0.65 and 1 / 3 <= expected.sum() / actual.sum() <= 3


def test_later_lines_change_outcomes_only(lines, scratch):
    both = [forecasts.repurchase_propensity(rows, OCTOBER, 90, YEAR_2024, f"{scratch}/{i}").toPandas().set_index("customer_id").sort_index()
            for i, rows in enumerate((lines, lines.where(F.col("date") <= F.lit("2024-10-01").cast("timestamp_ntz"))))]
    assert both[0].propensity.to_dict() == pytest.approx(both[1].propensity.to_dict(), abs=1e-9)
    assert both[0].bought.any() and not both[1].bought.any()


def test_no_lines_and_no_past(spark, lines, scratch):
    assert forecasts.customer_value(lines.limit(0), JANUARY, YEAR_2024, f"{scratch}/none").count() == 0
    recent = lines.where(F.col("date").between(F.lit("2024-09-01").cast("timestamp_ntz"), F.lit("2024-12-31").cast("timestamp_ntz")))
    found = forecasts.repurchase_propensity(recent, OCTOBER, 90, YEAR_2024, f"{scratch}/new").toPandas()
    assert len(found) and (found.propensity == 0.5).all()
