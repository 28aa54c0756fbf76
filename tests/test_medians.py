"""Exact medians by distributed selection against the statistics module."""

import random
import statistics

import pytest

from tillsight.operators.medians import exact_medians


@pytest.mark.parametrize("searched", [0, 3, 10_000])
def test_medians(spark, searched):
    rng = random.Random(1)
    columns = {
        "spread": [rng.lognormvariate(0, 9) for _ in range(401)],
        "ties": [rng.choice([-1.0, 2.0, 2.0, 5.0]) for _ in range(400)],
        "halves": [1.0] * 200 + [4.0] * 200,
        "constant": [7.0] * 10,
        "one": [3.0],
        "none": [],
    }
    n = max(map(len, columns.values()))
    rows = list(zip(*[v + [None] * (n - len(v)) for v in columns.values()]))
    found = exact_medians(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), list(columns), searched)
    assert exact_medians(spark.createDataFrame([(1.0,)], "spread double"), []) == {}
    assert found == {c: statistics.median(v) if v else None for c, v in columns.items()}
