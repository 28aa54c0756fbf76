"""Every exact job against its DuckDB statement, on the small and the odd tables."""

import os

import pytest

from compare import diff, duck
from tillsight.plans import jobs
from tillsight.plans.expected_sql import EXPECTED_SQL
from tillsight.streaming import jobs as stream_jobs

DATASETS = ("sf0.001", "odd")


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    spark_rows = [tuple(r) for r in job(name)(spark, path).collect()]
    duck_rows = con.execute(EXPECTED_SQL[name]).fetchall()
    only_spark, only_duck = diff(spark_rows, duck_rows)
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
