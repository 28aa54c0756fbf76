"""Customer segmentation on Spark.

Turns a customer master, loyalty enrolments, raw till lines and a branch list
into per-customer recency, frequency, net spend and tenure, scores and rule
segments, K-Means segments, demographics and a home branch, plus the reports a
retail analytics team reads from them.

Layout:

* ``sources``    -- declared table schemas, readers, input checks, table sinks
* ``functions``  -- ``Column -> Column`` building blocks (dates, text, money, scores)
* ``operators``  -- ``DataFrame -> DataFrame`` steps (lines, customers, metrics, ...)
* ``plans``      -- composed jobs, each runnable as ``job(spark, data_dir)``
* ``streaming``  -- incremental versions of the line-driven jobs
"""

from tillsight.config import RunParams, ScoreRules

__all__ = ["RunParams", "ScoreRules"]
