"""Segment history: intervals of random runs, reruns, and days in between."""

import datetime as dt
import random

import pytest

from tillsight.plans.history import SegmentHistory

DAYS = [dt.date(2024, m, 1) for m in range(1, 7)]


def intervals(runs):
    """Unbroken stretches of equal segments per customer, found by walking the runs."""
    out = []
    for customer in {c for run in runs for c in run}:
        line = [run.get(customer) for run in runs]
        start = 0
        for i in range(1, len(line) + 1):
            if i == len(line) or line[i] != line[start]:
                if line[start]:
                    out.append((customer, line[start], DAYS[start], DAYS[i] if i < len(line) else None, i - start))
                start = i
    return sorted(out, key=str)


def frame(spark, run):
    return spark.createDataFrame(list(run.items()), "customer_id long, segment string")


def stored(history):
    return sorted(map(tuple, history.read().collect()), key=str)


def test_history_follows_the_runs(spark, scratch):
    rng = random.Random(2)
    runs = [{c: s for c in range(40) if (s := rng.choice(["Active", "Active", "Inactive", None]))} for _ in DAYS]
    runs[3] = {}
    history = SegmentHistory(spark, f"{scratch}/history")
    assert stored(history) == []
    for i, (day, run) in enumerate(zip(DAYS, runs)):
        history.add_run(day, frame(spark, run))
        assert stored(history) == intervals(runs[:i + 1])
    for day, run in zip(DAYS, runs):
        assert dict(history.at(day + dt.timedelta(days=9)).collect()) == run
    history.add_run(DAYS[-1], frame(spark, runs[-1]))
    assert stored(SegmentHistory(spark, f"{scratch}/history")) == intervals(runs)
    with pytest.raises(ValueError, match="cannot be added"):
        history.add_run(DAYS[2], frame(spark, runs[2]))
