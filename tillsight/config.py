"""Run parameters and business rules.

Everything a run depends on lives here, frozen, so that a job is a pure
function of its inputs and its parameters.  The clock is never read inside a
plan: ``as_of`` is resolved once and embedded as a literal.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ScoreRules:
    """Score bands and segment labels.

    Values below are the business rules of the segmentation: the day and money
    thresholds of the four 1-4 scores, the two label lists, the transaction
    types that count, and the name prefix of test accounts.
    """

    # Recency score: days <= 30 gives 4, <= 90 gives 3, <= 180 gives 2, else 1.
    recency_bands: tuple[int, int, int] = (30, 90, 180)
    # Frequency score: receipts >= 4 gives 4, == 3 gives 3, == 2 gives 2, else 1.
    frequency_bands: tuple[int, int, int] = (4, 3, 2)
    # Monetary score: spend >= 500 gives 4, >= 200 gives 3, >= 50 gives 2, else 1.
    monetary_bands: tuple[float, float, float] = (500.0, 200.0, 50.0)
    # Loyalty score: tenure days >= 200 gives 4, >= 120 gives 3, >= 60 gives 2, else 1.
    loyalty_bands: tuple[float, float, float] = (200.0, 120.0, 60.0)
    # Rule segments, in report order.
    rule_labels: tuple[str, str, str, str] = ("High Value", "Active", "Infrequent", "Inactive")
    # K-Means segment labels, given to clusters in centroid order.
    cluster_labels: tuple[str, ...] = ("High Value", "Loyal", "Potential", "At Risk", "Churn Risk")
    # Transaction types that count towards the metrics; the second one is negated.
    sale_type: str = "Sale"
    refund_type: str = "Refund"
    void_type: str = "Void"
    # Master rows whose raw name starts with this text are test accounts.
    test_user_prefix: str = "Test User"
    # Title words that decide gender before the first-name lookup.
    female_titles: tuple[str, ...] = ("ms", "mrs", "miss")
    male_titles: tuple[str, ...] = ("mr",)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one segmentation run.

    ``as_of`` is the measurement instant for recency, tenure and age.  ``start``
    and ``end`` bound the analysis window of till lines; both are inclusive
    instants, a date-only bound means midnight, and ``None`` means no bound.
    """

    as_of: dt.datetime | None = None
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    rules: ScoreRules = field(default_factory=ScoreRules)
    # K-Means: number of centres, seed of the first restart, iteration cap,
    # number of restarts kept to the lowest cost.
    k: int = 5
    seed: int = 42
    max_iter: int = 300
    n_init: int = 10

    def resolved(self) -> "RunParams":
        """Pin ``as_of`` to the current second when it was left open."""
        if self.as_of is not None:
            return self
        now = dt.datetime.now().replace(microsecond=0)
        return replace(self, as_of=now)


def parse_bound(value) -> dt.datetime | None:
    """Turn a window bound into an instant; empty text means no bound."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if not text:
        return None
    return dt.datetime.fromisoformat(text)


# The standard yearly reporting run of the shipped tables: activity of 2024,
# measured at the first instant of 2025.  The end bound is an instant, so lines
# later on 31 December fall outside the window.
YEAR_2024 = RunParams(
    as_of=dt.datetime(2025, 1, 1),
    start=dt.datetime(2024, 1, 1),
    end=dt.datetime(2024, 12, 31),
)
