"""The three composite scores (0 to 100), defined as scorecards over profile columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from patronlens.functions.expressions import case_by_threshold
from patronlens.functions.numbers import capped_ratio, clamp


@dataclass(frozen=True)
class StepScore:
    """A rule that awards the points of the first matching threshold, or 0 if none matches."""

    comparison: str
    points_by_bound: Mapping[int, int | float]

    def points(self, column: str) -> str:
        return case_by_threshold(column, self.comparison, self.points_by_bound, 0)


@dataclass(frozen=True)
class LinearScore:
    """A rule whose points rise linearly (fall if ``inverse``) for inputs up to ``full_at``."""

    most: int
    full_at: int = 1
    inverse: bool = False

    def points(self, column: str) -> str:
        fraction = capped_ratio(column, self.full_at)
        return f"{self.most} * {f'(1 - {fraction})' if self.inverse else fraction}"


# Maps each score to its input columns and their scoring rules.
SCORECARDS: dict[str, dict[str, StepScore | LinearScore]] = {
    "customer_value_score": {
        "recency_days": StepScore("<=", {7: 25, 30: 20, 90: 12.5, 180: 5}),
        "orders_last_90d": LinearScore(25, full_at=10),
        "revenue_last_90d": LinearScore(30, full_at=5000),
        "email_click_rate": LinearScore(10),
        "sessions_last_30d": LinearScore(10, full_at=20),
    },
    "churn_risk_score": {
        "recency_days": StepScore(">", {180: 30, 90: 18, 30: 6}),
        "orders_last_90d": LinearScore(20, full_at=5, inverse=True),
        "discount_ratio": LinearScore(20),
        "failed_txn_rate": LinearScore(15),
        "cart_abandon_rate": LinearScore(15),
    },
    "personalization_score": {
        "has_category": StepScore("=", {True: 30}),
        "total_sessions": StepScore(">", {5: 25, 0: 10}),
        "total_campaigns_received": StepScore(">", {3: 25, 0: 10}),
        "total_orders": StepScore(">", {5: 20, 0: 10}),
    },
}


def score(name: str) -> str:
    """Return the SQL expression for the named score. Its input columns must be non-null."""
    total_points = " + ".join(
        rule.points(column) for column, rule in SCORECARDS[name].items()
    )
    return clamp(total_points, 0, 100)
