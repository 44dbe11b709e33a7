"""Tests that compare sketch-based estimates with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from patronlens.reports import estimates
from tests.comparing import expected_rows
from tests.shops import NOW, ago, make_event


@pytest.fixture(params=["sample", "awkward", "crowded"])
def browsed_shop(request, shop):
    if request.param != "crowded":
        return request.getfixturevalue(f"{request.param}_shop")
    # Use more distinct visitors and search terms than the sketches can count exactly.
    terms = ["common"] * 600 + ["rare"] * 290 + [f"term {n}" for n in range(59_110)]
    return shop(
        clickstream=[
            make_event(
                f"e{n}",
                f"c{n}",
                ago(days=n % 9 * 4),
                event_type="search",
                search_term=term,
            )
            for n, term in enumerate(terms)
        ]
        + [make_event("nobody", "", NOW, anonymous_id="")]
    )


def test_approx_active_visitors_within_tolerance(spark, browsed_shop):
    visitors_by_day = defaultdict(list)
    for row in expected_rows("stg_events", browsed_shop):
        if row["resolved_user_id"]:
            visitors_by_day[row["event_timestamp"].date()].append(
                row["resolved_user_id"]
            )
    rows = estimates.approx_active_visitors(spark, browsed_shop).collect()
    assert {row.date_day: row.events for row in rows} == {
        d: len(v) for d, v in visitors_by_day.items()
    }
    for row in rows:
        for days in (1, 7, 30):
            window = (
                visitors_by_day.get(row.date_day - timedelta(days_back), ())
                for days_back in range(days)
            )
            exact_count = len(set().union(*window))
            assert abs(row[f"visitors_{days}d"] - exact_count) <= max(
                0.05 * exact_count, 3
            )


def test_approx_top_search_terms_within_tolerance(spark, browsed_shop):
    events = expected_rows("stg_events", browsed_shop)
    exact_counts = Counter(
        row["search_term"] for row in events if row["is_search"] and row["search_term"]
    )
    total = exact_counts.total()
    rows = estimates.approx_top_search_terms(spark, browsed_shop).collect()
    assert {row.search_term for row in rows} >= {
        t for t, n in exact_counts.items() if n >= 0.01 * total
    }
    for term, searches, total_searches in rows:
        assert total_searches == total
        assert exact_counts[term] >= 0.005 * total
        assert abs(searches - exact_counts[term]) <= max(0.002 * total, 1)
