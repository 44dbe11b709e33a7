"""Per-customer engagement metrics for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.functions.numbers import money_sum
from patronlens.operators.frames import aggregate_by
from patronlens.operators.frequency import most_frequent
from patronlens.operators.joins import left_join_all

MESSAGE_INPUT = """
    customer_id campaign_type opened_at clicked_at converted_at unsubscribed_at conversion_amount
""".split()

# Aggregate expressions for any grouping of messages. Each response type is counted independently.
RESPONSE_COUNTS = {
    response: f"count({response}_at)"
    for response in ("opened", "clicked", "converted", "unsubscribed")
}
RESPONSE_RATES = {
    "open_rate": "count(opened_at) / count(*)",
    "click_rate": "count(clicked_at) / count(*)",
    "conversion_rate": "count(converted_at) / count(*)",
}


def campaign_engagement(campaigns: DataFrame) -> DataFrame:
    """Aggregate engagement per messaged customer. The ``email_`` rates cover all message types."""
    totals = aggregate_by(
        campaigns,
        ["customer_id"],
        total_campaigns_received="count(*)",
        **{f"campaigns_{name}": count for name, count in RESPONSE_COUNTS.items()},
        **{f"email_{name}": rate for name, rate in RESPONSE_RATES.items()},
        total_campaign_revenue=money_sum("conversion_amount"),
    )
    preferred_types = most_frequent(
        campaigns, ["customer_id"], {"preferred_campaign_type": "campaign_type"}
    )
    return left_join_all(totals, [preferred_types], "customer_id")
