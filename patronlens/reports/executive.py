"""Executive reports on customer health: value, churn, acquisition and loyalty over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, RunSeries
from patronlens.functions.dates import (
    boundaries_between,
    to_date_expr,
    epoch_micros,
    truncate_to_month,
)
from patronlens.functions.expressions import literal
from patronlens.functions.numbers import round_for_comparison, money_sum, ratio
from patronlens.functions.text import lower_case
from patronlens.models import sessions
from patronlens.models.catalog import Models, read_staged
from patronlens.models.orders import WEIGHTED_NET
from patronlens.models.rules import (
    IS_DATED_VALID_ORDER,
    IS_VALID_ORDER,
    MISSING_RECENCY_DAYS,
    ORDER_FACT_COLUMNS,
    ORDER_NET,
)
from patronlens.models.scores import SCORECARDS, score
from patronlens.models.staging import (
    explode_runs,
    is_complete,
    stage_across_runs,
    extract_versions,
)
from patronlens.operators.frames import derive, explode_rows, project, aggregate_by
from patronlens.operators.running import RunningAggregate, as_of_join, exact_median
from patronlens.sources.feeds import (
    CAMPAIGNS,
    CLICKSTREAM,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    Feed,
)
from patronlens.sources.readers import read_raw

# Customers with a churn score at or above this threshold are at risk.
_CHURN_RISK_THRESHOLD = 70

# Placeholder tiers: UNKNOWN for a null tier, ABSENT for a customer not staged at that time.
_UNKNOWN = literal("UNKNOWN")
_ABSENT = literal("ABSENT")

_HEATMAP_LEVELS = {
    "cell": ("tenure_band", "loyalty_tier"),
    "tenure": ("tenure_band",),
    "tier": ("loyalty_tier",),
    "total": (),
}


def value_score_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, months: int = 7
) -> DataFrame:
    """Compute the point-in-time value score distribution at the start of each recent month.

    Each snapshot uses only data loaded by its cutoff. Feeds are read and deduplicated once for all
    months, and events are aggregated to session starts before being exploded per month.
    """
    runs = RunSeries.monthly(as_of, months)
    keys = ["customer_id", "run"]

    def stage_feed(feed: Feed, *columns: str) -> DataFrame:
        return stage_across_runs(read_raw(spark, data_dir, feed), feed, columns, runs)

    def is_within_days(timestamp: str, days: int) -> str:
        return f"{to_date_expr(timestamp)} >= date_sub({runs.date_of('run')}, {days})"

    line_counts = aggregate_by(
        explode_runs(stage_feed(ORDER_ITEMS, "order_id")),
        ["order_id", "run"],
        weight="count(*)",
    )
    orders = explode_runs(
        stage_feed(ORDERS, *ORDER_FACT_COLUMNS).filter(IS_VALID_ORDER)
    )
    order_metrics = aggregate_by(
        orders.join(line_counts, ["order_id", "run"], "left").fillna(1, ["weight"]),
        keys,
        recency_days=boundaries_between("day", "max(order_date)", runs.date_of("run")),
        orders_last_90d=f"count_if({is_within_days('order_date', 90)})",
        revenue_last_90d=money_sum(WEIGHTED_NET, is_within_days("order_date", 90)),
    )
    campaign_metrics = aggregate_by(
        explode_runs(stage_feed(CAMPAIGNS, "customer_id", "clicked_at")),
        keys,
        email_click_rate="count(clicked_at) / count(*)",
    )
    session_spans = aggregate_by(
        stage_feed(CLICKSTREAM, *sessions.ACTIVITY_INPUT_COLUMNS).dropna(
            subset=["customer_id", "session_id"]
        ),
        ["customer_id", "session_id", "first_run", "end_run"],
        start="min(event_timestamp)",
    )
    session_metrics = aggregate_by(
        aggregate_by(
            explode_runs(session_spans), [*keys, "session_id"], start="min(start)"
        ),
        keys,
        sessions_last_30d=f"count_if({is_within_days('start', 30)})",
    )

    customers = explode_runs(stage_feed(CUSTOMERS, "is_active"))
    for metrics in (order_metrics, campaign_metrics, session_metrics):
        customers = customers.join(metrics, keys, "left")
    defaults = {
        **dict.fromkeys(SCORECARDS["customer_value_score"], 0),
        "recency_days": MISSING_RECENCY_DAYS,
    }
    scored = derive(
        customers.fillna(defaults), value_score=score("customer_value_score")
    )
    banded = derive(
        scored,
        cutoff_date=runs.date_of("run"),
        score_band=f"least(10 * int({round_for_comparison('value_score')} / 10), 90)",
    )
    return aggregate_by(
        banded,
        ["cutoff_date", "score_band"],
        customers="count(*)",
        active_customers="count_if(is_active)",
        avg_customer_value_score="avg(value_score)",
    )


def churn_risk_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report active customers' churn risk and revenue at risk by tenure and tier, with subtotals."""
    dimensions = _HEATMAP_LEVELS["cell"]
    measures = ["churn_risk_score", "total_revenue"]
    profile = Models(spark, data_dir, as_of).profile(
        ["is_active", *dimensions, *measures], reused=True
    )

    def build_cell_key(level: str, group_columns: tuple[str, ...]) -> dict[str, str]:
        fields = (
            f"{name if name in group_columns else 'string(NULL)'} AS {name}"
            for name in dimensions
        )
        return {"cell": f"struct({literal(level)} AS level, {', '.join(fields)})"}

    exploded = explode_rows(
        profile.filter("is_active"),
        measures,
        [build_cell_key(*level) for level in _HEATMAP_LEVELS.items()],
    )
    is_at_risk = (
        f"{round_for_comparison('churn_risk_score')} >= {_CHURN_RISK_THRESHOLD}"
    )
    totals = aggregate_by(
        exploded,
        ["cell"],
        customers="count(*)",
        avg_churn_risk_score="avg(churn_risk_score)",
        at_risk_customers=f"count_if({is_at_risk})",
        revenue_at_risk=money_sum("total_revenue", is_at_risk),
    )
    return totals.join(
        exact_median(exploded, "cell", "churn_risk_score"), "cell"
    ).selectExpr(
        "cell.*",
        "customers",
        "avg_churn_risk_score",
        "median AS median_churn_risk_score",
        "at_risk_customers",
        "revenue_at_risk",
    )


def acquisition_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers, repeat buyers, revenue and inactivity by acquisition channel and signup year."""
    customers = read_staged(
        spark, data_dir, CUSTOMERS, "signup_date", "acquisition_channel", "is_active"
    )
    buyers = aggregate_by(
        read_staged(spark, data_dir, ORDERS, *ORDER_FACT_COLUMNS).filter(
            IS_VALID_ORDER
        ),
        ["customer_id"],
        orders="count(*)",
        revenue=money_sum(ORDER_NET),
        first_order="min(order_date)",
    )
    # The median's aggregation buffer has one entry per distinct day count, so the date range bounds it.
    days_to_first_order = boundaries_between("day", "signup_date", "first_order")
    return aggregate_by(
        derive(
            customers.join(buyers, "customer_id", "left"),
            signup_year="year(signup_date)",
        ),
        ["acquisition_channel", "signup_year"],
        customers="count(*)",
        buyers="count(orders)",
        repeat_buyers="count_if(orders > 1)",
        inactive_rate="count_if(NOT is_active) / count(*)",
        net_revenue=money_sum("revenue"),
        revenue_per_customer=ratio(money_sum("revenue"), "count(*)"),
        median_days_to_first_order=f"median({days_to_first_order})",
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per buyer, by first-order month and cohort age.

    Each valid, dated order counts once. Months in which a cohort has no orders are omitted.
    Orders are pre-aggregated by customer and month, so window partitions hold one row per month.
    """
    orders = read_staged(spark, data_dir, ORDERS, *ORDER_FACT_COLUMNS).filter(
        IS_DATED_VALID_ORDER
    )
    monthly_revenue = aggregate_by(
        derive(orders, month=truncate_to_month("order_date")),
        ["customer_id", "month"],
        net=f"sum({ORDER_NET})",
    )
    with_cohort = derive(
        monthly_revenue, cohort="min(month) OVER (PARTITION BY customer_id)"
    )
    cohort_metrics = aggregate_by(
        derive(with_cohort, months_since_first="int(months_between(month, cohort))"),
        ["cohort", "months_since_first"],
        buyers="count(*)",
        net_revenue=money_sum("net"),
    )
    cumulative_window = "OVER (PARTITION BY cohort ORDER BY months_since_first)"
    cohort_size = f"first(buyers) {cumulative_window}"
    return derive(
        cohort_metrics,
        retention=f"buyers / {cohort_size}",
        lifetime_value=ratio(f"sum(net_revenue) {cumulative_window}", cohort_size),
    )


def loyalty_tier_migration(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Count customers by loyalty tier transition between consecutive month starts."""
    runs = RunSeries.monthly(as_of, months + 1)
    raw_customers = read_raw(spark, data_dir, CUSTOMERS)
    tier_expr = f"coalesce(loyalty_tier, {_UNKNOWN})"

    def tier_at_run_expr(run: int) -> str:
        is_visible = f"first_run <= {run} AND {run} < end_run"
        return f"coalesce(max({tier_expr}) FILTER (WHERE {is_visible}), {_ABSENT})"

    tier_history = aggregate_by(
        stage_across_runs(raw_customers, CUSTOMERS, ["loyalty_tier"], runs),
        ["customer_id"],
        **{f"tier_{run}": tier_at_run_expr(run) for run in range(runs.count)},
    )
    row_exprs = [
        {
            "month": runs.date_of(str(run)),
            "from_tier": f"tier_{run - 1}",
            "to_tier": f"tier_{run}",
        }
        for run in range(1, runs.count)
    ]
    transitions = explode_rows(tier_history, [], row_exprs).filter(
        f"from_tier != {_ABSENT} OR to_tier != {_ABSENT}"
    )
    return derive(
        aggregate_by(
            transitions, ["month", "from_tier", "to_tier"], customers="count(*)"
        ),
        share="customers / sum(customers) OVER (PARTITION BY month, from_tier)",
    )


def revenue_by_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by the customer's loyalty tier as of the order time."""
    customer_versions = aggregate_by(
        derive(
            extract_versions(
                read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS, ["loyalty_tier"]
            ),
            loaded_at="version._loaded_at",
        ),
        ["record_id", "loaded_at"],
        version="max(version)",
    )
    normalized_tier = f"coalesce({lower_case('version.loyalty_tier')}, {_UNKNOWN})"
    tier_expr = f"IF({is_complete(CUSTOMERS)}, {normalized_tier}, {_ABSENT})"
    # A version with a null load timestamp is always visible and takes precedence over all others.
    tier_changes = project(
        customer_versions,
        customer_id="record_id",
        micros=epoch_micros(f"coalesce(loaded_at, {literal(datetime.min)})"),
        load=f"struct(version._untimed, loaded_at, {tier_expr} AS tier)",
    )
    orders = project(
        read_staged(spark, data_dir, ORDERS, *ORDER_FACT_COLUMNS).filter(
            IS_DATED_VALID_ORDER
        ),
        "customer_id",
        micros=epoch_micros("order_date"),
        month=truncate_to_month("order_date"),
        net=ORDER_NET,
    )
    orders_with_tier = as_of_join(
        orders, tier_changes, ["customer_id"], held=RunningAggregate("max", "load")
    )
    return aggregate_by(
        derive(orders_with_tier, tier_at_order=f"coalesce(held.tier, {_ABSENT})"),
        ["month", "tier_at_order"],
        orders="count(*)",
        customers="count(DISTINCT customer_id)",
        net_revenue=money_sum("net"),
    )
