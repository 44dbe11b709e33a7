"""Reports on orders and products for finance and merchandising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.functions.dates import truncate_to_month
from patronlens.functions.expressions import case_when
from patronlens.functions.numbers import cast_money, money_sum, divide_if_positive
from patronlens.models.catalog import read_staged
from patronlens.models.orders import purchased_lines
from patronlens.models.rules import (
    IS_VALID_ORDER,
    LINE_NET,
    ORDER_FACT_COLUMNS,
    ORDER_NET,
    has_status,
)
from patronlens.operators.baskets import find_top_cooccurring_items
from patronlens.operators.frames import select_in_order, derive, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.feeds import ORDER_ITEMS, ORDERS, PRODUCTS, TRANSACTIONS


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unpaid, underpaid and overpaid orders, and payments with no matching order."""
    due_df = project(
        read_staged(
            spark,
            data_dir,
            ORDERS,
            *ORDER_FACT_COLUMNS,
            "tax_amount",
            "shipping_amount",
        ),
        "order_id",
        amount_due=cast_money(
            f"IF({IS_VALID_ORDER}, {ORDER_NET} + tax_amount + shipping_amount, 0)"
        ),
    )
    transactions_df = read_staged(
        spark, data_dir, TRANSACTIONS, "order_id", "amount", "payment_status"
    )
    paid_df = aggregate_by(
        transactions_df.filter(f"order_id IS NOT NULL AND {has_status('authorized')}"),
        ["order_id"],
        amount_paid=money_sum("amount"),
        payments="count(*)",
    )
    balances_df = due_df.join(paid_df, "order_id", "full").fillna(
        0, ["amount_paid", "payments"]
    )
    finding_by_condition = {
        "amount_due IS NULL": "no_order",
        "payments = 0": "unpaid",
        "amount_paid < amount_due": "underpaid",
    }
    return select_in_order(
        balances_df.filter("NOT amount_due <=> amount_paid"),
        ["order_id", "finding", "amount_due", "amount_paid", "payments", "difference"],
        finding=case_when(finding_by_condition, "overpaid"),
        difference=cast_money("amount_paid - amount_due"),
    )


def product_margin_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, sales and gross margin by month, catalog category and price band.

    Margins use each product's current cost.
    """
    orders_df = read_staged(spark, data_dir, ORDERS, "order_date", "order_status")
    measure_columns = ("quantity", "discount_amount", "line_total")
    items_df = read_staged(
        spark, data_dir, ORDER_ITEMS, "order_id", "product_id", *measure_columns
    )
    products_df = read_staged(
        spark, data_dir, PRODUCTS, "category", "cost_price", "price_band"
    )
    purchased_df = purchased_lines(
        orders_df.filter("order_date IS NOT NULL"), items_df, "order_date"
    )
    lines_df = project(
        lookup_join(
            purchased_df, derive(products_df, listed="true"), "product_id", "left"
        ),
        "order_id",
        "cost_price",
        *measure_columns,
        month=truncate_to_month("order_date"),
        category="IF(listed, category, 'UNKNOWN')",
        price_band="IF(listed, price_band, 'UNKNOWN')",
    )
    totals_df = aggregate_by(
        lines_df,
        ["month", "category", "price_band"],
        lines="count(*)",
        orders="count(DISTINCT order_id)",
        units="sum(quantity)",
        net_sales=money_sum(LINE_NET),
        cost=money_sum("quantity * cost_price"),
    )
    return derive(
        totals_df,
        gross_margin=cast_money("net_sales - cost"),
        margin_pct=divide_if_positive("100 * (net_sales - cost)", "net_sales"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, companions: int = 5
) -> DataFrame:
    """Return the products most often co-purchased with each product, with confidence and lift."""
    lines_df = purchased_lines(
        read_staged(spark, data_dir, ORDERS, "order_status"),
        read_staged(spark, data_dir, ORDER_ITEMS, "order_id", "product_id"),
    )
    top_pairs_df = find_top_cooccurring_items(
        project(lines_df, basket="order_id", item="product_id"), companions
    )
    return top_pairs_df.withColumnsRenamed(
        {
            "item": "product_id",
            "companion": "companion_id",
            "together": "orders_together",
        }
    )
