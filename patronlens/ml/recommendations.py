"""Product recommendations from purchase and browsing history.

The model assumes that a customer first picks a subcategory (the ``shelf`` column) and then a
product within it. The subcategory probability is estimated per customer and smoothed towards the
global distribution; the product probability within a subcategory is estimated from all customers.
Unlike a factor model, this gives the exact top products without scoring every customer against the
whole catalog: they rank highest either in a subcategory the customer has visited, or globally.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patronlens.clock import DEFAULT_AS_OF, days_before, start_of_day
from patronlens.functions.expressions import literal
from patronlens.models.catalog import Models
from patronlens.models.orders import purchased_lines
from patronlens.operators.frames import (
    derive,
    explode_rows,
    project,
    aggregate_by,
    union_all,
)
from patronlens.operators.joins import lookup_join
from patronlens.operators.running import cumulative_counts
from patronlens.sources.feeds import (
    CLICKSTREAM,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from patronlens.sources.folders import materialize
from patronlens.sources.store import Store

# Weight of the global prior, as a pseudo-count of products the customer has interacted with.
_SMOOTHING = 4

# Category keys are prefixed with a slash so that they cannot collide with the global key.
_CATEGORY_KEY = "concat('/', coalesce(subcategory, category, ''))"
_GLOBAL_KEY = "'shop'"

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 30,
    count: int = 10,
) -> DataFrame:
    """Compute and store product recommendations for every buyer from purchases and browsing.

    The last ``held_out_days`` are excluded from training so that they can be used for evaluation.
    """
    cutoff = days_before(start_of_day(as_of), held_out_days)
    models = Models(spark, data_dir)
    orders = models.staged(ORDERS, ["customer_id", "order_date", "order_status"])
    training_orders = lookup_join(
        orders.filter(f"order_date < {literal(cutoff)}"),
        models.staged(CUSTOMERS, []),
        "customer_id",
    )
    items = models.staged(ORDER_ITEMS, ["order_id", "product_id"])
    events = models.staged(CLICKSTREAM, [*_CUSTOMER_PRODUCT_KEY, "event_timestamp"])
    recommendations = recommend(
        purchased_lines(training_orders, items, "customer_id"),
        events.filter(f"event_timestamp < {literal(cutoff)} AND customer_id != ''"),
        models.staged(PRODUCTS, ["category", "subcategory"]),
        count,
    )
    return (
        Store.at(spark, store_dir)
        .table("ML/product_recommendations")
        .replace(recommendations)
    )


def recommend(
    purchases: DataFrame, views: DataFrame, catalog: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased catalog products, ranked from 1."""
    product_categories = project(catalog, "product_id", shelf=_CATEGORY_KEY)
    events = union_all(
        [
            project(purchases, *_CUSTOMER_PRODUCT_KEY, bought="true"),
            project(views, *_CUSTOMER_PRODUCT_KEY, bought="false"),
        ]
    )
    interactions = materialize(
        lookup_join(
            aggregate_by(events, _CUSTOMER_PRODUCT_KEY, bought="bool_or(bought)"),
            product_categories,
            "product_id",
        )
    )
    popularity = _rank_by_popularity(interactions, product_categories)

    # Take enough candidates from each ranking to leave `count` after excluding past purchases.
    category_counts = aggregate_by(
        _add_global_scope(interactions, ["customer_id", "bought"]),
        ["customer_id", "shelf"],
        visited="count(*)",
        owned="count_if(bought)",
    )
    buyers = project(
        category_counts.filter(f"shelf = {_GLOBAL_KEY} AND owned > 0"),
        "customer_id",
        all_visited="visited",
    )
    candidate_ranks = derive(
        lookup_join(category_counts, buyers, "customer_id"),
        place=f"explode(sequence(1, owned + {count}))",
    )
    customer_affinity = f"IF(shelf = {_GLOBAL_KEY}, 0, visited * share)"
    candidates = project(
        candidate_ranks.join(popularity, ["shelf", "place"]),
        *_CUSTOMER_PRODUCT_KEY,
        chance=f"({customer_affinity} + {_SMOOTHING} * shop_share) / (all_visited + {_SMOOTHING})",
        bought="false",
    )
    scored = aggregate_by(
        union_all(
            [
                candidates,
                interactions.filter("bought").select(*_CUSTOMER_PRODUCT_KEY, "bought"),
            ]
        ),
        _CUSTOMER_PRODUCT_KEY,
        score="max(chance)",
        bought="bool_or(bought)",
    )
    ranked = project(
        scored.filter("NOT bought"),
        "customer_id",
        rank="row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)",
        product_id="product_id",
        score="score",
    )
    return ranked.filter(f"rank <= {count}")


def _add_global_scope(rows: DataFrame, keep_columns: list[str]) -> DataFrame:
    return explode_rows(
        rows, keep_columns, [{"shelf": "shelf"}, {"shelf": _GLOBAL_KEY}]
    )


def _rank_by_popularity(
    interactions: DataFrame, product_categories: DataFrame
) -> DataFrame:
    """Compute each product's popularity rank and share, within its subcategory and globally."""
    customer_counts = aggregate_by(interactions, ["product_id"], fans="count(*)")
    products = materialize(
        derive(
            product_categories.join(customer_counts, "product_id", "left"),
            appeal="coalesce(fans, 0) + 1",
        )
    )
    # Break ties with a fractional hash of the id, so ranks can be computed without a global sort.
    scoped_products = derive(
        _add_global_scope(products, ["product_id", "appeal"]),
        standing="xxhash64(product_id) / power(2, 65) - appeal",
    )
    ranked = scoped_products.join(
        cumulative_counts(scoped_products, ["shelf"], "standing"), ["shelf", "standing"]
    )
    totals = aggregate_by(scoped_products, ["shelf"], shelf_appeal="sum(appeal)")
    global_total = aggregate_by(products, [], total="sum(appeal)").scalar()
    return project(
        lookup_join(ranked, totals, "shelf").withColumn("shop_appeal", global_total),
        "shelf",
        "product_id",
        place="rows_below + 1",
        share="appeal / shelf_appeal",
        shop_share="appeal / shop_appeal",
    )
