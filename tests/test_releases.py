"""Test jobs that operate on existing tables in a store."""

import json
from pathlib import Path

import pytest

from patronlens.clock import month_start
from patronlens.models.catalog import Models
from patronlens.operators.frames import select_in_order
from patronlens.plans import releasing
from patronlens.plans.publishing import get_model_table
from patronlens.sources.store import Store
from tests.shops import NOW, ago, customer, delivered, make_order

JUNE = month_start(NOW, 1)


def make_customer_changes():
    """Return customers with June changes: b is deactivated, c's email is nulled and d signs up."""
    changes = {"b": {"is_active": False}, "c": {"email": None}, "d": {}}
    updates = (
        customer(customer_id, **values, _loaded_at=ago(days=3))
        for customer_id, values in changes.items()
    )
    return [customer("a", loyalty_tier="gold"), customer("b"), customer("c"), *updates]


def corrupt_table(store, name, **columns):
    table = get_model_table(store, name)
    table.replace(select_in_order(table.read(), table.read().columns, **columns))


def test_environments_contain_only_their_published_tables(spark, shop, store_dir):
    data_dir = shop(
        customers=make_customer_changes(), orders=[make_order("o1", "a", 500)]
    )
    rows = releasing.publish_to_environment(spark, data_dir, store_dir).collect()
    assert sorted(rows) == [
        ("DEV_FEATURES", "feat_customer_segmentation", 2, 1.0, NOW),
        ("DEV_MART", "fct_customer_value", 3, 25 + 2.5 + 3, NOW),
        ("DEV_MART", "fct_orders", 1, 500.0, None),
        ("FEATURES", "feat_customer_segmentation", 3, 0.0, JUNE),
        ("MART", "fct_customer_value", 3, 0.0, JUNE),
    ]
    tables = {path.parts[-2:] for path in Path(store_dir).glob("*/f*")}
    assert tables == {row[:2] for row in rows}
    with pytest.raises(ValueError, match="marts and feature tables"):
        releasing.publish_table(
            Models(spark, data_dir), "stg_orders", Store(spark, store_dir)
        )
