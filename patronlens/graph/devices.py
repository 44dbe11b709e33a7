"""Graph analysis of customers linked by shared payment devices.

Devices are nodes in a bipartite graph. A terminal with a million customers produces a million edges
rather than one per customer pair, so high-degree devices do not need to be excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.catalog import read_staged
from patronlens.models.rules import has_status
from patronlens.operators.frames import derive, project, aggregate_by
from patronlens.operators.graphs import connected_components, nearest_sources
from patronlens.operators.joins import lookup_join
from patronlens.sources.feeds import TRANSACTIONS
from patronlens.sources.folders import materialize

# A node key is a one-letter type prefix followed by the entity ID.
_IS_CUSTOMER = "startswith(node, 'c')"
_NODE_ID = "substring(node, 2)"


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of device-sharing rings, which may indicate money mule networks.

    The ring ID is the lowest customer ID in the connected component.
    """
    usage = _device_usage(spark, data_dir)
    chargebacks = aggregate_by(
        derive(usage.filter("chargebacks > 0"), node="b"),
        ["node"],
        chargebacks="sum(chargebacks)",
    )
    nodes = connected_components(_shared(usage))
    rings = aggregate_by(
        nodes.join(chargebacks, "node", "left"),
        ["component"],
        ring_id=f"min({_NODE_ID}) FILTER (WHERE {_IS_CUSTOMER})",
        ring_customers=f"count_if({_IS_CUSTOMER})",
        ring_devices=f"count_if(NOT {_IS_CUSTOMER})",
        ring_chargebacks="coalesce(sum(chargebacks), 0)",
    )
    members = project(nodes.filter(_IS_CUSTOMER), "component", customer_id=_NODE_ID)
    return lookup_join(members, rings, "component").drop("component")


def chargeback_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each customer to the nearest customer with a chargeback."""
    usage = _device_usage(spark, data_dir)
    sources = project(usage.filter("chargebacks > 0"), node="b").distinct()
    return project(
        nearest_sources(materialize(_shared(usage)), sources).filter(_IS_CUSTOMER),
        customer_id=_NODE_ID,
        hops="int(distance div 2)",
        nearest_source_id="substring(source, 2)",
    )


def _device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chargebacks per device ``a`` and customer ``b``; ``a`` is null for a missing device."""
    columns = ("customer_id", "payment_status", "device_id")
    payments = derive(
        read_staged(spark, data_dir, TRANSACTIONS, *columns),
        a="concat('d', nullif(device_id, ''))",
        b="concat('c', customer_id)",
    )
    return materialize(
        aggregate_by(
            payments, ["a", "b"], chargebacks=f"count_if({has_status('chargeback')})"
        )
    )


def _shared(usage: DataFrame) -> DataFrame:
    """Return edges for devices used by multiple customers. This filters out most devices."""
    edges = usage.filter("a IS NOT NULL").select("a", "b")
    shared_devices = aggregate_by(edges, ["a"], customers="count(*)").filter(
        "customers > 1"
    )
    return lookup_join(edges, shared_devices, "a", "left_semi")
