"""Identity resolution: link browsers and accounts that belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlens.models.catalog import read_staged
from patronlens.operators.frames import (
    derive,
    explode_rows,
    project,
    aggregate_by,
    union_all,
)
from patronlens.operators.graphs import connected_components
from patronlens.operators.joins import lookup_join
from patronlens.sources.feeds import CLICKSTREAM, CUSTOMERS
from patronlens.sources.folders import materialize

# A node key is a one-letter type prefix followed by the entity ID. Empty IDs produce no node.
_CUSTOMER = "concat('c', nullif(customer_id, ''))"
_BROWSER = "concat('b', nullif(anonymous_id, ''))"
_MAILBOX = "concat('m', IF(contains(email, '@'), email, NULL))"


def visitor_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve browsers and accounts to identities to attribute anonymous activity to customers.

    A sign-in links a browser to an account, and a shared email links accounts. Emails are
    intermediate nodes, which avoids pairwise edges between accounts with the same address.
    """
    events = read_staged(spark, data_dir, CLICKSTREAM, "customer_id", "anonymous_id")
    accounts = read_staged(spark, data_dir, CUSTOMERS, "email")
    raw_edges = union_all(
        [
            project(events, a=_CUSTOMER, b=_BROWSER, events="1"),
            project(accounts, a=_CUSTOMER, b=_MAILBOX, events="0"),
        ]
    )
    edges = materialize(aggregate_by(raw_edges, ["a", "b"], events="sum(events)"))

    # Attribute events with both IDs to the account to avoid double counting within an identity.
    endpoints = explode_rows(
        edges,
        [],
        [
            {"node": "a", "own": "events"},
            {"node": "b", "own": "IF(a IS NULL, events, 0)"},
        ],
    )
    nodes = aggregate_by(
        endpoints.filter("NOT startswith(node, 'm')"), ["node"], events="sum(own)"
    )
    resolved_nodes = derive(
        nodes.join(
            connected_components(edges.dropna(subset=["a", "b"])), "node", "left"
        ),
        identity="coalesce(component, node)",
        node_type="IF(startswith(node, 'c'), 'customer', 'browser')",
        node_id="substring(node, 2)",
    )
    identities = aggregate_by(
        resolved_nodes,
        ["identity"],
        resolved_customer_id="min(node_id) FILTER (WHERE node_type = 'customer')",
        identity_customers="count_if(node_type = 'customer')",
        identity_browsers="count_if(node_type = 'browser')",
        identity_events="sum(events)",
    )
    members = resolved_nodes.select("node_type", "node_id", "identity")
    return lookup_join(members, identities, "identity").drop("identity")
