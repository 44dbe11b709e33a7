"""Test the generic operators against brute force, with limits low enough to force partitioning."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations
from random import Random
from statistics import median

import pytest
from pyspark.errors import PySparkException

from patronlens.functions.dates import MICROS_PER_HOUR
from patronlens.operators.baskets import find_top_cooccurring_items
from patronlens.operators.frames import create_literal_df, aggregate_by
from patronlens.operators.frequency import most_frequent
from patronlens.operators.graphs import connected_components, nearest_sources
from patronlens.operators.joins import lookup_join
from patronlens.operators.merge import filter_newer_than_stored, merge_scd2, upsert
from patronlens.operators.running import (
    RunningAggregate,
    as_of_join,
    cumulative_counts,
    exact_median,
    compute_distinct_count_deltas,
)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_most_frequent_uses_weights_skips_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [("tie", "b", 1), ("tie", "a", 1), ("tie", None, 9), ("none", None, 1)]
    rows += [("heavy", "a", 1), ("heavy", "a", 1), ("heavy", "z", 3), (None, "", 1)]
    df = create_literal_df(spark, "key string, value string, weight int", rows)
    modes_df = most_frequent(df, ["key"], {"winner": "value"}, "weight")
    assert dict(modes_df.collect()) == {"tie": "a", "heavy": "z", None: ""}


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 500)) AS key", "xxhash64(id) AS payload"
    )
    sizes_df = aggregate_by(df, ["key"], size="count(*)")
    totals_df = aggregate_by(
        lookup_join(df, sizes_df, "key"), ["key"], n="count_if(payload != size)"
    )
    assert sum(row.n for row in totals_df.collect()) == 90_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("span", [1, 5, 40])
def test_trailing_distinct_counts(spark, span):
    rng = Random(span)
    step_micros = MICROS_PER_HOUR // 4
    members = [*"uvwxyz", None]
    events = [
        (
            n,
            rng.choice("hhhab"),
            rng.choice(members),
            rng.randint(-60, 60) * step_micros,
        )
        for n in range(250)
    ]
    df = create_literal_df(
        spark, "n int, key string, member string, micros bigint", events
    )
    deltas_df = compute_distinct_count_deltas(
        df, ["key"], "member", "micros", span * step_micros
    )
    counts_df = as_of_join(
        df, deltas_df, ["key"], members=RunningAggregate("sum", "coalesce(change, 0)")
    )
    assert {row.n: row.members for row in counts_df.collect()} == {
        n: len(
            {
                m
                for _, k, m, t in events
                if k == key and m and 0 <= now - t < span * step_micros
            }
        )
        for n, key, _, now in events
    }


def test_ranks_and_medians_are_exact_at_any_magnitude(spark):
    rng = Random(3)
    pool = [
        0.0,
        0.0,
        -1e15,
        1e-9,
        7.0,
        7.0,
        7.0000001,
        *(rng.gauss(0, 50) for _ in range(40)),
    ]
    groups = {
        f"size {size}": rng.choices(pool, k=size) for size in (1, 2, 3, 4, 99, 100)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(spark, "key string, value double", rows)
    assert dict(exact_median(df, "key", "value").collect()) == {
        key: median(values) for key, values in groups.items()
    }
    for key, value, count_below, count_at_or_below in cumulative_counts(
        df, ["key"], "value"
    ).collect():
        assert count_below == sum(other < value for other in groups[key])
        assert count_at_or_below == sum(other <= value for other in groups[key])


@pytest.mark.parametrize("pairing_limit", [1, 4, 1000])
def test_top_cooccurring_items_do_not_depend_on_large_basket_threshold(
    spark, pairing_limit
):
    rng = Random(5)
    items = [f"item{n:02}" for n in range(60)]
    baskets = [
        rng.sample(items[20:], rng.choice([1, 2, 2, 3, 4, 9])) for _ in range(70)
    ]
    baskets += [items, items[10:50], items[10:50]]
    rows = [
        (str(n), item)
        for n, basket in enumerate(baskets)
        for item in [*basket, basket[0]]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (item, rank, other, pair_counts[item, other])
        for item in items
        for rank, other in enumerate(
            sorted(items, key=lambda o: -pair_counts[item, o])[:5], 1
        )
    ]
    df = create_literal_df(spark, "basket string, item string", rows)
    result_df = find_top_cooccurring_items(df, 5, pairing_limit).select(
        "item", "rank", "companion", "together"
    )
    assert collect_sorted(result_df) == expected


def make_mixed_graph(chain_length):
    """Return edges for a chain attached to a hub, plus cycles, a self-loop and small components."""
    rng = Random(7)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(chain_length)]
    edges += [("hub", f"leaf{n}") for n in range(60)] + [
        ("hub", "chain0000"),
        ("loop", "loop"),
    ]
    edges += [(f"é{rng.randrange(50)}", f"é{rng.randrange(50)}") for _ in range(35)]
    rng.shuffle(edges)
    return edges


def search(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {source: (0, source) for source in sorted(sources)}
    queue = list(labels)
    for node in queue:
        for neighbour in neighbours[node] - labels.keys():
            labels[neighbour] = (labels[node][0] + 1, labels[node][1])
            queue.append(neighbour)
    return labels


@pytest.mark.parametrize(("chain_length", "block_edges"), [(60, 5), (1500, 10_000)])
def test_connected_components(spark, chain_length, block_edges):
    edges = make_mixed_graph(chain_length)
    edges_df = create_literal_df(spark, "a string, b string", edges)
    members = defaultdict(list)
    for node, component in connected_components(edges_df, block_edges).collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in members.items():
        assert sorted(nodes) == sorted(search(edges, [component]))


@pytest.mark.parametrize(("chain_length", "block_edges"), [(40, 45), (1500, 10_000)])
def test_nearest_sources(spark, chain_length, block_edges):
    edges = make_mixed_graph(chain_length)
    sources = ["leaf7", "leaf3", "é1", "é2", "é30", "alone"]
    result_df = nearest_sources(
        create_literal_df(spark, "a string, b string", edges),
        create_literal_df(spark, "node string", [(source,) for source in sources]),
        block_edges,
    )
    labels = {row.node: (row.distance, row.source) for row in result_df.collect()}
    assert labels == search(edges, sources)


def test_upsert_keeps_unmatched_rows_and_adopts_update_schema(spark):
    stored_df = create_literal_df(
        spark, "id string, kept int, dropped int", [("a", 1, 1), ("b", 2, 2)]
    )
    updates_df = create_literal_df(
        spark, "id string, kept int, added int", [("b", None, 5), ("c", 3, 6)]
    )
    merged_df = upsert(stored_df, updates_df, "id")
    assert merged_df.columns == updates_df.columns
    assert collect_sorted(merged_df) == [("a", 1, None), ("b", None, 5), ("c", 3, 6)]
    assert collect_sorted(upsert(merged_df, updates_df, "id")) == collect_sorted(
        merged_df
    )


def test_incremental_filter_keeps_only_rows_after_high_watermark(spark):
    df = create_literal_df(spark, "at int", [(1,), (2,), (3,), (None,)])
    assert collect_sorted(
        filter_newer_than_stored(df, "at", df.filter("at < 3"), "at")
    ) == [(3,)]
    assert collect_sorted(filter_newer_than_stored(df, "at", df.limit(0), "at")) == []


def test_scd2_handles_update_delete_reinsert_and_correction(spark):
    run_dates = {day: datetime(2025, 1, day) for day in range(1, 6)}

    def merge_snapshot(history_df, day, *rows):
        snapshot_df = create_literal_df(
            spark, "id string, tier string, note string", rows
        )
        merged_df = merge_scd2(history_df, snapshot_df, "id", ["tier"], run_dates[day])
        return create_literal_df(
            spark, merged_df.schema.toNullable().toDDL(), merged_df.collect()
        )

    history_df = merge_snapshot(
        None, 1, ("a", None, "first"), ("b", "gold", "first"), ("c", None, "first")
    )
    history_df = merge_snapshot(
        history_df, 2, ("a", "gold", "second"), ("b", "gold", "not tracked")
    )
    history_df = merge_snapshot(
        history_df, 4, ("a", "gold", ""), ("b", "gold", ""), ("c", "typo", "back")
    )
    history_df = merge_snapshot(
        history_df, 4, ("a", "gold", ""), ("b", "gold", ""), ("c", None, "back")
    )
    assert set(
        collect_sorted(
            history_df.select("id", "tier", "note", "valid_from", "valid_to")
        )
    ) == {
        ("a", None, "first", run_dates[1], run_dates[2]),
        ("a", "gold", "second", run_dates[2], None),
        ("b", "gold", "first", run_dates[1], None),
        ("c", None, "first", run_dates[1], run_dates[2]),
        ("c", None, "back", run_dates[4], None),
    }
    with pytest.raises(PySparkException, match="later run"):
        merge_snapshot(history_df, 3)
