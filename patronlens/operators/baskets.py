"""Exact top-N item co-occurrence, without exploding large baskets into item pairs.

Baskets with at most ``pairing_limit`` items are exploded into pairs within their partition. This
bounds the number of pairs per item, and the counts are partially aggregated before the shuffle.

Large baskets use equivalence classes. Items that appear in exactly the same large baskets form a
class and are interchangeable for those baskets, so co-occurrence is only counted between classes.
A companion that shares no small basket with an item can only reach the item's top N if it has one
of the lowest IDs in one of the top-ranked classes. This leaves few candidates per item, and a
single huge basket collapses to one class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.operators.frames import derive, project, aggregate_by, union_all
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize


def find_top_cooccurring_items(
    df: DataFrame, top_n: int, pairing_limit: int = 128
) -> DataFrame:
    """Return the ``top_n`` co-occurring items for each item.

    ``df`` must have string columns ``basket`` and ``item``. ``rank`` orders by co-occurrence count
    (``together``) descending, breaking ties by lowest ``companion``. ``confidence`` and ``lift``
    describe the association rule "item implies companion".
    """
    deduped = df.select("basket", "item").distinct()
    sizes = aggregate_by(deduped, ["basket"], size="count(*)", lowest="min(item)")
    basket_items = materialize(
        project(
            lookup_join(deduped, sizes, "basket"),
            "basket",
            "item",
            "size",
            leads="item = lowest",
        )
    )
    num_baskets, max_size = basket_items.selectExpr(
        "count_if(leads)", "max(size)"
    ).first()

    pair_counts = _count_pairs(
        basket_items.filter(f"size BETWEEN 2 AND {pairing_limit}")
    )
    if num_baskets and max_size > pairing_limit:
        large_df = basket_items.filter(f"size > {pairing_limit}")
        pair_counts = _add_large_baskets(pair_counts, large_df, top_n, pairing_limit)

    top_pairs = _top_n_per_key(pair_counts, "item", "together DESC, companion", top_n)
    support = aggregate_by(basket_items, ["item"], support="count(*)")
    rules = lookup_join(
        lookup_join(top_pairs, support, "item"),
        project(support, companion="item", companion_support="support"),
        "companion",
    )
    return project(
        rules,
        "item",
        "rank",
        "companion",
        "together",
        confidence="together / support",
        lift=f"together / support * {num_baskets} / companion_support",
    )


def _top_n_per_key(df: DataFrame, key: str, order_by: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per key. Spark also applies the limit before the shuffle."""
    ranked = derive(
        df, rank=f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    )
    return ranked.filter(f"rank <= {limit}")


def _count_pairs(small_df: DataFrame) -> DataFrame:
    baskets = aggregate_by(small_df, ["basket"], items="collect_list(item)")
    pairs = project(baskets, item="explode(items)", companion="explode(items)")
    return aggregate_by(
        pairs.filter("item != companion"), ["item", "companion"], together="count(*)"
    )


def _add_large_baskets(
    counts: DataFrame, large_df: DataFrame, top_n: int, tile_size: int
) -> DataFrame:
    """Update the small-basket pair counts with large baskets and add their candidate pairs."""
    # Fingerprint each set of baskets by summing two independent 64-bit hashes of the basket IDs.
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, basket) AS DECIMAL(28)))" for seed in (1, 2)
    )
    classes = materialize(
        aggregate_by(large_df, ["item"], class_id=f"concat_ws(':', {hash_sums})")
    )
    class_pairs = materialize(
        _count_shared_baskets(lookup_join(large_df, classes, "item"), tile_size)
    )
    companions = project(classes, companion="item", other_class="class_id")

    classified_pairs = lookup_join(
        lookup_join(counts, classes, "item"), companions, "companion"
    )
    total_counts = project(
        classified_pairs.join(class_pairs, ["class_id", "other_class"]),
        "item",
        "companion",
        together="together + shared",
    )

    # Keep one extra candidate because self-pairs are filtered out below.
    limit = top_n + 1
    lowest_ids = _top_n_per_key(companions, "other_class", "companion", limit).drop(
        "rank"
    )
    top_companions = _top_n_per_key(
        class_pairs.join(lowest_ids, "other_class"),
        "class_id",
        "shared DESC, companion",
        limit,
    )
    shortlists = aggregate_by(
        top_companions,
        ["class_id"],
        shortlist="collect_list(struct(companion, shared AS together))",
    )
    candidates = lookup_join(classes, shortlists, "class_id").selectExpr(
        "item", "inline(shortlist)"
    )

    all_pairs = union_all(
        [counts, total_counts, candidates.filter("item != companion")]
    )
    return aggregate_by(all_pairs, ["item", "companion"], together="max(together)")


def _count_shared_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count the baskets shared by each pair of classes.

    The self-join is salted by tile to spread baskets with many classes across tasks.
    """
    basket_classes = basket_items.select("basket", "class_id").distinct()
    tile_counts = aggregate_by(
        basket_classes, ["basket"], tiles=f"ceil(count(*) / {tile_size})"
    )
    tiled = lookup_join(basket_classes, tile_counts, "basket")
    salted = project(
        tiled, "basket", "class_id", tile="pmod(xxhash64(class_id), tiles)"
    )
    replicated = project(
        tiled, "basket", other_class="class_id", tile="explode(sequence(0, tiles - 1))"
    )
    return aggregate_by(
        salted.join(replicated, ["basket", "tile"]),
        ["class_id", "other_class"],
        shared="count(*)",
    )
