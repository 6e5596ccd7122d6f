"""Exact frequent-pair mining and basket similarity search, without a full self-join on basket or item.

The input is distinct ``(scope, basket, item)`` rows with integer basket and item IDs. Rows are only compared
within a scope. The input is read several times; checkpoint it if it is expensive to compute.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
)

from trophylake.operators.joins import lookup
from trophylake.operators.numbering import with_row_number
from trophylake.runtime import checkpoint, get_shuffle_partitions

_BASKET_KEY = ("scope", "basket")
_ITEM_KEY = ("scope", "item")
_BASKET_PAIR_COLUMNS = ("scope", "a", "b", "size_a", "size_b")
_MASK_BITS = 62
# Approximate maximum number of an item's partners (co-occurring items) sorted in one salt bucket.
_SALT_PARTNERS = 2_000_000


def find_frequent_pairs(
    rows: DataFrame, min_count: int, tile_items: int = 256, salt_rows: int = 100_000
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_count`` baskets, with ``n_both``, ``n_a`` and ``n_b``.

    * A frequent pair must also occur outside the ``min_count - 1`` largest baskets, so those generate no
      candidates. Each becomes one bit of an item's ``mask``, and their counts are recovered from the bitmasks.
    * Other baskets are split into tiles of about ``tile_items`` items. Multi-tile baskets are first pruned of
      items that occur in fewer than ``min_count`` baskets, which can't be part of a frequent pair.
    * Each item's partners (co-occurring items) are shuffled as short arrays to one task, or to one task per
      ``salt_rows`` baskets for a hot item, and counted there. Infrequent pairs are dropped within that task.
    """
    basket_items_df = _with_basket_metadata(
        rows, min(min_count - 1, _MASK_BITS), tile_items
    )
    tiles_df = checkpoint(
        _collect_tile_items(
            basket_items_df.withColumn("tile", expr("pmod(xxhash64(item), n_tiles)"))
        )
    )
    n_salts_sql = f"ceil(greatest(count(*) / {salt_rows}, sum(if(bit IS NULL, size, 0)) / {_SALT_PARTNERS})) AS n_salts"
    frequent_items_df = checkpoint(
        _explode_tile_items(tiles_df)
        .groupBy(*_ITEM_KEY)
        .agg(
            count("*").alias("n"),
            expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS mask"),
            expr(n_salts_sql),
        )
        .where(f"n >= {min_count}")
    )
    pairs_df = _count_partners(
        _build_partner_lists(tiles_df.where("bit IS NULL"), frequent_items_df),
        frequent_items_df,
        min_count,
    )
    for side in "ab":
        item_stats_df = frequent_items_df.selectExpr(
            "scope", f"item AS item_{side}", f"n AS n_{side}", f"mask AS mask_{side}"
        )
        pairs_df = lookup(pairs_df, item_stats_df, ["scope", f"item_{side}"])
    return pairs_df.selectExpr(
        "scope",
        "item_a",
        "item_b",
        "n_counted + bit_count(mask_a & mask_b) AS n_both",
        "n_a",
        "n_b",
    ).where(f"n_both >= {min_count}")


def _with_basket_metadata(
    rows: DataFrame, n_largest: int, tile_items: int
) -> DataFrame:
    """Add each basket's ``size``, tile count and, for the largest baskets in a scope, its mask ``bit``."""
    sizes_df = rows.groupBy(*_BASKET_KEY).agg(count("*").alias("size"))
    size_window = Window.partitionBy("scope").orderBy(desc("size"), "basket")
    largest_df = sizes_df.select(
        *_BASKET_KEY, row_number().over(size_window).alias("bit")
    ).where(f"bit <= {n_largest}")
    metadata_df = sizes_df.join(largest_df, list(_BASKET_KEY), "left").withColumn(
        "n_tiles", ceil(col("size") / tile_items)
    )
    return lookup(rows, metadata_df, _BASKET_KEY)


def _collect_tile_items(basket_items_df: DataFrame) -> DataFrame:
    """Aggregate to one row per tile, with its ``items`` in ascending order."""
    return basket_items_df.groupBy(*basket_items_df.drop("item").columns).agg(
        expr("sort_array(collect_list(item)) AS items")
    )


def _explode_tile_items(tiles_df: DataFrame) -> DataFrame:
    return tiles_df.withColumn("item", explode("items")).drop("items")


def _build_partner_lists(
    tiles_df: DataFrame, frequent_items_df: DataFrame
) -> DataFrame:
    """For each item and each tile of its basket, list the tile's items with a higher ID as ``partners``."""
    multi_tile_df = checkpoint(
        _collect_tile_items(
            lookup(
                _explode_tile_items(tiles_df.where("n_tiles > 1")),
                frequent_items_df,
                _ITEM_KEY,
                "semi",
            )
        )
    )
    within_tile_df = (
        tiles_df.where("n_tiles = 1")
        .unionByName(multi_tile_df)
        .selectExpr(*_BASKET_KEY, "items", "posexplode(items) AS (place, item)")
        .selectExpr(
            *_BASKET_KEY, "item", "slice(items, place + 2, size(items)) AS partners"
        )
    )
    replicated_df = multi_tile_df.selectExpr(
        *_BASKET_KEY,
        "explode(array_remove(sequence(0, n_tiles - 1), tile)) AS tile",
        "items",
    )
    cross_tile_df = (
        replicated_df.repartition(
            get_shuffle_partitions(tiles_df.sparkSession), *_BASKET_KEY, "tile"
        )
        .join(
            multi_tile_df.selectExpr(*_BASKET_KEY, "tile", "items AS hosted"),
            [*_BASKET_KEY, "tile"],
        )
        .selectExpr(*_BASKET_KEY, "hosted", "explode(items) AS item")
        .selectExpr(
            *_BASKET_KEY, "item", "filter(hosted, other -> other > item) AS partners"
        )
    )
    return within_tile_df.union(cross_tile_df)


def _count_partners(
    partner_lists_df: DataFrame, frequent_items_df: DataFrame, min_count: int
) -> DataFrame:
    """Count pairs as ``n_counted``, keeping those that could reach ``min_count`` once the largest baskets are added.

    In an item's sorted partner list, a value that occurs at least ``run`` times reappears ``run - 1`` positions
    later. Counting only those values avoids a hash table of every pair that co-occurs once or twice by chance.
    """
    n_partitions = get_shuffle_partitions(frequent_items_df.sparkSession)
    partition_keys = [*_ITEM_KEY, "salt"]
    hot_items_df = broadcast(
        frequent_items_df.where("n_salts > 1").select(*_ITEM_KEY, "n_salts")
    )
    thresholds_df = frequent_items_df.withColumn(
        "need", expr(f"greatest({min_count} - bit_count(mask), 1)")
    ).selectExpr(
        *_ITEM_KEY,
        "explode(sequence(0, n_salts - 1)) AS salt",
        "need",
        "if(n_salts = 1, need, 1) AS run",
    )
    lookahead_sql = "inline(arrays_zip(partners, slice(partners, run, size(partners)))) AS (item_b, later)"
    return (
        partner_lists_df.join(hot_items_df, list(_ITEM_KEY), "left")
        .selectExpr(
            *_ITEM_KEY,
            "pmod(xxhash64(basket), coalesce(n_salts, 1)) AS salt",
            "partners",
        )
        .repartition(n_partitions, *partition_keys)
        .groupBy(*partition_keys)
        .agg(expr("sort_array(flatten(collect_list(partners))) AS partners"))
        .join(
            thresholds_df.repartition(n_partitions, *partition_keys).hint(
                "shuffle_hash"
            ),
            partition_keys,
        )
        .selectExpr(*partition_keys, "need", "run", lookahead_sql)
        .where("item_b = later")
        .groupBy(*partition_keys, "need", "run", "item_b")
        .count()
        .groupBy("scope", col("item").alias("item_a"), "item_b", "need")
        .agg(expr("sum(count + run - 1) AS n_counted"))
        .where("n_counted >= need")
    )


def find_similar_baskets(
    rows: DataFrame, threshold: Fraction, min_size: int = 1, tile_baskets: int = 2_000
) -> DataFrame:
    """Return all pairs ``basket_a < basket_b`` with ``jaccard`` similarity of at least ``threshold``, with ``n_shared``.

    Identical baskets are deduplicated by a 128-bit fingerprint before the search. With items ordered
    rarest first, two similar baskets must share one of their first few items (prefix filtering, as
    in Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"), so only those prefixes are
    joined, and they seldom contain frequent items. The exact overlap is then computed for each candidate.
    """
    baskets_df = checkpoint(_with_canonical_basket(rows, min_size))
    canonical_df = baskets_df.where("basket = original")
    basket_items_df = lookup(
        rows, canonical_df.select(*_BASKET_KEY, "size"), _BASKET_KEY
    )
    candidates_df = _generate_prefix_candidates(
        basket_items_df, threshold, tile_baskets
    ).distinct()
    similar_df = _count_shared_items(candidates_df, rows).where(
        _meets_jaccard_threshold("n_shared", threshold)
    )
    identical_df = canonical_df.where("n_copies > 1").selectExpr(
        "scope",
        "basket AS a",
        "basket AS b",
        "size AS size_a",
        "size AS size_b",
        "size AS n_shared",
    )

    pairs_df = similar_df.unionByName(identical_df)
    for side in "ab":
        basket_mapping_df = baskets_df.selectExpr(
            "scope", f"original AS {side}", f"basket AS copy_{side}"
        )
        pairs_df = lookup(pairs_df, basket_mapping_df, ["scope", side])
    return pairs_df.where("a != b OR copy_a < copy_b").selectExpr(
        "scope",
        "least(copy_a, copy_b) AS basket_a",
        "greatest(copy_a, copy_b) AS basket_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )


def _with_canonical_basket(rows: DataFrame, min_size: int) -> DataFrame:
    """Return each basket's ``size``, plus the lowest ID and the count of the baskets with identical items."""
    fingerprint_cols = [
        expr(f"bit_xor(xxhash64({seed}, item)) AS print_{seed}") for seed in (1, 2)
    ]
    baskets_df = (
        rows.groupBy(*_BASKET_KEY)
        .agg(count("*").alias("size"), *fingerprint_cols)
        .where(f"size >= {min_size}")
    )
    dedup_keys = ["scope", "size", "print_1", "print_2"]
    canonical_df = baskets_df.groupBy(*dedup_keys).agg(
        F.min("basket").alias("original"), count("*").alias("n_copies")
    )
    return lookup(baskets_df, canonical_df, dedup_keys).select(
        *_BASKET_KEY, "size", "original", "n_copies"
    )


def _meets_jaccard_threshold(
    overlap: str, threshold: Fraction, sizes: str = "size_a + size_b"
) -> Column:
    """Check whether ``overlap`` meets the threshold for the combined basket ``sizes``, in exact integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"({overlap}) * {numerator + denominator} >= ({sizes}) * {numerator}")


def _generate_prefix_candidates(
    basket_items_df: DataFrame, threshold: Fraction, tile_baskets: int
) -> DataFrame:
    """Generate candidate pairs, with ``a`` no larger than ``b``, by prefix and positional filtering.

    A pair is emitted once per shared item from which enough items remain to reach the threshold.
    """
    item_counts_df = basket_items_df.groupBy(*_ITEM_KEY).agg(
        count("*").alias("n_baskets")
    )
    ranked_df = with_row_number(
        lookup(basket_items_df, item_counts_df, _ITEM_KEY),
        "place",
        _BASKET_KEY,
        ["n_baskets", "item"],
    )

    def select_side(side: str) -> DataFrame:
        remaining_sql = f"size - place + 1 AS room_{side}"
        return ranked_df.selectExpr(
            *_ITEM_KEY, f"basket AS {side}", f"size AS size_{side}", remaining_sql
        )

    smaller_df = select_side("a").where(
        _meets_jaccard_threshold("room_a", threshold, sizes="2 * size_a")
    )
    larger_df = select_side("b").where(
        f"room_b * {threshold.denominator} >= size_b * {threshold.numerator}"
    )
    is_candidate = expr("(size_a, a) < (size_b, b)") & _meets_jaccard_threshold(
        "least(room_a, room_b)", threshold
    )
    # Small baskets of frequent items all join on those items. That is a lot of work for few bytes, so AQE would
    # not split those partitions and might coalesce them. Instead, tile each item's baskets and join per tile pair.
    tile_counts_df = larger_df.groupBy(*_ITEM_KEY).agg(
        expr(f"int(ceil(count(*) / {tile_baskets})) AS n_tiles")
    )
    join_keys = [*_ITEM_KEY, "tile_a", "tile_b"]

    def partition_by_tile_pair(
        rows: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        tile_sql = f"int(pmod(xxhash64({side}), n_tiles)) AS tile_{side}"
        other_tiles_sql = f"explode(sequence(0, n_tiles - 1)) AS tile_{other_side}"
        tiled_df = (
            lookup(rows, tile_counts_df, _ITEM_KEY)
            .selectExpr("*", tile_sql, other_tiles_sql)
            .drop("n_tiles")
        )
        return tiled_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *join_keys
        )

    pairs_df = partition_by_tile_pair(larger_df, "b", "a").join(
        partition_by_tile_pair(smaller_df, "a", "b"), join_keys
    )
    return pairs_df.where(is_candidate).select(*_BASKET_PAIR_COLUMNS)


def _count_shared_items(pairs_df: DataFrame, rows: DataFrame) -> DataFrame:
    items_a_df = lookup(pairs_df, rows.withColumnRenamed("basket", "a"), ["scope", "a"])
    shared_items_df = lookup(
        items_a_df, rows.withColumnRenamed("basket", "b"), [*_ITEM_KEY, "b"], "semi"
    )
    return shared_items_df.groupBy(*_BASKET_PAIR_COLUMNS).agg(
        count("*").alias("n_shared")
    )
