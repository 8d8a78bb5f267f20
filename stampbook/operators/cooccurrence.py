"""Exact item co-occurrence counts over sets of any size.

Pair generation is quadratic in the set size. Four optimizations limit the cost without changing
the result:

- Identical sets are deduplicated and weighted by their frequency.
- A pair that occurs in `min_count` sets must occur outside any `min_count - 1` of them. Up to that
  many of the largest sets are deferred: they generate no pairs and only add to existing counts.
- Items that occur in fewer than `min_count` sets are pruned from the other large sets.
- The pruned sets are split into tiles of bounded size, which are distributed across all tasks.

Pairs are aggregated map-side, so individual occurrences are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.skew import get_shuffle_partitions
from stampbook.storage import materialize_with_metrics

TILE_ITEMS = 64

# Membership in deferred sets is stored in a bigint bitmask, with one bit per set.
MAX_DEFERRED_SETS = 62


def count_cooccurrences(
    sets_df: DataFrame, min_count: int = 1, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `min_count` sets.

    `sets_df` must have an `items` array without duplicates or nulls. `together` counts the sets
    containing both items, `sets_a` and `sets_b` those containing each, and `all_sets` is the total.
    """
    weighted_sets, metrics = materialize_with_metrics(
        sets_df.groupBy(F.sort_array("items").alias("items"))
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {"set_id": F.monotonically_increasing_id(), "size": F.size("items")}
        ),
        all_sets=F.sum("weight"),
        large_sets=F.count_if(F.col("size") > tile_items),
    )
    large_sets = weighted_sets.where(F.col("size") > tile_items)
    deferred_ids = (
        _select_deferred_sets(large_sets, min_count) if metrics["large_sets"] else []
    )
    deferred_mask = sum(
        (
            F.when(F.col("set_id") == set_id, 1 << bit).otherwise(0)
            for bit, set_id in enumerate(deferred_ids)
        ),
        start=F.lit(0).cast("bigint"),
    )
    frequent_items = (
        weighted_sets.select(
            F.explode("items").alias("item"), "weight", deferred_mask.alias("aside")
        )
        .groupBy("item")
        .agg(F.sum("weight").alias("sets"), F.bit_or("aside").alias("aside"))
        .where(F.col("sets") >= min_count)
    )

    tiles = weighted_sets.where(F.col("size").between(2, tile_items)).select(
        F.col("items").alias("left"), F.col("items").alias("right"), "weight"
    )
    if metrics["large_sets"] > len(set(deferred_ids)):
        tiles = tiles.union(
            _build_tiles(
                large_sets.where(~F.col("set_id").isin(deferred_ids)),
                frequent_items,
                tile_items,
            )
        )
    deferred_count = F.bit_count(F.col("aside_a").bitwiseAND(F.col("aside_b")))
    return (
        tiles.select(F.explode("left").alias("item_a"), "right", "weight")
        .select("item_a", F.explode("right").alias("item_b"), "weight")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("together"))
        .join(frequent_items.toDF("item_a", "sets_a", "aside_a"), "item_a")
        .join(frequent_items.toDF("item_b", "sets_b", "aside_b"), "item_b")
        .withColumn("together", F.col("together") + deferred_count)
        .where(F.col("together") >= min_count)
        .select("item_a", "item_b", "together", "sets_a", "sets_b")
        .withColumn("all_sets", F.lit(metrics["all_sets"]).cast("bigint"))
    )


def _select_deferred_sets(large_sets: DataFrame, min_count: int) -> list[int]:
    """Return the largest sets' ids, repeated by weight, keeping the total below `min_count`."""
    max_deferred = min(min_count - 1, MAX_DEFERRED_SETS)
    deferred_ids = []
    for row in (
        large_sets.orderBy(F.desc("size")).select("set_id", "weight").take(max_deferred)
    ):
        if len(deferred_ids) + row.weight <= max_deferred:
            deferred_ids += [row.set_id] * row.weight
    return deferred_ids


def _build_tiles(
    large_sets: DataFrame, frequent_items: DataFrame, tile_items: int
) -> DataFrame:
    """Split each sorted set into blocks and pair every block with itself and all later blocks.

    Each set is first replicated across partitions, so a task builds the tiles for only some blocks.
    """
    num_partitions = get_shuffle_partitions(large_sets)
    max_first_row = F.least(F.size("items"), F.lit(num_partitions * tile_items))

    def explode_block_starts(start: Column, step: int = 1) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(step * tile_items)))

    return (
        large_sets.select("set_id", "weight", F.explode("items").alias("item"))
        .join(frequent_items, "item", "left_semi")
        .groupBy("set_id", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .withColumn(
            "first_row",
            F.explode(F.sequence(F.lit(1), max_first_row, F.lit(tile_items))),
        )
        .repartition(num_partitions, "set_id", "first_row")
        .withColumn("row", explode_block_starts(F.col("first_row"), num_partitions))
        .withColumn("column", explode_block_starts(F.col("row")))
        .withColumn("left", F.slice("items", "row", tile_items))
        .withColumn("right", F.slice("items", "column", tile_items))
        .select("left", "right", "weight")
    )
