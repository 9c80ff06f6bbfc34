"""Item co-occurrence counts and frequent itemset mining.

Baskets are arrays of distinct items. Identical baskets are processed once, weighted by their count.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from lectern.operators.joins import broadcast_if_small
from lectern.session import interim_tables, materialize, shuffle_partitions


def _count_distinct_baskets(baskets: DataFrame, items_col: str) -> DataFrame:
    """Return each distinct basket as the sorted array `rest`, with its count as `baskets`."""
    return baskets.groupBy(sort_array(items_col).alias("rest")).agg(
        count("*").alias("baskets")
    )


def _explode_items(weighted_baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per `item`, keeping only the subsequent items in `rest`."""
    exploded = weighted_baskets.select("*", posexplode("rest").alias("place", "item"))
    return exploded.withColumn(
        "rest", F.slice("rest", col("place") + 2, size("rest"))
    ).drop("place")


def count_item_pairs(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the baskets containing both `item_a` and `item_b`, for each co-occurring pair with item_a <= item_b.

    Pairs are aggregated map-side, so only each task's partial sums are shuffled.
    """
    item_b = explode(array_prepend("rest", col("item"))).alias("item_b")
    pairs = _explode_items(_count_distinct_baskets(baskets, items_col)).select(
        col("item").alias("item_a"), item_b, "baskets"
    )
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_baskets: int
) -> DataFrame:
    """Find the itemsets in at least `min_baskets` baskets, as sorted `items` with support count `baskets`.

    Each iteration extends only the frequent itemsets, by one item. There is one row per itemset and
    distinct basket, so work is partitioned by basket and popular items do not cause skew.
    """
    spark, frequent_levels = baskets.sparkSession, []
    prefixes = _count_distinct_baskets(baskets, items_col).withColumn(
        "items", F.slice("rest", 1, 0)
    )
    with interim_tables(spark) as store:
        while not frequent_levels or not frequent_levels[-1].isEmpty():
            repartitioned = store(prefixes).repartition(
                shuffle_partitions(spark), "items", "rest"
            )
            candidates = _explode_items(repartitioned).withColumn(
                "items", array_append("items", col("item"))
            )
            support_counts = candidates.groupBy("items").agg(
                F.sum("baskets").alias("baskets")
            )
            frequent_levels.append(
                store(support_counts.filter(col("baskets") >= min_baskets))
            )
            extendable = candidates.filter(size("rest") > 0).join(
                broadcast_if_small(frequent_levels[-1]), "items", "left_semi"
            )
            prefixes = extendable.groupBy("items", "rest").agg(
                F.sum("baskets").alias("baskets")
            )
        return materialize(reduce(DataFrame.union, frequent_levels))
