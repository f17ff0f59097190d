"""Frequent itemset mining with exact support counts.

The input is a table of distinct (basket, item) rows. Items come from a catalog, so basket size is
bounded by the catalog size regardless of log volume. Three optimisations limit the work: candidates
are generated only from frequent subsets, identical baskets are deduplicated and weighted, and
large baskets are split across several tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import skew_join
from logloom.sources.scratch import write_scratch

# Number of basket items that a single row pairs with the items that follow them.
_ITEMS_PER_CHUNK = 32


def count_item_support(basket_items: DataFrame) -> DataFrame:
    """Return (item, baskets) with the number of baskets containing each item."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def mine_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return (items, baskets) for every sorted frequent itemset of size 2 to ``max_size``.

    ``min_baskets`` is the minimum support. Itemsets are built level by level because FPGrowth
    has no size limit and would enumerate all subsets of any large frequent basket.
    """
    if min_baskets > 1:
        frequent_items = count_item_support(basket_items).filter(
            F.col("baskets") >= min_baskets
        )
        basket_items = skew_join(basket_items, frequent_items, "item", "semi")
    empty_prefix = F.slice(F.array("item"), 1, 0)
    basket_items = basket_items.select(
        "basket", empty_prefix.alias("prefix"), "item", F.lit(1).alias("weight")
    )

    levels = []
    for size in range(2, max_size + 1):
        candidates = _generate_candidates(basket_items)
        support_counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("baskets")
        )
        frequent = support_counts.filter(F.col("baskets") >= min_baskets)
        if size < max_size:
            frequent, _ = write_scratch(frequent)
            basket_items, _ = write_scratch(
                candidates.join(frequent, ["prefix", "item"], "semi")
            )
        levels.append(
            frequent.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
    return reduce(DataFrame.unionByName, levels)


def _generate_candidates(basket_items: DataFrame) -> DataFrame:
    """Build size k+1 candidates from a basket's k-itemsets that differ only in their last item."""
    prefix_groups = (
        basket_items.groupBy("basket", "prefix", "weight")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("prefix", "items")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
    )
    chunk_starts = f"explode(sequence(1, size(items) - 1, {_ITEMS_PER_CHUNK})) AS start"
    # These rows are small until exploded, so their partitions must not be coalesced by size.
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    chunks = prefix_groups.selectExpr("*", chunk_starts).repartition(
        num_partitions, "basket", "prefix", "start"
    )
    chunk_items = (
        f"posexplode(slice(items, start, {_ITEMS_PER_CHUNK})) AS (offset, head)"
    )
    return chunks.selectExpr("*", chunk_items).selectExpr(
        "basket",
        "array_append(prefix, head) AS prefix",
        "explode(slice(items, start + offset + 1, size(items))) AS item",
        "weight",
    )
