"""Which items appear together in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import fits_broadcast, join_small
from orderlens.sources.storage import freeze

# Items of one basket that meet in one group of the join.
BLOCK = 200


def item_pairs(baskets: DataFrame, basket: str, item: str, block: int = BLOCK) -> DataFrame:
    """``item_a, item_b, together``: in how many baskets two different items meet, the smaller one first.

    ``baskets`` holds each item of a basket once.  A basket with more than
    ``block`` items is cut into blocks, and each two blocks meet in a group of
    their own.  So the pairs of a very large basket are spread over many tasks,
    and a basket of usual size needs one group.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(basket))
    held = baskets.select(F.col(basket).alias("_basket"), F.col(item).alias("_item"), F.ceil(size / block).alias("_blocks"))
    held = held.withColumn("_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")))
    left = held.select("_basket", F.col("_item").alias("_a"), F.col("_block").alias("_i"),
                       F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_j"))
    right = held.select("_basket", F.col("_item").alias("_b"), F.col("_block").alias("_j"),
                        F.explode(F.sequence(F.lit(0).cast("long"), "_block")).alias("_i"))
    met = left.join(right, ["_basket", "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b")))
    pair = met.select(F.least("_a", "_b").alias("item_a"), F.greatest("_a", "_b").alias("item_b"))
    return pair.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Every pair of items that share a basket, with the baskets of each, of both, and the lift.

    The lift compares how often both meet with how often they would by chance:
    1 is chance, 2 is twice as often.  Lines without basket or item do not count,
    and an item counts once per basket.
    """
    baskets = freeze(lines.select(basket, item).where(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct())
    n = baskets.select(basket).distinct().count()
    counts = freeze(baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_n")))
    small = fits_broadcast(counts)
    pairs = item_pairs(baskets, basket, item)
    for side in ("a", "b"):
        known = counts.select(F.col(item).alias(f"item_{side}"), F.col("_n").alias(f"baskets_{side}"))
        pairs = join_small(pairs, known, [f"item_{side}"], how="inner", small_ok=small)
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select("item_a", "item_b", "baskets_a", "baskets_b", "together", (F.col("together").cast("double") * n / chance).alias("lift"))
