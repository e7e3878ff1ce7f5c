"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import checkpoint_root


def items_together(lines: DataFrame, basket: str, item: str, least: int = 2) -> DataFrame:
    """Pairs of items that at least ``least`` baskets hold, and how much more often than by chance.

    ``(item_a, item_b, together, baskets_a, baskets_b, lift)`` with the smaller
    item first.  A basket's repeated items count once.  Items in fewer than
    ``least`` baskets can't be in such a pair and leave before pairs are formed;
    pairs are counted where they are formed, before the shuffle.
    """
    checkpoint_root(lines.sparkSession)
    held = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct().checkpoint()
    baskets = held.select("basket").distinct().count()
    counts = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    frequent = held.join(counts, "item", "left_semi")
    pairs = (
        frequent.withColumnRenamed("item", "item_a").join(frequent.withColumnRenamed("item", "item_b"), "basket")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= least))
    lift = F.col("together").cast("double") * baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(counts.toDF("item_a", "baskets_a"), "item_a").join(counts.toDF("item_b", "baskets_b"), "item_b")
            .select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")))
