"""Row versions: the newest version of each order, upserts, changes that a
key cursor misses, and the quarantine of unfit order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.operators.cursor import batch_in_charge, covering_batches


def latest_versions(df: DataFrame, key: str = "order_id", version: str = "modified_at") -> DataFrame:
    """One row per key: the row with the largest version, all columns as stored.

    ``max_by`` over a struct of the row is an ordinary aggregate, so partial
    results are combined map-side and a key with many versions never needs
    its rows gathered in one place.  Rows equal in key and version are
    identical, which makes the pick unique.
    """
    cols = df.columns
    rest = [c for c in cols if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*rest), F.col(version)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*cols)


def upsert(current: DataFrame, changes: DataFrame, key: str = "order_id",
           version: str = "modified_at") -> DataFrame:
    """Update or insert each changed key with its newest change.

    Keys without a change keep their current row.  When a change is older
    than the current row, the newer current row stays, so applying the
    same changes again changes nothing.
    """
    newest = latest_versions(changes, key, version)
    return latest_versions(current.unionByName(newest), key, version)


def missed_changes(orders: DataFrame, load_batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order versions written after the batch covering their number committed.

    ``(order_id, modified_at, batch_id, committed_at)``, then the columns of
    ``orders`` to ``keep``.  The covering batch is the committed 'orders' batch
    whose inclusive range holds the number; among several, the latest commit
    wins, ties to the larger batch id.
    """
    batches = load_batches.where((F.col("source_table") == "orders") & (F.col("status") == "committed"))
    return (
        covering_batches(orders.select("order_id", "modified_at", *keep), batch_in_charge(batches).checkpoint(),
                         start="low", end="high", stored=True)
        .where(F.col("modified_at") > F.col("recorded_at"))
        .select("order_id", "modified_at", "batch_id", F.col("recorded_at").alias("committed_at"), *keep)
        .distinct())


def current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per order: its newest version in either table, on a tie that of ``changes``."""
    both = (orders.withColumn("__rank", F.struct("modified_at", F.lit(0)))
            .unionByName(changes.withColumn("__rank", F.struct("modified_at", F.lit(1)))))
    return latest_versions(both, version="__rank").drop("__rank")


QUARANTINE_REASONS = ("orphan_order", "orphan_product", "missing_value", "negative_quantity")


def classify_lines(order_details: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every line (repeats kept) with its first failing reason, or NULL.

    Parent existence is tested by left joins against the distinct parent
    keys, so a repeated order or product never multiplies lines.
    """
    o = orders.select(F.col("order_id").alias("__o")).distinct()
    p = products.select(F.col("product_id").alias("__p")).distinct()
    lines = order_details.select("order_id", "product_id", "unit_price", "quantity", "discount")
    j = (
        lines.join(o, lines["order_id"] == o["__o"], "left")
        .join(p, lines["product_id"] == p["__p"], "left")
    )
    reason = (
        F.when(F.col("__o").isNull(), F.lit("orphan_order"))
        .when(F.col("__p").isNull(), F.lit("orphan_product"))
        .when(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("discount").isNull(),
              F.lit("missing_value"))
        .when(F.col("quantity") < 0, F.lit("negative_quantity"))
    )
    return j.select("order_id", "product_id", "unit_price", "quantity", "discount",
                    reason.alias("reason"))
