"""The full flow: Bronze snapshots, the Silver fact, the Gold marts.

Each stage reads what the previous one wrote, so lineage is cut at every
layer and a lost executor only recomputes work of the current stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import joins, marts, quality
from saleslake.sources import lake as lk
from saleslake.sources.tables import BRONZE_NAMES, Sources, check_identifier

log = logging.getLogger(__name__)

# Declared keys of the four Bronze tables.
TABLE_KEYS = {
    "orders": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
}


def bronze_full_load(spark: SparkSession, sources: Sources, lake: lk.Lake,
                     tables: dict[str, str] | None = None) -> DataFrame:
    """Snapshot source tables unchanged into Bronze and report the counts.

    ``(table, source_rows, bronze_rows)``, where ``bronze_rows`` is counted
    by reading the written snapshot back.  Table names must be plain
    identifiers.
    """
    tables = tables or BRONZE_NAMES
    rows = []
    for source_name, bronze_name in tables.items():
        check_identifier(source_name)
        check_identifier(bronze_name)
        rows.append((bronze_name, source_name))
    # The snapshots are independent: they run as concurrent Spark jobs, so
    # the small dimension tables share the cluster with the large line
    # table instead of waiting for it.  Any failed write fails the load.
    with ThreadPoolExecutor(max_workers=max(1, min(len(rows), 4))) as pool:
        futures = [pool.submit(lk.write_snapshot, lake, bronze_name, sources.table(source_name))
                   for bronze_name, source_name in rows]
        for f in futures:
            f.result()
    parts = []
    for bronze_name, source_name in rows:
        src = sources.table(source_name).agg(F.count(F.lit(1)).alias("source_rows"))
        bronze = lk.read_snapshot(spark, lake, bronze_name).agg(F.count(F.lit(1)).alias("bronze_rows"))
        parts.append(
            src.withColumn("__k", F.lit(1)).join(bronze.withColumn("__k", F.lit(1)), "__k")
            .select(F.lit(bronze_name).alias("table"),
                    F.col("source_rows").cast("bigint"), F.col("bronze_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class SilverBuild:
    silver: DataFrame
    keys: list = field(default_factory=list)
    orphans: dict[str, int] = field(default_factory=dict)


def load_silver(lake: lk.Lake, details: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                health: bool = False, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace the whole Silver fact by the given lines, each joined in the task that writes its block."""
    width, group = lk.block_groups(lake, details)
    lk.write_silver(lake, joins.silver_lines(details, orders, customers, products, health, group), watch, width)


def bronze_to_silver(spark: SparkSession, orders: DataFrame, details: DataFrame,
                     customers: DataFrame, products: DataFrame, lake: lk.Lake,
                     report: bool = True) -> SilverBuild:
    """Build the Silver fact, replace it in the lake, report the health of its keys.

    Lines without an order or product are counted while they are written, and
    distinct line keys in the written fact, so the lines aren't read again for
    the reports.  These are side outputs: they are logged and never stop the job.
    Returns Silver as read back from the lake.
    """
    if not report:
        load_silver(lake, details, orders, customers, products)
        return SilverBuild(lk.read_silver(spark, lake))
    seen = Observation()
    counts = [F.count_if(c).alias(c) for c in joins.HEALTH_COLUMNS]
    load_silver(lake, details, orders, customers, products, True,
                lambda rows: rows.observe(seen, *counts).drop(*joins.HEALTH_COLUMNS))
    silver = lk.read_silver(spark, lake)
    tables = {"orders": orders, "order_details": silver, "customers": customers, "products": products}
    keys = [r.asDict() | ({"rows": seen.get["counted"]} if r.table == "order_details" else {}) for r in
            quality.primary_key_report({name: (df, TABLE_KEYS[name]) for name, df in tables.items()})
            .select("table", "rows", "distinct_keys").collect()]
    customers_missing = quality.foreign_key_report(
        [("orders.customer_id -> customers", orders, "customer_id", customers, "customer_id")]).first()
    orphans = {"order_details.order_id -> orders": seen.get["no_order"],
               "order_details.product_id -> products": seen.get["no_product"],
               customers_missing.relation: customers_missing.orphans}
    log.info("key health %s, orphans %s", keys, orphans)
    return SilverBuild(silver, keys, orphans)


@dataclass
class GoldBuild:
    run: str
    marts: dict[str, DataFrame]
    reconciliation: list = field(default_factory=list)
    written: dict[str, str] = field(default_factory=dict)


def silver_to_gold(spark: SparkSession, silver: DataFrame, lake: lk.Lake, run: str) -> GoldBuild:
    """Build the three marts, reconcile each with Silver, then write them.

    The marts and the Silver total come from one grouping-sets aggregate
    whose small result is cached for the reconciliation and the writes.
    If any mart does not reconcile, nothing is written and the job fails.
    """
    return write_marts(marts.build_marts(silver, persist=True), lake, run)


def write_marts(built: dict[str, DataFrame], lake: lk.Lake, run: str) -> GoldBuild:
    """Reconcile the marts with the grand total built with them, then write all three as one run.

    If any mart does not reconcile, nothing is written and the job fails.
    """
    recon = marts.reconcile(built["__total"], built)
    rows = recon.collect()
    bad = [r for r in rows if not r["ok"]]
    if bad:
        raise quality.QualityError(
            "marts do not reconcile with Silver: " + "; ".join(str(r.asDict()) for r in bad))
    written = {}
    for name in marts.MARTS:
        path = lake.gold_run(run, name)
        lk.write_replace(marts.sorted_for_write(name, built[name]), path)
        written[name] = path
    return GoldBuild(run, {m: built[m] for m in marts.MARTS}, rows, written)
