"""Incremental-load jobs: batches above the committed cursor, their checks,
the Silver candidate and merge, one cycle, and a bounded catch-up.

The control log comes from the source folder's ``load_batches`` table; jobs
that advance the cursor copy it into their own lake first and append to
that copy, leaving the source untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.jobs.sql import LINE_CENTS_SQL, SILVER_CTE
from saleslake.operators import joins
from saleslake.operators import versions as ver
from saleslake.operators.cursor import (
    between,
    bounded_batches,
    chosen_batch,
    covering_batches,
    in_range,
    next_batch,
    read_cursor,
)
from saleslake.operators.marts import MARTS
from saleslake.operators.relational import join_keys
from saleslake.plans import incremental as inc
from saleslake.plans import full_load, publish
from saleslake.session import new_run_folder
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources

log = logging.getLogger(__name__)

REPORT_SCHEMA = ("batch_id string, start_key bigint, end_key bigint, order_rows bigint, "
                 "line_rows bigint, orders_without_lines bigint, lines_without_order bigint, "
                 "passed boolean")


#: Lines in a block of Silver, on average and at least, for jobs that restate orders all over it.
BLOCK_LINES = 100_000


def _lake(spark: SparkSession, purpose: str, block_lines: int = 0) -> lk.Lake:
    return lk.Lake(new_run_folder(spark, purpose), block_lines=block_lines)


def bronze_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and land the batch above the cursor; the completeness report.

    The cursor is not moved.  A failing batch is reported (and its
    offending ids written) but not landed.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "bronze-incremental")
    landed = inc.land_batch(spark, src.orders, src.order_details, src.load_batches, lake,
                            raise_on_failure=False)
    if landed is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return landed.report


def bronze_batch_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the next batch of orders and lines (twice), rows read back per table."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "bronze-batch-sink")
    batch = next_batch(src.orders, read_cursor(src.load_batches))
    if batch is None:
        raise ValueError("empty batch: no order above the committed cursor")
    bo, bl = inc.batch_parts(src.orders, src.order_details, batch)
    out = []
    for table, df in (("orders", bo), ("order_details", bl)):
        lk.write_batch(lake, table, batch.batch_id, df)
        lk.write_batch(lake, table, batch.batch_id, df)
        n = lk.read_batch(spark, lake, table, batch.start_key, batch.end_key).count()
        out.append((table, batch.batch_id, n))
    return spark.createDataFrame(out, "source_table string, batch_id string, rows bigint")


def _latest_committed_orders_range(load_batches: DataFrame) -> tuple[int, int] | None:
    row = load_batches.where((F.col("source_table") == "orders") & (F.col("status") == "committed")).agg(
        F.max_by(F.struct("start_key", "end_key"), F.struct("end_key", "recorded_at")).alias("b")).first()
    if row["b"] is None:
        return None
    return int(row["b"]["start_key"]), int(row["b"]["end_key"])


def bronze_batch_scan(spark: SparkSession, source_dir: str, start: int | None = None,
                      end: int | None = None) -> DataFrame:
    """Land order numbers ``start`` to ``end``, or the latest committed range, and read the batch back by its range."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "bronze-batch-scan")
    rng = (start, end) if start is not None else _latest_committed_orders_range(src.load_batches)
    schema = ("source_table string, rows bigint, distinct_order_ids bigint, min_order_id bigint, "
              "max_order_id bigint")
    if rng is None:
        return spark.createDataFrame([], schema)
    start, end = rng
    parts = []
    for table, df in (("orders", src.orders), ("order_details", src.order_details)):
        part = between(df, start, end)
        if not part.isEmpty():
            lk.write_batch(lake, table, f"{start}_{end}", part)
            scanned = lk.read_batch(spark, lake, table, start, end)
        else:
            scanned = part
        parts.append(scanned.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("order_id").cast("bigint").alias("distinct_order_ids"),
            F.min("order_id").alias("min_order_id"), F.max("order_id").alias("max_order_id"),
        ).select(F.lit(table).alias("source_table"), "*"))
    return parts[0].unionByName(parts[1])


def silver_incremental_load(spark: SparkSession, source_dir: str, start: int | None = None,
                            end: int | None = None) -> DataFrame:
    """Check a batch's range and names; write its unrounded candidate.

    The batch has order numbers ``start`` to ``end``, or is the next one.

    A failing check returns no rows and writes nothing.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "silver-incremental")
    batch = chosen_batch(src.orders, src.load_batches, start, end)
    empty = joins.batch_silver_lines(src.orders.where(F.lit(False)), src.order_details.where(F.lit(False)),
                                     src.customers, src.products)
    if batch is None:
        return empty
    bo = between(src.orders, batch.start_key, batch.end_key)
    bl = between(src.order_details, batch.start_key, batch.end_key)
    out = inc.silver_candidate(spark, bo, bl, src.customers, src.products, lake,
                               batch.start_key, batch.end_key, raise_on_failure=False)
    return empty if out is None else out


def silver_batch_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each committed orders batch's candidate to its own folder.

    The batch with the largest end is written a second time; each folder
    keeps only its own rows.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "silver-batch-sink")
    bounds = (src.load_batches.where((F.col("source_table") == "orders") & (F.col("status") == "committed"))
              .groupBy("batch_id").agg(F.min("start_key").alias("start_key"),
                                       F.max("end_key").alias("end_key"))
              .checkpoint(eager=True))
    last = bounds.orderBy(F.desc("end_key"), F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], "batch_id string, rows bigint")
    # Rows of every batch come from one join: each order is tagged with every
    # batch range that covers it, and its lines, which have the same order
    # number, follow it there.  So overlapping batches each keep their own rows.
    # The rows are brought together by batch before one partitioned write, which
    # gives each batch its own folder with few files.
    orders = covering_batches(src.orders, bounds).drop("start_key", "end_key")
    rows = joins.batch_silver_lines(orders, src.order_details, src.customers, src.products, tag="batch_id")
    root = f"{lake.root}/silver_batches"
    rows.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(root)
    again = joins.batch_silver_lines(*[between(t, last["start_key"], last["end_key"])
                                       for t in (src.orders, src.order_details)], src.customers, src.products)
    again.withColumn("batch_id", F.lit(last["batch_id"])).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root)
    back = spark.read.schema(rows.schema).parquet(root)
    counted = back.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return bounds.select("batch_id").join(counted, "batch_id", "left").select(
        "batch_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def silver_batch_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver up to the cursor, merged with the batch up to the newest order."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "silver-merge")
    _load_to_cursor(src, lake)
    _merge_next_batch(src, lake)
    return lk.read_silver(spark, lake).select(*joins.SILVER_COLUMNS)


def _load_to_cursor(src: Sources, lake: lk.Lake) -> None:
    """Silver as the committed batches left it."""
    w = read_cursor(src.load_batches)
    if w is not None:
        full_load.load_silver(lake, src.order_details.where(F.col("order_id") <= F.lit(w)),
                              src.orders.where(F.col("order_id") <= F.lit(w)), src.customers, src.products)


def _merge_next_batch(src: Sources, lake: lk.Lake) -> None:
    spark, w = src.spark, read_cursor(src.load_batches)
    batch = next_batch(src.orders, w)
    if batch is not None:
        batch_rows = joins.silver_lines(in_range(src.order_details, w, batch.end_key), src.orders,
                                        src.customers, src.products)
        inc.merge_range(spark, lake, batch_rows, w, batch.end_key)


def incremental_equals_full(spark: SparkSession, source_dir: str, max_ids: int = 5000) -> DataFrame:
    """Silver caught up batch by batch, compared row for row with a full rebuild.

    Silver is first loaded up to the committed cursor; then every step of
    ``max_ids`` order ids above it is merged on its own, in key order, by
    the same range replacement the incremental cycle uses.  The result is
    compared with the full Silver build as multisets (every distinct row
    counted on both sides), so a lost, doubled or changed line shows up.  Lines whose order number lies above the newest order are
    never reached by a key cursor and count as only in the full build.

    One row: ``batches, full_rows, incremental_rows, only_in_full,
    only_in_incremental, equal``.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "incremental-vs-full")
    w = read_cursor(src.load_batches)
    full = joins.silver_lines(src.order_details, src.orders, src.customers, src.products)
    if w is not None:
        lk.write_silver(lake, full.where(F.col("order_id") <= F.lit(w)))
    # One small row per step; the merges are sequential by nature, each
    # rewriting only the key blocks its range touches.
    steps = bounded_batches(src.orders, w, max_ids).orderBy("step").select("end_key").collect()
    low = w
    if steps:
        rows = inc.stored_rows(lake, joins.silver_lines(in_range(src.order_details, w, steps[-1]["end_key"]), src.orders,
                                                        src.customers, src.products))
    for row in steps:
        inc.merge_range(spark, lake, rows, low, row["end_key"])
        low = row["end_key"]
    cols = list(joins.SILVER_COLUMNS)
    built = lk.read_silver(spark, lake).select(*cols)
    # Both sides are counted per distinct row in one aggregation: a single
    # scan of each and one shuffle, with repeated rows combined map-side.
    tagged = (full.select(*cols, F.lit(1).alias("__f"), F.lit(0).alias("__b"))
              .unionByName(built.select(*cols, F.lit(0).alias("__f"), F.lit(1).alias("__b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__f").alias("f"), F.sum("__b").alias("b"))
    return per_row.agg(
        F.lit(len(steps)).cast("bigint").alias("batches"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("full_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("incremental_rows"),
        F.coalesce(F.sum(F.greatest(F.col("f") - F.col("b"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_full"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("f"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_incremental"),
    ).withColumn("equal", (F.col("only_in_full") == 0) & (F.col("only_in_incremental") == 0))


def incremental_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cycle against a lake holding Silver up to the committed cursor."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "incremental-cycle")
    src.load_batches.write.mode("overwrite").parquet(lake.control)
    w = read_cursor(inc.read_control(spark, lake))
    if w is not None:
        _load_to_cursor(src, lake)
    result = run_cycle(spark, src, lake)
    return spark.createDataFrame(
        [result], "previous_cursor bigint, batch_id string, start_key bigint, end_key bigint, "
                  "passed boolean, new_cursor bigint")


def run_cycle(spark: SparkSession, src: Sources, lake: lk.Lake) -> tuple:
    """Refresh dimensions, land, check, merge, publish, then commit the cursor.

    The merged Silver and the marts built from it are written beside the
    current ones, and readers see both from one step on.  A failure before it
    changes neither Silver, the published marts nor the cursor; a stop between it
    and the cursor's commit makes the next cycle merge the same range again.
    Marts that fail their gate or audit are withheld: the earlier ones stay
    published while Silver moves on.  Nothing is written when no order is new.
    """
    control = inc.read_control(spark, lake)
    w = read_cursor(control)
    if next_batch(src.orders, w) is None:
        return (w, None, None, None, True, w)
    lk.write_snapshot(lake, "customers", src.customers)
    lk.write_snapshot(lake, "products", src.products)
    customers = lk.read_snapshot(spark, lake, "customers")
    products = lk.read_snapshot(spark, lake, "products")
    landed = inc.land_batch(spark, src.orders, src.order_details, control, lake, raise_on_failure=False)
    b = landed.batch
    if not landed.passed:
        return (w, b.batch_id, b.start_key, b.end_key, False, w)
    bo = lk.read_batch(spark, lake, "orders", b.start_key, b.end_key)
    bl = lk.read_batch(spark, lake, "order_details", b.start_key, b.end_key)
    cand = inc.silver_candidate(spark, bo, bl, customers, products, lake, b.start_key, b.end_key,
                                raise_on_failure=False)
    if cand is None:
        return (w, b.batch_id, b.start_key, b.end_key, False, w)
    rows = joins.silver_lines(bl, src.orders, customers, products)
    new = publish.with_sums(spark, lake, inc.merged_blocks(
        spark, lake, lk.read_current(spark, lake), rows, w, b.end_key))
    checks = publish.build_and_check(spark, publish.marts_of(spark, lake, new), lake)
    if checks.all_passed:
        new = replace(new, marts=dict.fromkeys(MARTS, checks.run))
    else:
        log.warning("batch %s: the marts of run %s failed their checks and are withheld", b.batch_id, checks.run)
    lk.switch_current(spark, lake, new)
    inc.append_commit(spark, lake, b)
    return (w, b.batch_id, b.start_key, b.end_key, True, b.end_key)


def incremental_catch_up(spark: SparkSession, source_dir: str, max_ids: int = 5000) -> DataFrame:
    """Bounded steps above the cursor until the newest order or the first failure."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "catch-up")
    src.load_batches.write.mode("overwrite").parquet(lake.control)
    return inc.catch_up(spark, src.orders, src.order_details, src.customers, src.products, lake, max_ids)


def bronze_orders_upsert(spark: SparkSession, source_dir: str,
                         t: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Upsert the changes written after ``t`` into a Bronze orders snapshot, twice."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "orders-upsert")
    orders = src.orders
    snapshot = ver.latest_versions(orders.where(F.col("modified_at") <= F.lit(t)))
    lk.write_snapshot(lake, "orders", snapshot)
    changes = orders.where(F.col("modified_at") > F.lit(t))
    for _ in range(2):
        current = lk.read_snapshot(spark, lake, "orders")
        merged = ver.upsert(current, changes).checkpoint(eager=True)
        lk.write_snapshot(lake, "orders", merged)
    return lk.read_snapshot(spark, lake, "orders").select(*orders.columns)


def missed_changes_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate Silver for orders changed after their batch was committed; their new rows.

    Each line of such an order takes customer, employee and date from the order's
    newest version.  The marts are built again from the restated Silver.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "repair", BLOCK_LINES)
    full_load.load_silver(lake, src.order_details, src.orders, src.customers, src.products)
    restated = _repair_missed_changes(src, lake)
    publish.gold_refresh_publish(spark, lk.read_silver(spark, lake), lake)
    return restated.select(*joins.SILVER_COLUMNS)


def _repair_missed_changes(src: Sources, lake: lk.Lake) -> DataFrame:
    """Restate the orders that changed after their batch was committed; returns their new Silver rows."""
    columns = ["order_id", "customer_id", "employee_id", "order_date", "modified_at"]
    versions = [t.select(*columns) for t in (src.orders, src.table("order_changes"))]
    # An order's newest version was missed if any was.  So the missed versions, found in one
    # pass over all, are enough to pick it from.
    tagged = [v.withColumn("source", F.lit(k)) for k, v in enumerate(versions)]
    missed = ver.missed_changes(tagged[0].unionByName(tagged[1]), src.load_batches,
                                keep=["customer_id", "employee_id", "order_date", "source"]).checkpoint()
    changed = ver.current_orders(*[missed.where(F.col("source") == k).select(*columns) for k in (0, 1)]).checkpoint()
    lines = join_keys(src.order_details, changed, "order_id", "left_semi")
    return inc.restate_orders(src.spark, lake, changed,
                              joins.silver_lines(lines, changed, src.customers, src.products))


def gold_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published marts after Silver gained a batch and orders were restated.

    The first refresh reads Silver.  Later ones add up what the changes added and removed,
    and each publishes all three marts or none.  Returns the rows of the marts in one table.
    """
    src = Sources(spark, source_dir)
    lake = _lake(spark, "gold-incremental", BLOCK_LINES)
    _load_to_cursor(src, lake)
    publish.refresh_marts(spark, lake)
    _merge_next_batch(src, lake)
    publish.refresh_marts(spark, lake)
    _repair_missed_changes(src, lake)
    publish.refresh_marts(spark, lake)
    return publish.all_marts(spark, lake)


MISSED_CHANGES_REPAIR_SQL = f"""
WITH v AS (SELECT *, 0 AS later FROM sales_orders UNION ALL SELECT *, 1 FROM order_changes),
o AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, later DESC) = 1),
b AS (SELECT o.order_id, arg_max(recorded_at, (recorded_at, batch_id)) AS committed_at
      FROM o JOIN load_batches l ON o.order_id BETWEEN start_key AND end_key
      WHERE source_table = 'orders' AND status = 'committed' GROUP BY 1)
SELECT d.order_id, d.product_id, o.customer_id, o.employee_id, o.order_date, c.company_name AS customer_name,
       c.country AS customer_country, p.product_name, p.category_id, p.supplier_id, d.quantity, d.unit_price,
       d.discount, CAST({LINE_CENTS_SQL} AS DOUBLE) AS line_total
FROM order_details d
JOIN o ON d.order_id = o.order_id
JOIN b ON b.order_id = o.order_id AND o.modified_at > b.committed_at
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON d.product_id = p.product_id
"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH fixed AS ({MISSED_CHANGES_REPAIR_SQL}), {SILVER_CTE},
now AS (
  SELECT customer_country, order_date, product_id, product_name, quantity, CAST(line_total AS DECIMAL(38,2)) AS cents
  FROM (SELECT * FROM fixed UNION ALL
        SELECT * EXCLUDE line_cents FROM silver
        WHERE order_id <= (SELECT max(order_id) FROM sales_orders)
          AND order_id NOT IN (SELECT order_id FROM fixed)))
SELECT 'sales_by_country' AS mart, customer_country, NULL AS year, NULL AS month, NULL AS product_id,
       NULL AS product_name, NULL AS units_sold, CAST(sum(cents) AS DOUBLE) AS total_sales
FROM now GROUP BY customer_country
UNION ALL
SELECT 'sales_by_month', NULL, year(order_date), month(order_date), NULL, NULL, NULL, CAST(sum(cents) AS DOUBLE)
FROM now GROUP BY year(order_date), month(order_date)
UNION ALL
SELECT 'sales_by_product', NULL, NULL, NULL, product_id, product_name, CAST(sum(quantity) AS BIGINT),
       CAST(sum(cents) AS DOUBLE)
FROM now GROUP BY product_id, product_name
"""
