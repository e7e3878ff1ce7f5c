"""Full-load jobs, sinks and scans, each run against a lake of its own.

Every job creates a fresh lake folder under the session's shared
checkpoint folder, runs the flow there and returns what a reader of the
lake then sees, so reruns and replacements are observable.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.money import sum_amounts
from saleslake.jobs.reports import flat_sales_rows
from saleslake.jobs.sql import SILVER_CTE
from saleslake.operators import joins, marts
from saleslake.operators.cursor import read_cursor
from saleslake.operators.relational import _union_all
from saleslake.operators.versions import classify_lines
from saleslake.plans import full_load, publish
from saleslake.session import new_run_folder
from saleslake.sources import lake as lk
from saleslake.sources.tables import BRONZE_NAMES, Sources, check_identifier


def _lake(spark: SparkSession, purpose: str) -> lk.Lake:
    return lk.Lake(new_run_folder(spark, purpose))


def _bronze_sources(spark: SparkSession, lake: lk.Lake) -> dict[str, DataFrame]:
    return {b: lk.read_snapshot(spark, lake, b) for b in BRONZE_NAMES.values()}


def bronze_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the four source tables into Bronze; rows read and written."""
    lake = _lake(spark, "bronze-full-load")
    return full_load.bronze_full_load(spark, Sources(spark, source_dir), lake)


# A snapshot holds exactly the source table's rows, however often it is landed.
BRONZE_SNAPSHOT_SINK_SQL = "SELECT * FROM customers"


def bronze_snapshot_sink(spark: SparkSession, source_dir: str, table: str = "customers") -> DataFrame:
    """Land one table twice under its Bronze name and read the snapshot back."""
    lake = _lake(spark, "bronze-snapshot")
    df = Sources(spark, source_dir).table(check_identifier(table))
    name = BRONZE_NAMES.get(table, table)
    lk.write_snapshot(lake, name, df)
    lk.write_snapshot(lake, name, df)
    return lk.read_snapshot(spark, lake, name)


# A Bronze table read back by name equals the source table it snapshots.
BRONZE_TABLE_SCAN_SQL = "SELECT * FROM customers"


def bronze_table_scan(spark: SparkSession, source_dir: str, table: str = "customers") -> DataFrame:
    """Read one Bronze table, as the full load wrote it, by name."""
    lake = _lake(spark, "bronze-scan")
    full_load.bronze_full_load(spark, Sources(spark, source_dir), lake,
                               {table: BRONZE_NAMES.get(table, table)})
    return lk.read_snapshot(spark, lake, BRONZE_NAMES.get(table, table))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table at the source, in the written Bronze snapshot, and on a fresh read.

    The ``bronze`` layer counts the rows the write committed (observed
    while writing); ``read`` counts a new scan of the snapshot.
    """
    from pyspark.sql.observation import Observation

    src = Sources(spark, source_dir)
    lake = _lake(spark, "row-counts")
    parts = []
    for source_name, bronze_name in BRONZE_NAMES.items():
        obs = Observation(f"written_{bronze_name}")
        source_rows = src.table(source_name).count()
        observed = src.table(source_name).observe(obs, F.count(F.lit(1)).alias("rows"))
        lk.write_snapshot(lake, bronze_name, observed)
        written = obs.get["rows"]
        read = lk.read_snapshot(spark, lake, bronze_name).count()
        for layer, n in (("source", source_rows), ("bronze", written), ("read", read)):
            parts.append((bronze_name, layer, int(n), int(n) == int(source_rows)))
    return spark.createDataFrame(parts, "table string, layer string, rows bigint, ok boolean")


def bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Silver build from Bronze snapshots; returns Silver as written."""
    lake = _lake(spark, "bronze-to-silver")
    src = Sources(spark, source_dir)
    build = full_load.bronze_to_silver(spark, src.orders, src.order_details, src.customers,
                                       src.products, lake)
    return build.silver.select(*joins.SILVER_COLUMNS)


def silver_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write Silver twice; what a reader then sees: rows and exact total.

    The rows are built once: the second write takes them from the first.
    """
    lake = _lake(spark, "silver-sink")
    src = Sources(spark, source_dir)
    full_load.load_silver(lake, src.order_details, src.orders, src.customers, src.products)
    lk.rewrite_silver(spark, lake)
    back = lk.read_silver(spark, lake)
    return back.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                    sum_amounts("line_total").alias("total"))


def _silver_in_lake(spark: SparkSession, source_dir: str, lake: lk.Lake) -> DataFrame:
    src = Sources(spark, source_dir)
    return full_load.bronze_to_silver(spark, src.orders, src.order_details, src.customers,
                                      src.products, lake, report=False).silver


def silver_key_block_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact sales and the order-number span of each stored Silver block.

    Silver is stored in blocks of order numbers so that a merge rewrites
    only the blocks it touches; this report, read from the written fact,
    shows how the blocks grow and whether one holds a disproportionate
    share of the lines.  The grouping runs on the stored block column:
    one small partial row per block and task reaches the shuffle.
    """
    lake = _lake(spark, "silver-blocks")
    _silver_in_lake(spark, source_dir, lake)
    stored = lk.read_silver_blocks(spark, lake)
    return stored.groupBy(F.col("key_block").cast("bigint").alias("key_block")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        sum_amounts("line_total").alias("total_sales"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )


# Blocks of 100000 order numbers, as the lake stores Silver by default.
SILVER_KEY_BLOCK_SIZES_SQL = "WITH " + SILVER_CTE + """
SELECT CAST(floor(order_id / 100000) AS BIGINT) AS key_block, count(*) AS rows,
       CAST(round(sum(line_cents), 2) AS DOUBLE) AS total_sales,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM silver GROUP BY 1
"""


def silver_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, reconcile and write the three marts; the reconciliation report."""
    lake = _lake(spark, "silver-to-gold")
    silver = _silver_in_lake(spark, source_dir, lake)
    gold = full_load.silver_to_gold(spark, silver, lake, publish.new_run_id())
    return spark.createDataFrame(
        [tuple(r) for r in gold.reconciliation],
        "mart string, mart_rows bigint, silver_total double, gold_total double, ok boolean")


def gold_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each mart twice into its folder; rows read back per mart."""
    lake = _lake(spark, "gold-sink")
    silver = _silver_in_lake(spark, source_dir, lake)
    run = publish.new_run_id()
    full_load.silver_to_gold(spark, silver, lake, run)
    gold = full_load.silver_to_gold(spark, silver, lake, run)
    parts = [lk.read_parquet(spark, gold.written[m]).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(m).alias("mart"), "rows") for m in marts.MARTS]
    return _union_all(parts)


def gold_refresh_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Gold from Silver, gate and audit it, publish all marts or none."""
    lake = _lake(spark, "gold-refresh")
    silver = _silver_in_lake(spark, source_dir, lake)
    return publish.gold_refresh_publish(spark, silver, lake)


def published_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """What readers find published after a refresh, next to the Silver total.

    An earlier publication holds the marts of the orders up to the committed
    cursor.  The refresh replaces it only if all its checks pass.
    """
    lake = _lake(spark, "published-totals")
    silver = _silver_in_lake(spark, source_dir, lake)
    cursor = read_cursor(Sources(spark, source_dir).load_batches)
    earlier = silver.where(F.lit(False) if cursor is None else F.col("order_id") <= cursor)
    full_load.silver_to_gold(spark, earlier, lake, "earlier")
    lk.switch_current(spark, lake, replace(lk.read_current(spark, lake), marts=dict.fromkeys(marts.MARTS, "earlier")))
    publish.gold_refresh_publish(spark, silver, lake)
    return publish.published_totals(spark, silver, lake)


def versioned_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the marts as a new version and make it current only if all pass."""
    lake = _lake(spark, "versioned-publish")
    silver = _silver_in_lake(spark, source_dir, lake)
    return publish.publish_version(spark, silver, lake)


STAGES = ("bronze_full_load", "bronze_to_silver", "silver_to_gold", "gold_quality_gate",
          "audit_dataset_files", "publish")


def lake_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled full flow, one status row per stage."""
    lake = _lake(spark, "full-refresh")
    src = Sources(spark, source_dir)
    status: dict[str, str] = {}
    full_load.bronze_full_load(spark, src, lake)
    status["bronze_full_load"] = "passed"
    b = _bronze_sources(spark, lake)
    silver = full_load.bronze_to_silver(spark, b["orders"], b["order_details"], b["customers"],
                                        b["products"], lake).silver
    status["bronze_to_silver"] = "passed"
    checks = publish.build_and_check(spark, marts.build_marts(silver, persist=True), lake)
    status["silver_to_gold"] = "passed" if all(checks.reconciled.values()) else "failed"
    status["gold_quality_gate"] = "passed" if all(checks.gate_passed.values()) else "failed"
    status["audit_dataset_files"] = "passed" if all(checks.audit_ok.values()) else "failed"
    rows, failed = [], False
    for i, stage in enumerate(STAGES, start=1):
        if failed:
            rows.append((i, stage, "skipped"))
            continue
        if stage == "publish":
            s = "passed" if publish.publish_marts(spark, lake, checks) else "failed"
        else:
            s = status[stage]
        rows.append((i, stage, s))
        failed = s == "failed"
    return spark.createDataFrame(rows, "position int, stage string, status string")


def flat_sales_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat line-level extract, column-checked and written as one dataset."""
    lake = _lake(spark, "flat-sales")
    path = f"{lake.root}/flat/sales"
    lk.write_replace(flat_sales_rows(Sources(spark, source_dir)), path)
    return lk.read_parquet(spark, path)


def flat_parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flat rows twice to one folder and read them back."""
    lake = _lake(spark, "flat-sink")
    path = f"{lake.root}/flat/sales"
    rows = flat_sales_rows(Sources(spark, source_dir))
    lk.write_replace(rows, path)
    lk.write_replace(rows, path)
    return lk.read_parquet(spark, path)


def order_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Silver from the fit order lines; the others, as quarantined, with their first failing reason."""
    src = Sources(spark, source_dir)
    lake = _lake(spark, "quarantine")
    split_lines(src, lake)
    return lk.read_parquet(spark, f"{lake.root}/order_lines/fit=false")


def split_lines(src: Sources, lake: lk.Lake) -> None:
    """Write fit and unfit order lines apart in one pass, then replace Silver by the fit ones."""
    spark = src.spark
    path = f"{lake.root}/order_lines"
    classified = classify_lines(src.order_details, src.orders, src.products)
    classified.withColumn("fit", F.col("reason").isNull()).write.mode("overwrite").partitionBy("fit").parquet(path)
    for fit in ("true", "false"):  # a side without lines is still a readable table
        if f"fit={fit}" not in lk.list_names(spark, path):
            lk.write_replace(classified.limit(0), f"{path}/fit={fit}")
    lines = lk.read_parquet(spark, f"{path}/fit=true")
    full_load.load_silver(lake, lines, src.orders, src.customers, src.products)


ORDER_LINE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
    CASE WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = d.order_id) THEN 'orphan_order'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) THEN 'orphan_product'
         WHEN d.quantity IS NULL OR d.unit_price IS NULL OR d.discount IS NULL THEN 'missing_value'
         WHEN d.quantity < 0 THEN 'negative_quantity' END AS reason
  FROM order_details d) WHERE reason IS NOT NULL
"""
