"""Jobs that compare, explain and profile the order system's data.

Each takes the session and the source folder.  The SQL beside a job states its
result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.jobs.sql import LINE_CENTS_SQL
from saleslake.operators import baskets, content, history, matching, profiles
from saleslake.plans import star_export
from saleslake.session import new_run_folder
from saleslake.sources.lake import Lake
from saleslake.sources.tables import Sources

LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")


def sales_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country sales at each month's end, by the customer that an order had then."""
    src = Sources(spark, source_dir)
    return history.country_sales_as_known(src.orders, src.table("order_changes"), src.order_details, src.customers)


SALES_AS_KNOWN_SQL = f"""
WITH v AS (
  SELECT order_id, customer_id, modified_at, 0 AS later FROM sales_orders
  UNION ALL SELECT order_id, customer_id, modified_at, 1 FROM order_changes),
days AS (SELECT DISTINCT last_day(CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM v),
known AS (
  SELECT as_of, order_id, customer_id
  FROM v JOIN days ON CAST(modified_at AT TIME ZONE 'UTC' AS DATE) <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY modified_at DESC, later DESC) = 1)
SELECT as_of, c.country AS customer_country, count(*) AS lines, CAST(sum({LINE_CENTS_SQL}) AS DOUBLE) AS total_sales
FROM known k JOIN order_details d ON d.order_id = k.order_id LEFT JOIN customers c ON c.customer_id = k.customer_id
GROUP BY as_of, c.country
"""


def bronze_content_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that landed in Bronze another number of times than the source holds them."""
    src = Sources(spark, source_dir)
    return content.content_differences(
        src.order_details, src.table("order_line_arrivals"), "order_id", LINE_COLUMNS
    ).withColumnRenamed("copy_rows", "bronze_rows")


BRONZE_CONTENT_RECONCILIATION_SQL = """
WITH both_sides AS (
  SELECT order_id, product_id, unit_price, quantity, discount, 1 AS source, 0 AS bronze FROM order_details
  WHERE order_id BETWEEN (SELECT min(order_id) FROM order_line_arrivals)
                     AND (SELECT max(order_id) FROM order_line_arrivals)
  UNION ALL
  SELECT order_id, product_id, unit_price, quantity, discount, 0, 1 FROM order_line_arrivals)
SELECT order_id, product_id, unit_price, quantity, discount,
       CAST(sum(source) AS BIGINT) AS source_rows, CAST(sum(bronze) AS BIGINT) AS bronze_rows
FROM both_sides GROUP BY ALL HAVING sum(source) <> sum(bronze)
"""


def orphan_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer id of an order that no customer has: the customers probably meant."""
    src = Sources(spark, source_dir)
    ids = src.customers.select("customer_id")
    orphans = (src.orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.count_distinct("order_id").alias("orders")).join(ids.hint("merge"), "customer_id", "left_anti"))
    return matching.nearest_ids(orphans, ids).join(
        orphans.withColumnRenamed("customer_id", "orphan_id"), "orphan_id").select(
        "orphan_id", "candidate_id", "distance", "orders")


ORPHAN_CUSTOMER_MATCHES_SQL = """
WITH o AS (
  SELECT customer_id AS orphan_id, lower(replace(customer_id, ' ', '')) AS a, count(DISTINCT order_id) AS orders
  FROM sales_orders
  WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 1, 2),
c AS (SELECT DISTINCT customer_id AS candidate_id, lower(replace(customer_id, ' ', '')) AS b FROM customers
      WHERE customer_id IS NOT NULL),
m AS (
  SELECT orphan_id, candidate_id, levenshtein(a, b) AS distance FROM o JOIN c ON levenshtein(a, b) <= 1
  QUALIFY rank() OVER (PARTITION BY orphan_id ORDER BY levenshtein(a, b)) = 1)
SELECT o.orphan_id, m.candidate_id, CAST(m.distance AS INTEGER) AS distance, o.orders
FROM o LEFT JOIN m ON m.orphan_id = o.orphan_id
"""


def products_bought_together(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """Pairs of products that at least ``n`` orders share, with their lift over chance."""
    return baskets.items_together(Sources(spark, source_dir).order_details, "order_id", "product_id", n).toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_details),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (x.orders * y.orders) AS lift
FROM pairs JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""


def bi_star_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export sales as a fact and four dimensions, and describe each dimension."""
    return star_export.export_star(spark, Sources(spark, source_dir), Lake(new_run_folder(spark, "star-export")))


BI_STAR_EXPORT_SQL = f"""
WITH o AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
f AS (
  SELECT c.customer_id, p.product_id, e.employee_id, o.order_date, {LINE_CENTS_SQL} AS cents
  FROM order_details d LEFT JOIN o ON o.order_id = d.order_id
  LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON c.customer_id = o.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = d.product_id
  LEFT JOIN (SELECT DISTINCT employee_id FROM employees) e ON e.employee_id = o.employee_id),
total AS (SELECT CAST(sum(cents) AS DOUBLE) AS sales FROM f)
SELECT 'customer' AS dimension, (SELECT count(DISTINCT customer_id) + 1 FROM customers) AS members,
       (SELECT count(*) FROM f WHERE customer_id IS NULL) AS unknown_lines, sales AS total_sales FROM total
UNION ALL SELECT 'product', (SELECT count(DISTINCT product_id) + 1 FROM products),
       (SELECT count(*) FROM f WHERE product_id IS NULL), sales FROM total
UNION ALL SELECT 'employee', (SELECT count(DISTINCT employee_id) + 1 FROM employees),
       (SELECT count(*) FROM f WHERE employee_id IS NULL), sales FROM total
UNION ALL SELECT 'date', (SELECT coalesce(max(order_date) - min(order_date) + 1, 0) + 1 FROM f),
       (SELECT count(*) FROM f WHERE order_date IS NULL), sales FROM total
"""


def order_profile_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every order column per month and overall, from summaries stored month by month.

    The newest month is added to the stored earlier ones as a load of that month
    would do it.
    """
    orders = Sources(spark, source_dir).orders
    schema = ("year int, month int, column_name string, rows long, nulls long, distinct_est double, "
              "median_est double")
    newest = orders.agg(profiles.month_of(F.max("modified_at"))).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    path = new_run_folder(spark, "order-profiles")
    start = F.lit(dt.datetime(newest.year, newest.month, 1, tzinfo=dt.timezone.utc))
    profiles.store_summaries(orders.where(F.col("modified_at") < start), "modified_at", path)
    profiles.store_summaries(orders.where(F.col("modified_at") >= start), "modified_at", path)
    stored = profiles.read_summaries(spark, path)
    months = profiles.describe(stored)
    overall = profiles.describe(profiles.merge_summaries(stored)).withColumn("month", F.lit(None).cast("date"))
    numbers = ("order_id", "employee_id", "ship_via", "freight")
    return months.unionByName(overall).select(
        F.year("month").alias("year"), F.month("month").alias("month"), "column_name", "rows", "nulls", "distinct_est",
        F.when(F.col("column_name").isin(*numbers), F.col("median_est")).alias("median_est"))
