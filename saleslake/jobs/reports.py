"""Reports over the source tables, Silver and the Gold marts.

Each job reads the source folder and returns a DataFrame; none writes.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.dates import calendar_month, calendar_year, to_local_timestamp
from saleslake.functions.money import (
    exact_line_amount,
    half_even_line_total,
    line_total_cents,
    sum_amounts,
    to_double,
)
from saleslake.functions.text import full_name, trim_spaces
from saleslake.jobs.sql import CURSOR_CTE, FLAT_JOIN_FROM, LINE_CENTS_SQL, LINE_EXACT_SQL, MARTS_CTE, SILVER_CTE
from saleslake.operators import joins, marts, quality, relational
from saleslake.operators import versions as ver
from saleslake.operators.cursor import above, new_key_stats, read_cursor
from saleslake.sources.tables import Sources

SOURCE_TABLES = ("sales_orders", "order_details", "customers", "products")


def _silver(src: Sources) -> DataFrame:
    return joins.silver_lines(src.order_details, src.orders, src.customers, src.products)


# ------------------------------------------------------------ counts, keys

def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each source table, repeats included."""
    src = Sources(spark, source_dir)
    return relational.row_count_report({t: src.table(t) for t in SOURCE_TABLES})


ROW_COUNTS_SQL = """
SELECT 'sales_orders' AS "table", count(*)::BIGINT AS rows FROM sales_orders
UNION ALL SELECT 'order_details', count(*)::BIGINT FROM order_details
UNION ALL SELECT 'customers', count(*)::BIGINT FROM customers
UNION ALL SELECT 'products', count(*)::BIGINT FROM products
"""


def distinct_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct declared keys per table, a NULL counted as a value."""
    src = Sources(spark, source_dir)
    return relational.distinct_key_report({
        "sales_orders": (src.orders, ["order_id"]),
        "order_details": (src.order_details, ["order_id", "product_id"]),
        "customers": (src.customers, ["customer_id"]),
        "products": (src.products, ["product_id"]),
    })


DISTINCT_KEY_COUNT_SQL = """
SELECT 'sales_orders' AS "table", 'order_id' AS key_columns,
       (SELECT count(*) FROM (SELECT DISTINCT order_id FROM sales_orders))::BIGINT AS distinct_keys
UNION ALL SELECT 'order_details', 'order_id,product_id',
       (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_details))::BIGINT
UNION ALL SELECT 'customers', 'customer_id',
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers))::BIGINT
UNION ALL SELECT 'products', 'product_id',
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))::BIGINT
"""


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys (order_id, product_id) occurring more than once."""
    src = Sources(spark, source_dir)
    return relational.duplicate_groups(src.order_details, ["order_id", "product_id"])


DUPLICATE_GROUPS_SQL = """
SELECT order_id, product_id, count(*)::BIGINT AS rows
FROM order_details GROUP BY order_id, product_id HAVING count(*) > 1
"""


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.primary_key_report({
        "orders": (src.orders, ["order_id"]),
        "order_details": (src.order_details, ["order_id", "product_id"]),
        "customers": (src.customers, ["customer_id"]),
        "products": (src.products, ["product_id"]),
    })


CHECK_PRIMARY_KEYS_SQL = """
WITH k AS (
  SELECT 'orders' AS "table", (SELECT count(*) FROM sales_orders) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT order_id FROM sales_orders)) AS distinct_keys
  UNION ALL SELECT 'order_details', (SELECT count(*) FROM order_details),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_details))
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers),
         (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))
)
SELECT "table", rows::BIGINT AS rows, distinct_keys::BIGINT AS distinct_keys,
       (rows - distinct_keys)::BIGINT AS duplicates, rows = distinct_keys AS passed
FROM k
"""


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.foreign_key_report([
        ("order_details.order_id -> orders", src.order_details, "order_id", src.orders, "order_id"),
        ("order_details.product_id -> products", src.order_details, "product_id", src.products,
         "product_id"),
        ("orders.customer_id -> customers", src.orders, "customer_id", src.customers, "customer_id"),
    ])


CHECK_FOREIGN_KEYS_SQL = """
WITH f AS (
  SELECT 'order_details.order_id -> orders' AS relation,
         (SELECT count(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = d.order_id)) AS orphans
  UNION ALL SELECT 'order_details.product_id -> products',
         (SELECT count(*) FROM order_details d
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id))
  UNION ALL SELECT 'orders.customer_id -> customers',
         (SELECT count(*) FROM sales_orders o
          WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
)
SELECT relation, orphans::BIGINT AS orphans, orphans = 0 AS passed FROM f
"""


def anti_join_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is missing from the orders table."""
    src = Sources(spark, source_dir)
    return relational.orphans(src.order_details, src.orders, "order_id").select(*joins.LINE_COLUMNS)


ANTI_JOIN_ORPHANS_SQL = """
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount FROM order_details d
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = d.order_id)
"""


def key_set_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers found only in orders, and only in lines."""
    src = Sources(spark, source_dir)
    return relational.key_set_difference(src.orders, src.order_details, "order_id",
                                         "orders_only", "lines_only")


KEY_SET_DIFFERENCE_SQL = """
SELECT 'orders_only' AS side, order_id FROM
  (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL
   EXCEPT SELECT order_id FROM order_details)
UNION ALL
SELECT 'lines_only', order_id FROM
  (SELECT order_id FROM order_details WHERE order_id IS NOT NULL
   EXCEPT SELECT order_id FROM sales_orders)
"""


# ------------------------------------------------------------ Silver and money

def star_join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full Silver row set: lines left-joined to order, customer, product."""
    return _silver(Sources(spark, source_dir))


STAR_JOIN_LEFT_SQL = "WITH " + SILVER_CTE + """
SELECT order_id, product_id, customer_id, employee_id, order_date, customer_name,
       customer_country, product_name, category_id, supplier_id, quantity, unit_price,
       discount, line_total FROM silver
"""


def star_join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner star join of lines, orders, customers, employees and products."""
    src = Sources(spark, source_dir)
    return joins.flat_sales_lines(src.orders, src.customers, src.employees, src.order_details,
                                  src.products)


STAR_JOIN_INNER_SQL = """
SELECT d.order_id, o.order_date, c.company_name AS customer,
       e.first_name || ' ' || e.last_name AS employee, p.product_name,
       d.quantity, d.unit_price, d.discount
""" + FLAT_JOIN_FROM


def grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rounded total of Silver line amounts."""
    return marts.grand_total(_silver(Sources(spark, source_dir)))


GRAND_TOTAL_SQL = "WITH " + SILVER_CTE + """
SELECT CAST(round(sum(line_cents), 2) AS DOUBLE) AS total FROM silver
"""


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold mart: sales per customer country, highest first."""
    m = marts.sales_by_country(_silver(Sources(spark, source_dir)))
    return marts.sorted_for_write("sales_by_country", m)


SALES_BY_COUNTRY_SQL = "WITH " + MARTS_CTE + " SELECT * FROM sales_by_country"


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold mart: sales per calendar month, oldest first."""
    m = marts.sales_by_month(_silver(Sources(spark, source_dir)))
    return marts.sorted_for_write("sales_by_month", m)


SALES_BY_MONTH_SQL = "WITH " + MARTS_CTE + " SELECT * FROM sales_by_month"


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold mart: units and sales per product id and name, highest sales first."""
    m = marts.sales_by_product(_silver(Sources(spark, source_dir)))
    return marts.sorted_for_write("sales_by_product", m)


SALES_BY_PRODUCT_SQL = "WITH " + MARTS_CTE + " SELECT * FROM sales_by_product"


def line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact, unrounded line amount of every order line."""
    d = Sources(spark, source_dir).order_details
    return d.select("order_id", "product_id", "quantity", "unit_price", "discount",
                    to_double(exact_line_amount("quantity", "unit_price", "discount")).alias("amount"))


LINE_AMOUNT_SQL = f"""
SELECT d.order_id, d.product_id, d.quantity, d.unit_price, d.discount,
       CAST({LINE_EXACT_SQL} AS DOUBLE) AS amount FROM order_details d
"""


def round_half_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line amount rounded to cents, ties away from zero."""
    d = Sources(spark, source_dir).order_details
    return d.select("order_id", "product_id",
                    to_double(line_total_cents("quantity", "unit_price", "discount")).alias("amount"))


ROUND_HALF_UP_SQL = f"""
SELECT d.order_id, d.product_id, CAST({LINE_CENTS_SQL} AS DOUBLE) AS amount FROM order_details d
"""


def round_half_even(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line amount the flat extract's way: double arithmetic, ties to even."""
    d = Sources(spark, source_dir).order_details
    return d.select("order_id", "product_id",
                    half_even_line_total("quantity", "unit_price", "discount").alias("amount"))


ROUND_HALF_EVEN_SQL = """
SELECT order_id, product_id,
       round_even(CAST(quantity AS DOUBLE) * unit_price * (1.0 - discount) * 100.0, 0) / 100.0 AS amount
FROM order_details
"""


# ------------------------------------------------------------ approximate

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per calendar month.

    HyperLogLog++ sketches with a 1% relative standard deviation are merged
    per month; a month with no customer id gives 0.
    """
    o = Sources(spark, source_dir).orders
    return (
        o.select(calendar_year("order_date").alias("year"),
                 calendar_month("order_date").alias("month"), "customer_id")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_est"))
    )


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of Silver line totals per country.

    Per-group quantile sketches (accuracy 10000, a rank error far below 1%)
    merge map-side, so the largest country never gathers its lines in one
    task.
    """
    s = _silver(Sources(spark, source_dir)).where(F.col("line_total").isNotNull())
    return s.groupBy("customer_country").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("line_total", [0.5, 0.9], 10000).alias("__q"),
    ).select("customer_country", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


# ------------------------------------------------------------ versions

def latest_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each order."""
    return ver.latest_versions(Sources(spark, source_dir).orders)


LATEST_ORDER_VERSIONS_SQL = """
SELECT DISTINCT o.* FROM sales_orders o
JOIN (SELECT order_id, max(modified_at) AS m FROM sales_orders GROUP BY order_id) l
  ON o.order_id = l.order_id AND o.modified_at = l.m
"""


def cursor_missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order versions written after the batch covering them was committed."""
    src = Sources(spark, source_dir)
    return ver.missed_changes(src.orders, src.load_batches)


CURSOR_MISSED_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT order_id, modified_at FROM sales_orders),
b AS (SELECT batch_id, start_key, end_key, recorded_at FROM load_batches
      WHERE source_table = 'orders' AND status = 'committed'),
c AS (SELECT v.order_id, v.modified_at, b.batch_id, b.recorded_at,
             row_number() OVER (PARTITION BY v.order_id, v.modified_at
                                ORDER BY b.recorded_at DESC, b.batch_id DESC) AS rn
      FROM v JOIN b ON v.order_id BETWEEN b.start_key AND b.end_key)
SELECT order_id, modified_at, batch_id, recorded_at AS committed_at
FROM c WHERE rn = 1 AND modified_at > recorded_at
"""


# ------------------------------------------------------------ cursor

def watermark_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The committed cursor of the incremental load."""
    from saleslake.operators.cursor import cursor_state

    return cursor_state(Sources(spark, source_dir).load_batches)


WATERMARK_STATE_SQL = "WITH " + CURSOR_CTE + """,
best AS (SELECT batch_id, end_key, committed_at FROM committed
         ORDER BY end_key DESC, committed_at DESC, batch_id DESC LIMIT 1)
SELECT (SELECT w FROM cur) AS cursor,
       (SELECT batch_id FROM best) AS last_batch_id,
       (SELECT committed_at FROM best) AS committed_at
"""


def key_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest order number above the committed cursor."""
    src = Sources(spark, source_dir)
    w = read_cursor(src.load_batches)
    return above(src.orders, w).agg(F.min("order_id").alias("start_key"),
                                    F.max("order_id").alias("end_key"))


KEY_BOUNDS_SQL = "WITH " + CURSOR_CTE + """
SELECT min(order_id) AS start_key, max(order_id) AS end_key FROM sales_orders
WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)
"""


def detect_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry run of the next batch: counts, key range and candidate cursor."""
    src = Sources(spark, source_dir)
    w = read_cursor(src.load_batches)
    stats = new_key_stats(src.orders, w)
    return stats.select(
        F.lit(w).cast("bigint").alias("cursor"), "new_rows", "new_orders", "start_key", "end_key",
        (F.col("new_rows") > 0).alias("has_work"))


DETECT_BATCH_SQL = "WITH " + CURSOR_CTE + """,
n AS (SELECT * FROM sales_orders WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur))
SELECT (SELECT w FROM cur) AS cursor, count(*)::BIGINT AS new_rows,
       count(DISTINCT order_id)::BIGINT AS new_orders, min(order_id) AS start_key,
       max(order_id) AS end_key, count(*) > 0 AS has_work FROM n
"""


def incremental_orders_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders strictly above the committed cursor (pushed to the scan)."""
    src = Sources(spark, source_dir)
    return above(src.orders, read_cursor(src.load_batches))


INCREMENTAL_ORDERS_EXTRACT_SQL = "WITH " + CURSOR_CTE + """
SELECT * FROM sales_orders WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)
"""


def incremental_details_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines above the cursor and at or below the batch end, fixed first."""
    from saleslake.operators.cursor import in_range, next_batch

    src = Sources(spark, source_dir)
    w = read_cursor(src.load_batches)
    batch = next_batch(src.orders, w)
    if batch is None:
        return src.order_details.where(F.lit(False)).select(*joins.LINE_COLUMNS)
    return in_range(src.order_details, w, batch.end_key).select(*joins.LINE_COLUMNS)


INCREMENTAL_DETAILS_EXTRACT_SQL = "WITH " + CURSOR_CTE + """,
e AS (SELECT max(order_id) AS e FROM sales_orders
      WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur))
SELECT order_id, product_id, unit_price, quantity, discount FROM order_details
WHERE ((SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)) AND order_id <= (SELECT e FROM e)
"""


# ------------------------------------------------------------ projections, filters

def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Sources(spark, source_dir).customers
    return relational.project_rename(c, [("customer_id", "customer_id"),
                                         ("company_name", "customer_name"),
                                         ("country", "customer_country")])


PROJECT_RENAME_SQL = """
SELECT customer_id, company_name AS customer_name, country AS customer_country FROM customers
"""


def filter_compare(spark: SparkSession, source_dir: str, start: int = 100000,
                   end: int = 1000000) -> DataFrame:
    """Orders whose number lies outside ``[start, end]``."""
    return Sources(spark, source_dir).orders.where(relational.outside_range("order_id", start, end))


FILTER_COMPARE_SQL = "SELECT * FROM sales_orders WHERE order_id < 100000 OR order_id > 1000000"


def filter_null_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose company name or country is missing or only spaces."""
    c = Sources(spark, source_dir).customers
    return c.where(relational.any_null_or_blank(["company_name", "country"]))


FILTER_NULL_BLANK_SQL = """
SELECT * FROM customers
WHERE company_name IS NULL OR trim(company_name, ' ') = '' OR country IS NULL OR trim(country, ' ') = ''
"""


def full_name_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    e = Sources(spark, source_dir).employees
    return e.select("employee_id", full_name("first_name", "last_name").alias("full_name"))


FULL_NAME_CONCAT_SQL = "SELECT employee_id, first_name || ' ' || last_name AS full_name FROM employees"


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Sources(spark, source_dir).customers
    return c.select("customer_id", "country", trim_spaces("country").alias("country_trimmed"))


TRIM_TEXT_SQL = "SELECT customer_id, country, trim(country, ' ') AS country_trimmed FROM customers"


def to_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    o = Sources(spark, source_dir).orders
    dtype = o.schema["order_date"].dataType
    return o.select("order_id", to_local_timestamp("order_date", dtype).alias("order_ts"))


TO_DATETIME_SQL = "SELECT order_id, CAST(order_date AS TIMESTAMP) AS order_ts FROM sales_orders"


def year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    o = Sources(spark, source_dir).orders
    return o.select("order_id", "order_date", calendar_year("order_date").alias("year"),
                    calendar_month("order_date").alias("month"))


YEAR_MONTH_SQL = """
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month FROM sales_orders
"""


def profile_dataset(spark: SparkSession, source_dir: str, table: str = "sales_orders") -> DataFrame:
    """Each column's position, name, Spark SQL type and nullability, with the row count."""
    df = Sources(spark, source_dir).table(table)
    cols = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    schema = spark.createDataFrame(cols, "position int, column_name string, data_type string, nullable boolean")
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(1).alias("__k"))
    return schema.withColumn("__k", F.lit(1)).join(F.broadcast(rows), "__k").drop("__k")


# ------------------------------------------------------------ batch checks

def check_batch_range(spark: SparkSession, source_dir: str, start: int = 100000,
                      end: int = 1000000) -> DataFrame:
    src = Sources(spark, source_dir)
    return quality.range_report({"orders": src.orders, "order_details": src.order_details},
                                "order_id", start, end)


CHECK_BATCH_RANGE_SQL = """
SELECT 'orders' AS source_table, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE order_id < 100000 OR order_id > 1000000)::BIGINT AS outside,
       count(*) FILTER (WHERE order_id < 100000 OR order_id > 1000000) = 0 AS passed FROM sales_orders
UNION ALL
SELECT 'order_details', count(*)::BIGINT,
       count(*) FILTER (WHERE order_id < 100000 OR order_id > 1000000)::BIGINT,
       count(*) FILTER (WHERE order_id < 100000 OR order_id > 1000000) = 0 FROM order_details
"""


# ------------------------------------------------------------ flat extract pieces

def flat_sales_rows(src: Sources) -> DataFrame:
    """The flat extract's nine columns, once all columns that it needs are there."""
    quality.require_inputs({t: src.table(t) for t in joins.FLAT_INPUTS}, joins.FLAT_INPUTS)
    flat = joins.flat_sales_lines(src.orders, src.customers, src.employees, src.order_details,
                                  src.products)
    dtype = flat.schema["order_date"].dataType
    return flat.select(
        "order_id", to_local_timestamp("order_date", dtype).alias("order_date"), "customer",
        "employee", "product_name", "quantity", "unit_price", "discount",
        half_even_line_total("quantity", "unit_price", "discount").alias("total"))


FLAT_SALES_SQL = """
SELECT d.order_id, CAST(o.order_date AS TIMESTAMP) AS order_date, c.company_name AS customer,
       e.first_name || ' ' || e.last_name AS employee, p.product_name,
       d.quantity, d.unit_price, d.discount,
       round_even(CAST(d.quantity AS DOUBLE) * d.unit_price * (1.0 - d.discount) * 100.0, 0) / 100.0 AS total
""" + FLAT_JOIN_FROM


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat extract's input contract, one row per required column."""
    src = Sources(spark, source_dir)
    quality.require_inputs({t: src.table(t) for t in joins.FLAT_INPUTS}, joins.FLAT_INPUTS)
    flat = joins.flat_sales_lines(src.orders, src.customers, src.employees, src.order_details,
                                  src.products)
    report = quality.required_columns_report(spark, flat, joins.FLAT_COLUMNS)
    quality.require_columns(flat, joins.FLAT_COLUMNS)
    return report


def star_join_batch(spark: SparkSession, source_dir: str, start: int | None = None,
                    end: int | None = None) -> DataFrame:
    """Batch Silver rows for order numbers ``start`` to ``end``, or for the next batch above the cursor."""
    from saleslake.operators.cursor import between, chosen_batch

    src = Sources(spark, source_dir)
    batch = chosen_batch(src.orders, src.load_batches, start, end)
    if batch is None:
        empty = joins.batch_silver_lines(src.orders.where(F.lit(False)),
                                         src.order_details.where(F.lit(False)),
                                         src.customers, src.products)
        return empty
    return joins.batch_silver_lines(between(src.orders, batch.start_key, batch.end_key),
                                    between(src.order_details, batch.start_key, batch.end_key),
                                    src.customers, src.products)


STAR_JOIN_BATCH_SQL = "WITH " + CURSOR_CTE + """,
r AS (SELECT min(order_id) AS s, max(order_id) AS e FROM sales_orders
      WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)),
bo AS (SELECT * FROM sales_orders WHERE order_id BETWEEN (SELECT s FROM r) AND (SELECT e FROM r)),
bl AS (SELECT * FROM order_details WHERE order_id BETWEEN (SELECT s FROM r) AND (SELECT e FROM r))
SELECT d.order_id, o.order_date, o.customer_id, c.company_name AS customer_name,
       c.country AS customer_country, d.product_id, p.product_name, d.quantity, d.unit_price,
       d.discount, CAST(""" + LINE_EXACT_SQL + """ AS DOUBLE) AS line_total
FROM bl d JOIN bo o ON d.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON d.product_id = p.product_id
"""


def check_dimension_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL product and customer names after the batch joins."""
    return quality.dimension_match_report(star_join_batch(spark, source_dir))


CHECK_DIMENSION_MATCHES_SQL = "WITH j AS (" + STAR_JOIN_BATCH_SQL + """)
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS null_product_name,
       count(*) FILTER (WHERE customer_name IS NULL)::BIGINT AS null_customer_name,
       count(*) FILTER (WHERE product_name IS NULL) = 0
         AND count(*) FILTER (WHERE customer_name IS NULL) = 0 AS passed FROM j
"""


def check_batch_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that break the next batch: orders without lines, lines without order."""
    from saleslake.operators.cursor import in_range, next_batch

    src = Sources(spark, source_dir)
    w = read_cursor(src.load_batches)
    batch = next_batch(src.orders, w)
    if batch is None:
        return spark.createDataFrame([], "side string, order_id bigint")
    orders = in_range(src.orders, w, batch.end_key)
    lines = in_range(src.order_details, w, batch.end_key)
    diff = relational.key_set_difference(orders, lines, "order_id", "order_without_lines",
                                         "line_without_order")
    return diff.orderBy(F.col("side").desc(), "order_id")


CHECK_BATCH_INTEGRITY_SQL = "WITH " + CURSOR_CTE + """,
e AS (SELECT max(order_id) AS e FROM sales_orders
      WHERE (SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)),
bo AS (SELECT DISTINCT order_id FROM sales_orders
       WHERE ((SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)) AND order_id <= (SELECT e FROM e)),
bl AS (SELECT DISTINCT order_id FROM order_details
       WHERE ((SELECT w FROM cur) IS NULL OR order_id > (SELECT w FROM cur)) AND order_id <= (SELECT e FROM e))
SELECT 'order_without_lines' AS side, order_id FROM (SELECT order_id FROM bo EXCEPT SELECT order_id FROM bl)
UNION ALL
SELECT 'line_without_order', order_id FROM (SELECT order_id FROM bl EXCEPT SELECT order_id FROM bo)
"""


# ------------------------------------------------------------ mart checks

def _marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    # The reports read several marts, some twice; the one grouping-sets
    # aggregate behind them (one row per country, month and product) is
    # cached so the Silver join and the aggregate run once per report.
    return marts.build_marts(_silver(Sources(spark, source_dir)), persist=True)


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    built = _marts(spark, source_dir)
    parts = [built[m].agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(m).alias("mart"), "rows", (F.col("rows") > 0).alias("passed"))
             for m in marts.MARTS]
    return relational._union_all(parts)


CHECK_NOT_EMPTY_SQL = "WITH " + MARTS_CTE + """
SELECT 'sales_by_country' AS mart, count(*)::BIGINT AS rows, count(*) > 0 AS passed FROM sales_by_country
UNION ALL SELECT 'sales_by_month', count(*)::BIGINT, count(*) > 0 FROM sales_by_month
UNION ALL SELECT 'sales_by_product', count(*)::BIGINT, count(*) > 0 FROM sales_by_product
"""


def _violations(built: dict[str, DataFrame], cond_of) -> DataFrame:
    parts = [built[m].agg(quality.count_if(cond_of(m)).alias("violations"))
             .select(F.lit(m).alias("mart"), "violations", (F.col("violations") == 0).alias("passed"))
             for m in marts.MARTS]
    return relational._union_all(parts)


def check_required_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _violations(_marts(spark, source_dir), quality.required_values_violation)


CHECK_REQUIRED_VALUES_SQL = "WITH " + MARTS_CTE + """,
v AS (
  SELECT 'sales_by_country' AS mart, count(*) FILTER (WHERE customer_country IS NULL
         OR trim(customer_country, ' ') = '' OR total_sales IS NULL) AS violations FROM sales_by_country
  UNION ALL SELECT 'sales_by_month', count(*) FILTER (WHERE year IS NULL OR month IS NULL
         OR total_sales IS NULL) FROM sales_by_month
  UNION ALL SELECT 'sales_by_product', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL
         OR trim(product_name, ' ') = '' OR units_sold IS NULL OR total_sales IS NULL) FROM sales_by_product)
SELECT mart, violations::BIGINT AS violations, violations = 0 AS passed FROM v
"""


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return _violations(_marts(spark, source_dir), quality.non_negative_violation)


CHECK_NON_NEGATIVE_SQL = "WITH " + MARTS_CTE + """,
v AS (
  SELECT 'sales_by_country' AS mart, count(*) FILTER (WHERE total_sales < 0) AS violations FROM sales_by_country
  UNION ALL SELECT 'sales_by_month', count(*) FILTER (WHERE total_sales < 0) FROM sales_by_month
  UNION ALL SELECT 'sales_by_product', count(*) FILTER (WHERE total_sales < 0 OR units_sold < 0)
  FROM sales_by_product)
SELECT mart, violations::BIGINT AS violations, violations = 0 AS passed FROM v
"""


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    built = _marts(spark, source_dir)
    parts = [relational.duplicate_groups(built[m], quality.UNIQUE_KEYS[m])
             .agg(F.count(F.lit(1)).cast("bigint").alias("repeated_groups"))
             .select(F.lit(m).alias("mart"), "repeated_groups",
                     (F.col("repeated_groups") == 0).alias("passed"))
             for m in marts.MARTS]
    return relational._union_all(parts)


CHECK_UNIQUE_SQL = "WITH " + MARTS_CTE + """,
v AS (
  SELECT 'sales_by_country' AS mart, (SELECT count(*) FROM (SELECT customer_country FROM sales_by_country
         GROUP BY customer_country HAVING count(*) > 1)) AS g
  UNION ALL SELECT 'sales_by_month', (SELECT count(*) FROM (SELECT year, month FROM sales_by_month
         GROUP BY year, month HAVING count(*) > 1))
  UNION ALL SELECT 'sales_by_product', (SELECT count(*) FROM (SELECT product_id FROM sales_by_product
         GROUP BY product_id HAVING count(*) > 1)))
SELECT mart, g::BIGINT AS repeated_groups, g = 0 AS passed FROM v
"""


def check_value_range(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)["sales_by_month"]
    return m.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 quality.count_if(quality.month_range_violation()).alias("violations")
                 ).withColumn("passed", F.col("violations") == 0)


CHECK_VALUE_RANGE_SQL = "WITH " + MARTS_CTE + """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE month < 1 OR month > 12)::BIGINT AS violations,
       count(*) FILTER (WHERE month < 1 OR month > 12) = 0 AS passed FROM sales_by_month
"""


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    built = _marts(spark, source_dir)
    return marts.reconcile(built["__total"], built).select("mart", "silver_total", "gold_total", "ok")


RECONCILE_TOTALS_SQL = "WITH " + MARTS_CTE + """,
t AS (SELECT CAST(round(sum(line_cents), 2) AS DOUBLE) AS s FROM silver),
g AS (
  SELECT 'sales_by_country' AS mart, CAST(round(sum(CAST(total_sales AS DECIMAL(38,2))), 2) AS DOUBLE) AS gt
  FROM sales_by_country
  UNION ALL SELECT 'sales_by_month', CAST(round(sum(CAST(total_sales AS DECIMAL(38,2))), 2) AS DOUBLE)
  FROM sales_by_month
  UNION ALL SELECT 'sales_by_product', CAST(round(sum(CAST(total_sales AS DECIMAL(38,2))), 2) AS DOUBLE)
  FROM sales_by_product)
SELECT mart, (SELECT s FROM t) AS silver_total, gt AS gold_total,
       (SELECT s FROM t) IS NOT DISTINCT FROM gt AS ok FROM g
"""


def gold_quality_gate(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """The thirteen content rules in order, up to the first failure; ``strict`` stops the job there."""
    report = quality.gate_report(_marts(spark, source_dir))
    if strict:
        quality.enforce(report, "the quality gate")
    return report


def sort_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly mart numbered in ascending calendar order."""
    m = _marts(spark, source_dir)["sales_by_month"]
    return relational.with_position(
        m, [F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()])


SORT_BY_KEYS_SQL = "WITH " + MARTS_CTE + """
SELECT row_number() OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST)::BIGINT AS position,
       year, month, total_sales FROM sales_by_month
"""


def _best_first() -> list[Column]:
    return [F.col("total_sales").desc_nulls_last(), F.col("customer_country").asc_nulls_last()]


def sort_by_measure_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country mart numbered by total sales, highest first."""
    return relational.with_position(_marts(spark, source_dir)["sales_by_country"], _best_first())


SORT_BY_MEASURE_DESC_SQL = "WITH " + MARTS_CTE + """
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST,
                          customer_country COLLATE "C" ASC NULLS LAST)::BIGINT AS position,
       customer_country, total_sales FROM sales_by_country
"""


def preview_head(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted country mart."""
    first = _marts(spark, source_dir)["sales_by_country"].orderBy(*_best_first()).limit(n)
    return relational.with_position(first, _best_first())


PREVIEW_HEAD_SQL = "SELECT * FROM (" + SORT_BY_MEASURE_DESC_SQL.replace("WITH", "WITH", 1) + ") WHERE position <= 20"


def conditional_update(spark: SparkSession, source_dir: str, product_id: int = 38,
                       value: int = -10) -> DataFrame:
    """The product mart with one product's units set to a known bad value."""
    m = _marts(spark, source_dir)["sales_by_product"]
    return relational.set_where(m, "units_sold", F.col("product_id") == F.lit(product_id), value)


CONDITIONAL_UPDATE_SQL = "WITH " + MARTS_CTE + """
SELECT product_id, product_name,
       CASE WHEN product_id = 38 THEN -10 ELSE units_sold END::BIGINT AS units_sold, total_sales
FROM sales_by_product
"""


def sales_by_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every employee and of the whole team below them, through all levels."""
    src = Sources(spark, source_dir)
    own = _silver(src).groupBy(F.col("employee_id").alias("member_id")).agg(
        sum_amounts("line_total").alias("own_sales"))
    teams = relational.descendants(src.employees, "employee_id", "reports_to", "member_id").join(
        own, "member_id", "left")
    return teams.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.max(F.when(F.col("member_id") == F.col("employee_id"), F.col("own_sales"))).alias("own_sales"),
        sum_amounts("own_sales").alias("team_sales"))


SALES_BY_TEAM_SQL = "WITH RECURSIVE " + SILVER_CTE + """,
team(employee_id, member_id) AS (
  SELECT employee_id, employee_id FROM employees
  UNION
  SELECT t.employee_id, e.employee_id FROM team t JOIN employees e ON e.reports_to = t.member_id),
own AS (SELECT employee_id, sum(line_cents) AS cents FROM silver GROUP BY 1)
SELECT t.employee_id, count(*) AS team_size,
       CAST(max(CASE WHEN t.member_id = t.employee_id THEN o.cents END) AS DOUBLE) AS own_sales,
       CAST(sum(o.cents) AS DOUBLE) AS team_sales
FROM team t LEFT JOIN own o ON o.employee_id = t.member_id GROUP BY 1
"""
