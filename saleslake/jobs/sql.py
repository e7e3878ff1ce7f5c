"""Reference SQL (DuckDB dialect) stating what several jobs return.

Tables are registered as views under their source names.  The SQL is used
by the tests to check the Spark jobs on the same tables; money follows the
same exact-decimal rules as the jobs.
"""

# Exact line amount, rounded half-up to cents (full Silver, every Gold sum).
LINE_CENTS_SQL = (
    "round(CAST(d.quantity AS DECIMAL(12,0)) * CAST(d.unit_price AS DECIMAL(16,6))"
    " * (1 - CAST(d.discount AS DECIMAL(7,6))), 2)"
)

# Exact line amount, unrounded.
LINE_EXACT_SQL = (
    "CAST(d.quantity AS DECIMAL(12,0)) * CAST(d.unit_price AS DECIMAL(16,6))"
    " * (1 - CAST(d.discount AS DECIMAL(7,6)))"
)

SILVER_CTE = f"""
silver AS (
  SELECT d.order_id, d.product_id, o.customer_id, o.employee_id, o.order_date,
         c.company_name AS customer_name, c.country AS customer_country,
         p.product_name, p.category_id, p.supplier_id,
         d.quantity, d.unit_price, d.discount,
         CAST({LINE_CENTS_SQL} AS DOUBLE) AS line_total,
         {LINE_CENTS_SQL} AS line_cents
  FROM order_details d
  LEFT JOIN sales_orders o ON d.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN products p ON d.product_id = p.product_id
)"""

MARTS_CTE = SILVER_CTE + """,
sales_by_country AS (
  SELECT customer_country, CAST(round(sum(line_cents), 2) AS DOUBLE) AS total_sales
  FROM silver GROUP BY customer_country
),
sales_by_month AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(round(sum(line_cents), 2) AS DOUBLE) AS total_sales
  FROM silver GROUP BY 1, 2
),
sales_by_product AS (
  SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(round(sum(line_cents), 2) AS DOUBLE) AS total_sales
  FROM silver GROUP BY product_id, product_name
)"""

# Cursor: largest end_key of a batch committed for both tables.
CURSOR_CTE = """
committed AS (
  SELECT batch_id, max(end_key) AS end_key, max(recorded_at) AS committed_at
  FROM load_batches
  WHERE status = 'committed' AND source_table IN ('orders', 'order_details')
  GROUP BY batch_id
  HAVING count(DISTINCT source_table) = 2
),
cur AS (SELECT max(end_key) AS w FROM committed)"""

FLAT_JOIN_FROM = """
FROM order_details d
JOIN sales_orders o ON d.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN employees e ON o.employee_id = e.employee_id
JOIN products p ON d.product_id = p.product_id"""
