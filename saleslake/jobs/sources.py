"""Source extracts: one table in full, and the five-table sales join.

Both read through ``saleslake.sources.jdbc``, which talks to the order
system's database when given a JDBC source and reads the Parquet source
folder otherwise (as here, where the jobs take a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators.joins import SALES_JOIN_SQL
from saleslake.operators.relational import with_position
from saleslake.sources.jdbc import read_source_table, run_source_query

SALES_JOIN_TABLES = ("sales_orders", "customers", "employees", "order_details", "products")


# The whole default table, every row and column as stored.
JDBC_TABLE_EXTRACT_SQL = "SELECT * FROM sales_orders"


def jdbc_table_extract(spark: SparkSession, source_dir: str, table: str = "sales_orders") -> DataFrame:
    """Every row and column of one named source table, as stored."""
    return read_source_table(spark, source_dir, table)


# The sales join with the line's product id kept for ordering.
_ORDERED_SALES_JOIN_SQL = SALES_JOIN_SQL.replace(
    "SELECT d.order_id,", "SELECT d.order_id, d.product_id AS sort_product_id,", 1)


def jdbc_query_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales join run where the source lives, numbered by order number."""
    rows = run_source_query(spark, source_dir, _ORDERED_SALES_JOIN_SQL, SALES_JOIN_TABLES)
    order = [F.col(c).asc_nulls_last() for c in
             ("order_id", "sort_product_id", "order_date", "customer", "employee", "product_name",
              "quantity", "unit_price", "discount")]
    numbered = with_position(rows, order)
    return numbered.select("position", "order_id", "order_date", "customer", "employee",
                           "product_name", "quantity", "unit_price", "discount")


JDBC_QUERY_EXTRACT_SQL = """
SELECT row_number() OVER (ORDER BY d.order_id, d.product_id, o.order_date, c.company_name COLLATE "C",
         e.first_name || ' ' || e.last_name COLLATE "C", p.product_name COLLATE "C", d.quantity,
         d.unit_price, d.discount)::BIGINT AS position,
       d.order_id, o.order_date, c.company_name AS customer,
       e.first_name || ' ' || e.last_name AS employee, p.product_name,
       d.quantity, d.unit_price, d.discount
FROM order_details d
JOIN sales_orders o ON d.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN employees e ON o.employee_id = e.employee_id
JOIN products p ON d.product_id = p.product_id
"""
