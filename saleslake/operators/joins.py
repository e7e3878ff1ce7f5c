"""Star joins that build the line-level sales fact.

Three shapes exist:

* the flat extract's inner join of lines, orders, customers, employees and
  products (any miss drops the line);
* full Silver: every line left-joined to its order, the order's customer and
  the product, with the half-up line total;
* batch Silver: a key range of orders inner-joined to its lines, then
  left-joined to customers and products, with the unrounded amount.

Join order is chosen for the shuffle it costs.  Lines are the largest
table, so their shuffle on ``order_id`` comes once: the order is first
joined to its customer (the orders table is the smaller side of that
shuffle), and the joined orders then meet the lines.  Products are a small
catalogue that Spark broadcasts when its measured size allows; otherwise
the adaptive skew-join split handles the one product found on a tenth of
all lines.  The key account that places a tenth of all orders is handled
the same way in the customer join.  No join carries a hint that would
force a broadcast of a table that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.money import exact_line_amount, line_total_cents, to_double
from saleslake.functions.text import full_name

SILVER_COLUMNS = [
    "order_id", "product_id", "customer_id", "employee_id", "order_date",
    "customer_name", "customer_country", "product_name", "category_id",
    "supplier_id", "quantity", "unit_price", "discount", "line_total",
]

BATCH_SILVER_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "customer_country",
    "product_id", "product_name", "quantity", "unit_price", "discount", "line_total",
]

FLAT_COLUMNS = [
    "order_id", "order_date", "customer", "employee", "product_name",
    "quantity", "unit_price", "discount",
]

# Columns that the flat join needs of each source table.
FLAT_INPUTS = {
    "sales_orders": ["order_id", "customer_id", "employee_id", "order_date"],
    "customers": ["customer_id", "company_name"],
    "employees": ["employee_id", "first_name", "last_name"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount"],
    "products": ["product_id", "product_name"],
}

# Marks of ``silver_lines``: each is true on at most one row of a line.
HEALTH_COLUMNS = ["counted", "no_order", "no_product"]

LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def _customer_dim(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("customer_id").alias("__c_id"),
        F.col("company_name").alias("customer_name"),
        F.col("country").alias("customer_country"),
    )


def _product_dim(products: DataFrame, with_ids: bool = True) -> DataFrame:
    cols = [F.col("product_id").alias("__p_id"), F.col("product_name")]
    if with_ids:
        cols += [F.col("category_id"), F.col("supplier_id")]
    return products.select(*cols)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order row left-joined to the customers with its exact id."""
    o = orders.select("order_id", "customer_id", "employee_id", "order_date")
    c = _customer_dim(customers)
    return o.join(c, o["customer_id"] == c["__c_id"], "left").drop("__c_id")


def _with_first(df: DataFrame, key: str, name: str) -> DataFrame:
    """Mark one row of each key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(key)) == 1)


def _beside_their_orders(lines: DataFrame, orders: DataFrame, group: Column) -> DataFrame:
    """``lines LEFT JOIN orders`` on the order number, with all rows of a group of numbers in one task.

    A join would deal the rows out by order number, so that bringing a group together takes
    a second shuffle of the joined rows, which are far wider.  Here lines and orders
    go to the task of their group, where each line takes up the orders of its number.
    """
    line = F.struct(*[c for c in lines.columns if c != "order_id"]).alias("__line")
    order = F.struct(*[c for c in orders.columns if c != "__o_id"]).alias("__order")
    known = orders.where(F.col("__o_id").isNotNull()).select(F.col("__o_id").alias("order_id"), order)
    both = lines.select("order_id", line).unionByName(known, allowMissingColumns=True).withColumn("__group", group)
    same_number = Window.partitionBy("__group", "order_id")
    return (both.repartition("__group")
            .withColumn("__orders", F.collect_list("__order").over(same_number))
            .where(F.col("__line").isNotNull())
            .select("order_id", "__line.*", F.explode_outer("__orders").alias("__found"))
            .withColumn("__o_id", F.when(F.col("__found").isNotNull(), F.col("order_id")))
            .select("*", "__found.*"))


def silver_lines(order_details: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                 health: bool = False, group: Column | None = None) -> DataFrame:
    """The full Silver row set (14 columns) with the half-up line total.

    ``lines LEFT JOIN orders LEFT JOIN customers`` equals ``lines LEFT JOIN
    (orders LEFT JOIN customers)`` because the customer predicate rejects
    the NULLs of a missing order, so the customer join runs on the smaller
    orders table.  Repeated keys on the right multiply lines; orphans keep
    NULLs; nothing is de-duplicated.

    With ``health`` three marks follow (``HEALTH_COLUMNS``).  Counting them gives
    the lines, those without an order and those without a product, however often
    repeated keys multiply a line.

    With ``group``, an expression of ``order_id``, rows with the same value of it come out of one task.

    Products are joined while the lines are narrow: if they are too many to be sent to
    every executor, the lines are shuffled for them.
    """
    oc = orders_with_customers(orders, customers).withColumnRenamed("order_id", "__o_id")
    p = _product_dim(products)
    marks = []
    if health:
        oc, p = _with_first(oc, "__o_id", "__o_first"), _with_first(p, "__p_id", "__p_first")
        first_order, first_product = (F.coalesce(c, F.lit(True)) for c in ("__o_first", "__p_first"))
        marks = [(first_order & first_product).alias("counted"),
                 (F.col("__o_id").isNull() & first_product).alias("no_order"),
                 (F.col("__p_id").isNull() & first_order).alias("no_product")]
    lines = order_details.select(*LINE_COLUMNS)
    lines = lines.join(p, lines["product_id"] == p["__p_id"], "left")
    joined = (_beside_their_orders(lines, oc, group) if group is not None
              else lines.join(oc, lines["order_id"] == oc["__o_id"], "left"))
    return joined.select(
        "order_id", "product_id", "customer_id", "employee_id", "order_date",
        "customer_name", "customer_country", "product_name", "category_id", "supplier_id",
        "quantity", "unit_price", "discount",
        to_double(line_total_cents("quantity", "unit_price", "discount")).alias("line_total"), *marks,
    )


def batch_silver_lines(batch_orders: DataFrame, batch_lines: DataFrame, customers: DataFrame,
                       products: DataFrame, tag: str | None = None) -> DataFrame:
    """Batch Silver candidate (11 columns) with the exact, unrounded amount.

    Batch orders inner-join batch lines on ``order_id`` (orphans on either
    side drop out, repeats multiply), then customers and products are
    left-joined.  With ``tag`` (a column of the orders, such as a batch id) many
    batches are built at once: lines join every tagged row of their order, and
    the tag is kept as a last column.
    """
    o = batch_orders.select("order_id", "customer_id", "order_date", *([tag] if tag else []))
    c = _customer_dim(customers)
    o = o.join(c, o["customer_id"] == c["__c_id"], "left").drop("__c_id").withColumnRenamed(
        "order_id", "__o_id")
    lines = batch_lines.select(*LINE_COLUMNS)
    p = _product_dim(products, with_ids=False)
    joined = (
        lines.join(o, lines["order_id"] == o["__o_id"], "inner")
        .join(p, lines["product_id"] == p["__p_id"], "left")
    )
    return joined.select(
        lines["order_id"], "order_date", "customer_id", "customer_name", "customer_country",
        lines["product_id"], "product_name", lines["quantity"], lines["unit_price"],
        lines["discount"],
        to_double(exact_line_amount("quantity", "unit_price", "discount")).alias("line_total"),
        *([tag] if tag else []),
    )


def flat_sales_lines(orders: DataFrame, customers: DataFrame, employees: DataFrame,
                     order_details: DataFrame, products: DataFrame) -> DataFrame:
    """Inner star join into the eight flat sales columns.

    A NULL key or a missing partner drops the line; repeated rows on any
    side multiply.
    """
    o = orders.select(F.col("order_id").alias("__o_id"), "customer_id", "employee_id", "order_date")
    c = customers.select(F.col("customer_id").alias("__c_id"), F.col("company_name").alias("customer"))
    e = employees.select(
        F.col("employee_id").alias("__e_id"),
        full_name("first_name", "last_name").alias("employee"),
    )
    oce = (
        o.join(c, o["customer_id"] == c["__c_id"], "inner")
        .join(e, o["employee_id"] == e["__e_id"], "inner")
        .select("__o_id", "order_date", "customer", "employee")
    )
    lines = order_details.select(*LINE_COLUMNS)
    p = products.select(F.col("product_id").alias("__p_id"), "product_name")
    joined = (
        lines.join(oce, lines["order_id"] == oce["__o_id"], "inner")
        .join(p, lines["product_id"] == p["__p_id"], "inner")
    )
    return joined.select(
        lines["order_id"], "order_date", "customer", "employee", "product_name",
        lines["quantity"], lines["unit_price"], lines["discount"],
    )


# The same five-table join as SQL text, for a source database that runs it
# itself (and for Spark SQL over registered source views).
SALES_JOIN_SQL = """
SELECT d.order_id, o.order_date, c.company_name AS customer,
       e.first_name || ' ' || e.last_name AS employee,
       p.product_name, d.quantity, d.unit_price, d.discount
FROM order_details d
JOIN sales_orders o ON d.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN employees e ON o.employee_id = e.employee_id
JOIN products p ON d.product_id = p.product_id
"""
