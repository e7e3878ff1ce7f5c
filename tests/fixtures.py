"""A small, clean order system built by the tests (all rows are made up).

Every order has lines and every line names a known product and a known
customer, so incremental batches pass their checks.  ``load_batches`` has
a committed first batch, a failed attempt and a batch committed for the
orders table only.
"""

from __future__ import annotations

import datetime as dt
import os

UTC = dt.timezone.utc

ORDERS_SCHEMA = (
    "order_id bigint, customer_id string, employee_id bigint, order_date date, required_date date, "
    "shipped_date date, ship_via bigint, freight double, ship_name string, ship_address string, "
    "ship_city string, ship_region string, ship_postal_code string, ship_country string, "
    "modified_at timestamp")
LINES_SCHEMA = "order_id bigint, product_id bigint, unit_price double, quantity bigint, discount double"
CUSTOMERS_SCHEMA = ("customer_id string, company_name string, contact_name string, contact_title string, "
                    "address string, city string, region string, postal_code string, country string, "
                    "phone string, fax string")
PRODUCTS_SCHEMA = ("product_id bigint, product_name string, supplier_id bigint, category_id bigint, "
                   "quantity_per_unit string, unit_price double, units_in_stock bigint, "
                   "units_on_order bigint, reorder_level bigint, discontinued boolean")
EMPLOYEES_SCHEMA = ("employee_id bigint, last_name string, first_name string, title string, "
                    "title_of_courtesy string, birth_date date, hire_date date, address string, "
                    "city string, region string, postal_code string, country string, home_phone string, "
                    "extension string, reports_to bigint, notes string")
BATCHES_SCHEMA = ("batch_id string, source_table string, start_key bigint, end_key bigint, "
                  "status string, recorded_at timestamp")


def order(oid: int, cust: str, day: int, version: int = 0) -> tuple:
    d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=version)
    return (oid, cust, 1, d, d, None, 1, 1.5 + version, "n", "a", "c", None, "p", "X", ts)


def build(spark, root: str, n_orders: int = 60, committed_end: int = 1020) -> str:
    customers = [("C1", "Alpha", None, None, None, None, None, None, "Spain", None, None),
                 ("C2", "Beta", None, None, None, None, None, None, " Peru ", None, None),
                 ("C3", "Gamma", None, None, None, None, None, None, None, None, None)]
    products = [(p, f"P{p}", 1, 1, None, 1.0, 0, 0, 0, False) for p in (1, 2, 3)]
    employees = [(1, "Doe ", "Jo", None, None, None, None, None, None, None, None, None, None, None,
                  None, None)]
    orders, lines = [], []
    for i in range(n_orders):
        oid = 1001 + i
        orders.append(order(oid, ["C1", "C2", "C3"][i % 3], i))
        lines.append((oid, 1, 0.125, 1 + i % 4, 0.0))
        lines.append((oid, 2 + i % 2, 19.99, 3, 0.15))
    orders.append(order(1005, "C2", 4, version=5))  # a later version of an order
    lines.append(lines[0])  # an exact repeated line
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    batches = [
        (f"1001_{committed_end}", "orders", 1001, committed_end, "committed", t0 + dt.timedelta(days=20)),
        (f"1001_{committed_end}", "order_details", 1001, committed_end, "committed",
         t0 + dt.timedelta(days=20)),
        ("1021_1030", "orders", 1021, 1030, "failed", t0 + dt.timedelta(days=30)),
        ("1021_1030", "orders", 1021, 1030, "committed", t0 + dt.timedelta(days=31)),
    ]
    tables = {
        "sales_orders": (orders, ORDERS_SCHEMA), "order_details": (lines, LINES_SCHEMA),
        "customers": (customers, CUSTOMERS_SCHEMA), "products": (products, PRODUCTS_SCHEMA),
        "employees": (employees, EMPLOYEES_SCHEMA), "load_batches": (batches, BATCHES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
