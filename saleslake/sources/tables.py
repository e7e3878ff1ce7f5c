"""Source tables of the order system, read from Parquet.

A source folder holds one Parquet dataset per table, named
``{table}.parquet`` (a file or a folder of parts).  Schemas come from the
Parquet footers; no inference, cast or clean-up happens on read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ORDERS = "sales_orders"
ORDER_DETAILS = "order_details"
CUSTOMERS = "customers"
PRODUCTS = "products"
EMPLOYEES = "employees"
LAKE_FILES = "lake_files"
LOAD_BATCHES = "load_batches"

# Source tables copied to Bronze, with the Bronze name of each.
BRONZE_NAMES = {
    ORDERS: "orders",
    ORDER_DETAILS: "order_details",
    CUSTOMERS: "customers",
    PRODUCTS: "products",
}

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_identifier(name: str) -> str:
    """Accept only plain identifiers as table names.

    Table names end up in paths and in SQL sent to a source database, so
    anything else (dots, quotes, spaces, separators) is rejected.
    """
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{check_identifier(table)}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table with the schema stored in its files."""
    return spark.read.parquet(table_path(source_dir, table))


@dataclass
class Sources:
    """Lazily read source tables of one source folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def order_details(self) -> DataFrame:
        return self.table(ORDER_DETAILS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def employees(self) -> DataFrame:
        return self.table(EMPLOYEES)

    @property
    def lake_files(self) -> DataFrame:
        return self.table(LAKE_FILES)

    @property
    def load_batches(self) -> DataFrame:
        return self.table(LOAD_BATCHES)
