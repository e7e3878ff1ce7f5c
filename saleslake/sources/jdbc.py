"""Reading the order system's tables from its database over JDBC.

Reads are parallel: a numeric key (``order_id`` for the order tables) is
split into ``num_partitions`` ranges between its bounds, and each range is
one query; Spark's JDBC reader makes the first range open below and the
last open above, so no row is lost or read twice.  Filters and column
pruning are pushed into the queries.  Table names are checked to be plain
identifiers before they reach any SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from saleslake.sources.tables import check_identifier, read_table

# Numeric keys to split parallel reads on, per table.
PARTITION_COLUMNS = {
    "sales_orders": "order_id",
    "order_details": "order_id",
    "products": "product_id",
    "employees": "employee_id",
}


@dataclass(frozen=True)
class JdbcSource:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 64
    fetch_size: int = 10_000


def _bounds(spark: SparkSession, src: JdbcSource, table: str, column: str) -> tuple[int, int] | None:
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(src.url, q, properties=src.properties).first()
    d = {k.lower(): v for k, v in row.asDict().items()} if row is not None else {}
    if d.get("lo") is None:
        return None
    return int(d["lo"]), int(d["hi"])


def extract_table(spark: SparkSession, src: JdbcSource, table: str) -> DataFrame:
    """Every row and column of one table, read in parallel key ranges."""
    table = check_identifier(table)
    props = {**src.properties, "fetchsize": str(src.fetch_size)}
    column = PARTITION_COLUMNS.get(table)
    if column:
        b = _bounds(spark, src, table, column)
        if b is not None and b[1] > b[0]:
            return spark.read.jdbc(src.url, table, column=column, lowerBound=b[0],
                                   upperBound=b[1] + 1, numPartitions=src.num_partitions,
                                   properties=props)
    return spark.read.jdbc(src.url, table, properties=props)


def extract_query(spark: SparkSession, src: JdbcSource, query: str) -> DataFrame:
    """The result of a query run inside the source database."""
    return (spark.read.format("jdbc").option("url", src.url).option("query", query)
            .options(**src.properties).option("fetchsize", str(src.fetch_size)).load())


def read_source_table(spark: SparkSession, source, table: str) -> DataFrame:
    """A source table from a database (``JdbcSource``) or a Parquet source folder."""
    if isinstance(source, JdbcSource):
        return extract_table(spark, source, table)
    return read_table(spark, source, check_identifier(table))


def run_source_query(spark: SparkSession, source, query: str, tables: tuple[str, ...]) -> DataFrame:
    """Run a query where the source lives: in the database, or over the
    folder's tables registered as temporary views."""
    if isinstance(source, JdbcSource):
        return extract_query(spark, source, query)
    for t in tables:
        read_table(spark, source, t).createOrReplaceTempView(check_identifier(t))
    return spark.sql(query)
