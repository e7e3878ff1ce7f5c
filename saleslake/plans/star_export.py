"""Sales as a star schema for reporting tools: one fact and four dimensions.

A reporting tool joins the fact to a dimension and sums.  That is right only if
no dimension key occurs twice and every fact row finds a member, so both are
checked before an export replaces the last one.  Values that are missing, or that
no dimension knows, lead to the dimension's member ``unknown``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.money import line_total_cents, sum_amounts, to_double
from saleslake.operators.quality import QualityError
from saleslake.operators.versions import latest_versions
from saleslake.plans.publish import new_run_id
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources

DIMENSIONS = ("customer", "product", "employee", "date")
FACT = "star_sales"
UNKNOWN = "unknown"


def member_key(value: Column | str) -> Column:
    """The key of a value's member.  The prefix keeps an id ``unknown`` apart from the unknown member."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit("id:"), value.cast("string")), F.lit(UNKNOWN))


def members(table: DataFrame, key: str) -> DataFrame:
    """One row per id of a table.  Of rows that share an id, the greatest gives the details."""
    rest = [c for c in table.columns if c != key]
    return (table.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*rest)).alias("row"))
            .select(member_key(key).alias("member"), key, "row.*"))


def _known(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``df`` with ``key`` set to NULL where ``table`` doesn't have it; no row is lost or repeated."""
    ids = table.select(F.col(key).alias("__id")).distinct()
    return df.join(ids, df[key] == ids["__id"], "left").withColumn(key, F.col("__id")).drop("__id")


def fact_rows(src: Sources) -> DataFrame:
    """Every order line once, with the members of its order's newest version."""
    orders = latest_versions(src.orders).select("order_id", "customer_id", "employee_id", "order_date")
    orders = _known(_known(orders, src.customers, "customer_id"), src.employees, "employee_id")
    lines = src.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    return _known(lines.join(orders, "order_id", "left"), src.products, "product_id").select(
        "order_id", *[member_key(c).alias(d) for d, c in zip(
            DIMENSIONS, ("customer_id", "product_id", "employee_id", "order_date"))],
        "order_date", "quantity", "unit_price", "discount",
        to_double(line_total_cents("quantity", "unit_price", "discount")).alias("line_total"))


def _days(fact: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last order date."""
    span = fact.agg(F.min("order_date").alias("low"), F.max("order_date").alias("high")).where("low is not null")
    return span.select(F.explode(F.sequence("low", "high")).alias("day")).select(
        member_key("day").alias("member"), "day", F.year("day").alias("year"), F.month("day").alias("month"))


def describe_dimension(fact: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """Members and joined sales of one dimension, with what would break the join.

    The fact is summed by member first, so that a frequent member is one row in
    the join.
    """
    sums = fact.groupBy(F.col(name).alias("used")).agg(
        F.count(F.lit(1)).alias("lines"), sum_amounts("line_total").alias("sales"))
    both = dimension.select("member").join(sums, F.col("member") == F.col("used"), "full")
    return both.agg(
        F.lit(name).alias("dimension"), F.count("member").alias("members"),
        F.coalesce(F.sum(F.when(F.col("member") == UNKNOWN, F.col("lines"))), F.lit(0)).alias("unknown_lines"),
        sum_amounts(F.when(F.col("member").isNotNull(), F.col("sales"))).alias("total_sales"),
        (F.count("member") - F.count_distinct("member")).alias("repeated"),
        F.count_if(F.col("member").isNull()).alias("without_member"))


def export_star(spark: SparkSession, src: Sources, lake: lk.Lake) -> DataFrame:
    """Write the fact and its dimensions, check them, then let them replace the last export in one step.

    One row per dimension: ``dimension, members, unknown_lines, total_sales``.
    """
    run = new_run_id()
    lk.write_replace(fact_rows(src), lake.gold_run(run, FACT))
    fact = lk.read_parquet(spark, lake.gold_run(run, FACT))
    tables = {"customer": members(src.customers, "customer_id"), "product": members(src.products, "product_id"),
              "employee": members(src.employees, "employee_id"), "date": _days(fact)}
    unknown = spark.range(1).select(F.lit(UNKNOWN).alias("member"))
    reports = []
    for name, table in tables.items():
        path = lake.gold_run(run, f"star_{name}")
        lk.write_replace(table.unionByName(unknown, allowMissingColumns=True), path)
        reports.append(describe_dimension(fact, lk.read_parquet(spark, path), name))
    report = reduce(DataFrame.unionByName, reports).collect()
    if bad := [r.asDict() for r in report if r.repeated or r.without_member]:
        raise QualityError(f"the star export's joins would lose or repeat lines: {bad}")
    current = lk.read_current(spark, lake)
    exported = dict.fromkeys([FACT, *[f"star_{d}" for d in DIMENSIONS]], run)
    lk.switch_current(spark, lake, replace(current, marts=current.marts | exported))
    return spark.createDataFrame(
        [(r.dimension, r.members, r.unknown_lines, r.total_sales) for r in report],
        "dimension string, members long, unknown_lines long, total_sales double")
