"""Sales as they were known at earlier times, from the versions of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.dates import utc_day
from saleslake.functions.money import line_total_cents

MEASURES = ("lines", "priced", "cents")


def month_end_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``(order_id, customer_id, as_of)``: each order's newest version of every month that wrote one.

    ``as_of`` is the month's last day in UTC.  On a tie in time a row of
    ``changes`` wins.
    """
    both = (orders.select("order_id", "customer_id", F.struct("modified_at", F.lit(0)).alias("version"))
            .unionByName(changes.select("order_id", "customer_id", F.struct("modified_at", F.lit(1)).alias("version"))))
    return (both.groupBy("order_id", F.last_day(utc_day("version.modified_at")).alias("as_of"))
            .agg(F.max_by(F.struct("customer_id"), "version").alias("newest"))
            .select("order_id", "newest.customer_id", "as_of"))


def country_sales_as_known(orders: DataFrame, changes: DataFrame, order_details: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """``(as_of, customer_country, lines, total_sales)`` at the end of every month with a new version.

    An order isn't repeated for each month.  A version adds its order's lines to
    its customer in the month it was written, and takes them away in the month of
    the next version.  Running sums of these changes give each month's totals, so
    the work grows with the versions and not with versions times months.
    """
    versions = month_end_versions(orders, changes).withColumn(
        "until", F.lead("as_of").over(Window.partitionBy("order_id").orderBy("as_of")))
    cents = line_total_cents("quantity", "unit_price", "discount")
    booked = order_details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(cents).alias("priced"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(38,2)").alias("cents"))
    moved = F.array(F.struct("as_of", *MEASURES),
                    F.struct(F.col("until").alias("as_of"), *[(-F.col(m)).alias(m) for m in MEASURES]))
    changed = (versions.join(booked, "order_id").select("customer_id", F.inline(moved)).where("as_of is not null")
               .groupBy("customer_id", "as_of").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    names = customers.select(F.col("customer_id").alias("__id"), F.col("country").alias("customer_country"))
    by_country = (changed.join(names, changed["customer_id"] == names["__id"], "left")
                  .groupBy("customer_country", "as_of").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    running = Window.partitionBy("customer_country").orderBy("as_of")
    totals = by_country.select("customer_country", "as_of", F.lead("as_of").over(running).alias("until"),
                               *[F.sum(m).over(running).alias(m) for m in MEASURES])
    # One entry per calendar month, however large the tables are.
    written = [F.last_day(utc_day("modified_at")).alias("as_of")]
    months = [r.as_of for r in orders.select(*written).union(changes.select(*written)).distinct().collect()]
    shown = F.filter(F.array(*map(F.lit, sorted(months))).cast("array<date>"),
                     lambda day: (day >= F.col("as_of")) & (F.col("until").isNull() | (day < F.col("until"))))
    return (totals.where("lines > 0").withColumn("as_of", F.explode(shown))
            .select("as_of", "customer_country", "lines",
                    F.when(F.col("priced") > 0, F.col("cents")).cast("double").alias("total_sales")))
