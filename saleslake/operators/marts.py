"""Gold marts and their reconciliation with Silver.

Every money sum is exact: Silver line totals are whole cents, read back as
``decimal(38,2)``, summed in decimal and rounded half-up to cents, so a sum
does not depend on partitioning or row order and the Silver total can be
compared with each mart's total for equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions.dates import calendar_month, calendar_year
from saleslake.functions.money import CENTS_DECIMAL, as_cents, sum_amounts, sum_cents, to_double
from saleslake.session import checkpoint_root

MARTS = ("sales_by_country", "sales_by_month", "sales_by_product")

MART_KEYS = {
    "sales_by_country": ["customer_country"],
    "sales_by_month": ["year", "month"],
    "sales_by_product": ["product_id", "product_name"],
}


def sales_by_country(silver: DataFrame) -> DataFrame:
    """Sales per customer country as stored (NULL is its own group)."""
    return silver.groupBy("customer_country").agg(
        sum_amounts("line_total").alias("total_sales"))


def sales_by_month(silver: DataFrame) -> DataFrame:
    """Sales per calendar month of the order date; empty months are absent."""
    return (
        silver.select(
            calendar_year("order_date").alias("year"),
            calendar_month("order_date").alias("month"),
            "line_total",
        )
        .groupBy("year", "month")
        .agg(sum_amounts("line_total").alias("total_sales"))
    )


def sales_by_product(silver: DataFrame) -> DataFrame:
    """Units and sales per (product_id, product_name)."""
    return silver.groupBy("product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        sum_amounts("line_total").alias("total_sales"),
    )


# The groupings of the marts and of the grand total, by grouping id: its bits follow the
# columns, most significant first, and are set for columns that a grouping leaves out.
GROUP_COLUMNS = ["customer_country", "year", "month", "product_id", "product_name"]
GROUPINGS = {
    "sales_by_country": 0b01111, "sales_by_month": 0b10011, "sales_by_product": 0b11100, "__total": 0b11111,
}


#: What a group's lines add up to: all lines, units, lines with units, cents, lines with an amount.
SUMS = ["lines", "units", "unit_lines", "cents", "cent_lines"]


def mart_sums(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """What some Silver rows add to the groups of each mart and to the grand total.

    One row per ``mart`` and group, with the exact ``SUMS`` of the ``added`` rows less
    those of the ``removed`` ones.  So the sums of a changed Silver are the earlier ones
    plus those of the change (:func:`added_sums`).
    """
    rows = added.select("*", F.lit(1).alias("sign"))
    if removed is not None:
        rows = rows.unionByName(removed.select("*", F.lit(-1).alias("sign")))
    cents = as_cents("line_total")
    rows = rows.select(
        "customer_country", calendar_year("order_date").alias("year"), calendar_month("order_date").alias("month"),
        "product_id", "product_name", "sign", (F.col("quantity") * F.col("sign")).alias("units"),
        F.when(F.col("sign") < 0, -cents).otherwise(cents).alias("cents"))
    name = F.create_map(*[F.lit(x) for mart, gid in GROUPINGS.items() for x in (gid, mart)])

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return rows.groupingSets([MART_KEYS[m] for m in MARTS] + [[]], *GROUP_COLUMNS).agg(
        F.element_at(name, F.grouping_id().cast("int")).alias("mart"),
        total(F.col("sign")).alias("lines"),
        total(F.col("units")).cast("bigint").alias("units"),
        total(F.when(F.col("units").isNotNull(), F.col("sign"))).alias("unit_lines"),
        total(F.col("cents")).cast(CENTS_DECIMAL).alias("cents"),
        total(F.when(F.col("cents").isNotNull(), F.col("sign"))).alias("cent_lines"),
    ).select("mart", *GROUP_COLUMNS, *SUMS)


def added_sums(sums: DataFrame) -> DataFrame:
    """Sums and later changes of them as one row per group; groups that lost their last line are gone."""
    return (sums.groupBy("mart", *GROUP_COLUMNS)
            .agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in SUMS]).where(F.col("lines") > 0))


def marts_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The marts and the grand total, as :func:`build_marts` gives them, from one row of sums per group."""
    units = F.when(F.col("unit_lines") > 0, F.col("units")).alias("units_sold")
    sales = to_double(F.when(F.col("cent_lines") > 0, F.col("cents")))
    built = {}
    for mart in MARTS:
        built[mart] = sums.where(F.col("mart") == mart).select(
            *MART_KEYS[mart], *([units] if mart == "sales_by_product" else []), sales.alias("total_sales"))
    built["__total"] = sums.where(F.col("mart") == "__total").agg(F.max(sales).alias("silver_total"))
    return built


def build_marts(silver: DataFrame, persist: bool = False) -> dict[str, DataFrame]:
    """All three marts from one scan and one shuffle of Silver.

    A single grouping-sets aggregate computes the three groupings and the
    grand total together; partial aggregates are combined map-side, so the
    shuffle carries one row per group and map task.  The small result is
    split into the marts by grouping id.  With ``persist`` the small
    aggregate is stored at once, so checking, reconciling and writing the marts
    scan Silver once.
    """
    base = silver.select(
        "customer_country",
        calendar_year("order_date").alias("year"),
        calendar_month("order_date").alias("month"),
        "product_id", "product_name", "quantity", as_cents("line_total").alias("cents"),
    )
    agg = base.groupingSets(
        [["customer_country"], ["year", "month"], ["product_id", "product_name"], []],
        "customer_country", "year", "month", "product_id", "product_name",
    ).agg(
        F.grouping_id().alias("__gid"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        sum_cents("cents").alias("total_sales"),
    )
    if persist:
        checkpoint_root(silver.sparkSession)
        agg = agg.checkpoint()
    # grouping_id bits follow the column list: customer_country, year,
    # month, product_id, product_name (most significant first).
    gid_country = 0b01111
    gid_month = 0b10011
    gid_product = 0b11100
    gid_total = 0b11111
    return {
        "sales_by_country": agg.where(F.col("__gid") == gid_country).select(
            "customer_country", "total_sales"),
        "sales_by_month": agg.where(F.col("__gid") == gid_month).select(
            "year", "month", "total_sales"),
        "sales_by_product": agg.where(F.col("__gid") == gid_product).select(
            "product_id", "product_name", "units_sold", "total_sales"),
        # A grouped aggregate gives no row on empty input; the global max
        # over the (at most one) total row always gives one row.
        "__total": agg.where(F.col("__gid") == gid_total).agg(
            F.max("total_sales").alias("silver_total")),
    }


def sorted_for_write(name: str, mart: DataFrame) -> DataFrame:
    """The order each mart is written in: highest sales first, months oldest first."""
    if name == "sales_by_month":
        return mart.orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
    keys = MART_KEYS[name]
    return mart.orderBy(F.col("total_sales").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def grand_total(silver: DataFrame) -> DataFrame:
    """One row: ``total`` = exact rounded sum of Silver line totals."""
    return silver.agg(sum_amounts("line_total").alias("total"))


def reconcile(silver_total: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: ``(mart, mart_rows, silver_total, gold_total, ok)``.

    ``silver_total`` is a one-row frame; each mart is reduced to one row and
    the one-row total is broadcast to them on a constant key.
    """
    parts = []
    for name in MARTS:
        m = marts[name].agg(
            F.count(F.lit(1)).cast("bigint").alias("mart_rows"),
            sum_amounts("total_sales").alias("gold_total"),
        ).select(F.lit(name).alias("mart"), "mart_rows", "gold_total")
        parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = silver_total.select(F.lit(1).alias("__k"), "silver_total")
    joined = out.withColumn("__k", F.lit(1)).join(F.broadcast(total), "__k")
    return joined.select(
        "mart", "mart_rows", "silver_total", "gold_total",
        F.col("silver_total").eqNullSafe(F.col("gold_total")).alias("ok"),
    )
