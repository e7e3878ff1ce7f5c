"""Data quality rules: reports as DataFrames, gates that stop a job.

Each check returns report rows; a gate turns a failing report into an
exception.  Row rules of one mart are fused into a single aggregate (one
scan), and uniqueness is a separate ``groupBy`` because distinct counts
cannot share that pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from saleslake.functions.text import is_blank
from saleslake.operators.relational import key_health, orphan_count


class QualityError(RuntimeError):
    """A check failed and the job must stop."""


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


# ---------------------------------------------------------------- inputs

def required_columns_report(spark, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required name: ``(position, column_name, present)``.

    Names match case-sensitively; extra columns are allowed.
    """
    present = set(df.columns)
    rows = [(i + 1, name, name in present) for i, name in enumerate(required)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean")


def require_inputs(tables: dict[str, DataFrame], required: dict[str, Sequence[str]]) -> None:
    """Fail naming every column that the tables lack (case-sensitive; extra columns are allowed)."""
    missing = [f"{t}.{c}" for t, columns in required.items() for c in columns if c not in tables[t].columns]
    if missing:
        raise QualityError("missing required columns: " + ", ".join(missing))


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail naming every missing required column; return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise QualityError("missing required columns: " + ", ".join(missing))
    return df


def primary_key_report(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``(table, rows, distinct_keys, duplicates, passed)`` per table."""
    parts = []
    for name, (df, keys) in tables.items():
        parts.append(key_health(df, keys).select(
            F.lit(name).alias("table"), "rows", "distinct_keys",
            (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
            (F.col("rows") == F.col("distinct_keys")).alias("passed"),
        ))
    return _union(parts)


def foreign_key_report(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """``(relation, orphans, passed)`` per (name, child, key, parent, key)."""
    parts = []
    for name, child, ckey, parent, pkey in relations:
        parts.append(orphan_count(child, parent, ckey, pkey).select(
            F.lit(name).alias("relation"), "orphans",
            (F.col("orphans") == 0).alias("passed")))
    return _union(parts)


def range_report(tables: dict[str, DataFrame], key: str, start: int, end: int) -> DataFrame:
    """``(source_table, rows, outside, passed)``: keys outside ``[start, end]``."""
    parts = []
    for name, df in tables.items():
        c = F.col(key)
        parts.append(df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            count_if((c < F.lit(start)) | (c > F.lit(end))).alias("outside"),
        ).select(F.lit(name).alias("source_table"), "rows", "outside",
                 (F.col("outside") == 0).alias("passed")))
    return _union(parts)


def dimension_match_report(joined: DataFrame) -> DataFrame:
    """``(rows, null_product_name, null_customer_name, passed)``."""
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(F.col("product_name").isNull()).alias("null_product_name"),
        count_if(F.col("customer_name").isNull()).alias("null_customer_name"),
    ).withColumn("passed", (F.col("null_product_name") == 0) & (F.col("null_customer_name") == 0))


# ---------------------------------------------------------------- marts

def _blank_or_null(c: str) -> Column:
    return is_blank(c)


# The thirteen content rules, in the order the gate evaluates them.
GATE_RULES: list[tuple[str, str]] = [
    ("sales_by_country", "not_empty"),
    ("sales_by_country", "required_values"),
    ("sales_by_country", "unique"),
    ("sales_by_country", "non_negative"),
    ("sales_by_month", "not_empty"),
    ("sales_by_month", "required_values"),
    ("sales_by_month", "unique"),
    ("sales_by_month", "month_range"),
    ("sales_by_month", "non_negative"),
    ("sales_by_product", "not_empty"),
    ("sales_by_product", "required_values"),
    ("sales_by_product", "unique"),
    ("sales_by_product", "non_negative"),
]

UNIQUE_KEYS = {
    "sales_by_country": ["customer_country"],
    "sales_by_month": ["year", "month"],
    "sales_by_product": ["product_id"],
}


def required_values_violation(mart: str) -> Column:
    if mart == "sales_by_country":
        return _blank_or_null("customer_country") | F.col("total_sales").isNull()
    if mart == "sales_by_month":
        return F.col("year").isNull() | F.col("month").isNull() | F.col("total_sales").isNull()
    return (F.col("product_id").isNull() | _blank_or_null("product_name")
            | F.col("units_sold").isNull() | F.col("total_sales").isNull())


def non_negative_violation(mart: str) -> Column:
    cond = F.col("total_sales") < 0
    if mart == "sales_by_product":
        cond = cond | (F.col("units_sold") < 0)
    return cond


def month_range_violation() -> Column:
    return (F.col("month") < 1) | (F.col("month") > 12)


def _mart_flags(mart: str, df: DataFrame) -> DataFrame:
    """Each mart row as ``(mart, key, w, rv, nn, mr)``: its unique key as one
    string, weight 1 and its row-rule violations as 0/1 flags."""
    def flag(c: Column) -> Column:
        return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    month = flag(month_range_violation()) if mart == "sales_by_month" else F.lit(0).cast("bigint")
    # to_json of the key struct is one string per distinct key tuple (a
    # NULL field is left out, which no non-NULL value can imitate).
    return df.select(
        F.lit(mart).alias("mart"),
        F.to_json(F.struct(*UNIQUE_KEYS[mart])).alias("key"),
        F.lit(1).cast("bigint").alias("w"),
        flag(required_values_violation(mart)).alias("rv"),
        flag(non_negative_violation(mart)).alias("nn"),
        month.alias("mr"),
    )


def mart_rule_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per rule of each given mart: ``(mart, rule, violations)``.

    The marts are tagged and unioned, then two aggregates cover every rule
    of every mart: rows are summed per (mart, key), and those sums per
    mart, where keys seen more than once give the ``unique`` violations.
    One zero-weight row per mart keeps an empty mart in the result.
    """
    spark = next(iter(marts.values())).sparkSession
    names = list(marts)
    tagged = _union([_mart_flags(m, marts[m]) for m in names])
    present = spark.createDataFrame([(m, None, 0, 0, 0, 0) for m in names],
                                    "mart string, key string, w bigint, rv bigint, nn bigint, mr bigint")
    keyed = tagged.unionByName(present).groupBy("mart", "key").agg(
        F.sum("w").alias("n"), F.sum("rv").alias("rv"), F.sum("nn").alias("nn"),
        F.sum("mr").alias("mr"))
    wide = keyed.groupBy("mart").agg(
        F.when(F.sum("n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("not_empty"),
        F.sum("rv").cast("bigint").alias("required_values"),
        count_if(F.col("n") > 1).alias("unique"),
        F.sum("nn").cast("bigint").alias("non_negative"),
        F.sum("mr").cast("bigint").alias("month_range"),
    )
    rules = ["not_empty", "required_values", "unique", "month_range", "non_negative"]
    stacked = wide.select("mart", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules
    ])).alias("r")).select("mart", "r.*")
    applicable = F.lit(False)
    for m, r in GATE_RULES:
        applicable = applicable | ((F.col("mart") == m) & (F.col("rule") == r))
    return stacked.where(applicable)


def gate_report(marts: dict[str, DataFrame]) -> DataFrame:
    """The gate's rows, in rule order, up to and including the first failure.

    ``(mart, rule, violations, passed)``.  The rule counts hold exactly
    thirteen rows, so they are gathered into one partition, where the cut
    after the first failure and the rule order need no further shuffle.
    """
    order = {rule: i for i, rule in enumerate(GATE_RULES)}
    allrules = mart_rule_counts(
        {m: marts[m] for m in ("sales_by_country", "sales_by_month", "sales_by_product")}
    ).coalesce(1)
    ordinal = F.lit(None).cast("int")
    for (m, r), i in order.items():
        ordinal = F.when((F.col("mart") == m) & (F.col("rule") == r), F.lit(i)).otherwise(ordinal)
    ranked = allrules.withColumn("__ord", ordinal).withColumn(
        "__first_fail",
        F.min(F.when(F.col("violations") > 0, F.col("__ord"))).over(Window.partitionBy(F.lit(1))),
    )
    kept = ranked.where(F.col("__first_fail").isNull() | (F.col("__ord") <= F.col("__first_fail")))
    return kept.sortWithinPartitions("__ord").select(
        "mart", "rule", "violations", (F.col("violations") == 0).alias("passed"))


def enforce(report: DataFrame, label: str, passed: str = "passed") -> list:
    """Collect a small report and raise if any row did not pass."""
    rows = report.collect()
    bad = [r for r in rows if not r[passed]]
    if bad:
        raise QualityError(f"{label} failed: " + "; ".join(str(r.asDict()) for r in bad))
    return rows


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
