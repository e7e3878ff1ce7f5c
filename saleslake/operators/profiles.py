"""Profiles of a table's columns per month, kept as summaries that can be merged.

A month's summary holds, per column, its number of values, a sketch of its
distinct values and, for numbers, a sketch of their quantiles.  A new month adds
its own summary; figures over any months come from merged summaries, without
reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from saleslake.functions.dates import utc_day

#: Binary logarithm of a distinct sketch's buckets: a standard error of 0.8%.
DISTINCT_BUCKETS = 14
#: Size of a quantile sketch: ranks are off by about 0.2%.
QUANTILE_SIZE = 2048

SUMMARY_SCHEMA = "column_name string, rows long, filled long, distinct binary, quantiles binary, month date"


def month_of(time: Column | str) -> Column:
    """First day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_day(time), "month")


def _summary(df: DataFrame, name: str) -> Column:
    value = F.col(name)
    # The sketch skips empty text, so each value gets a mark in front.
    text = F.concat(F.lit("="), value.cast("string"))
    number = isinstance(df.schema[name].dataType, NumericType)
    return F.struct(
        F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(value).alias("filled"),
        F.hll_sketch_agg(text, DISTINCT_BUCKETS).alias("distinct"),
        (F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE) if number
         else F.lit(None).cast("binary")).alias("quantiles"))


def store_summaries(df: DataFrame, time: str, path: str) -> None:
    """Store a summary of every month in ``df``, replacing those of the same months only."""
    (df.groupBy(month_of(time).alias("month")).agg(F.array(*[_summary(df, c) for c in df.columns]).alias("columns"))
     .select("month", F.inline("columns"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per column over all months of ``summaries``."""
    return summaries.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("filled").alias("filled"),
        F.hll_union_agg("distinct").alias("distinct"),
        F.when(F.count("quantiles") > 0, F.kll_merge_agg_double("quantiles")).alias("quantiles"))


def describe(summaries: DataFrame) -> DataFrame:
    """``rows``, ``nulls``, ``distinct_est`` and ``median_est`` (NULL but for numbers) in place of the sketches."""
    estimate = F.hll_sketch_estimate("distinct").cast("double")
    median = F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))
    return summaries.select(
        *[c for c in ("month",) if c in summaries.columns], "column_name", "rows",
        (F.col("rows") - F.col("filled")).alias("nulls"), estimate.alias("distinct_est"),
        F.when((F.col("filled") > 0) & F.col("quantiles").isNotNull(), median).alias("median_est"))
