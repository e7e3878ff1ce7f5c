"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from saleslake.jobs import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    src = data_dir(folder)
    est = {(r["year"], r["month"]): r["customers_est"]
           for r in reports.approx_distinct_customers_by_month(spark, src).collect()}
    o = spark.read.parquet(f"{src}/sales_orders.parquet")
    exact = {(r["y"], r["m"]): r["n"] for r in o.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")
    ).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n == 0:
            assert est[k] == 0
        else:
            assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    src = data_dir(folder)
    got = reports.approx_line_total_quantiles(spark, src).collect()
    silver = reports.star_join_left(spark, src).where(F.col("line_total").isNotNull())
    values: dict = {}
    for r in silver.select("customer_country", "line_total").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {r["customer_country"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["customer_country"]])
        n = len(v)
        assert r["lines"] == n
        for q, x in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            target = q * n
            # Some rank of x among the sorted values lies within 1% of n of the target.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, q)
