"""Operators keep every row they should, replace every row they should, and stop on what they can't hold."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import fixtures
from conftest import data_dir
from saleslake.functions.money import exact_line_amount, line_total_cents
from saleslake.jobs import files, incremental, pipelines, reports
from saleslake.operators import joins
from saleslake.operators.cursor import covering_batches
from saleslake.operators.quality import QualityError
from saleslake.operators.relational import descendants, orphans, with_position
from saleslake.plans import full_load
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    return fixtures.build(spark, str(tmp_path_factory.mktemp("whole")))


@pytest.mark.parametrize("partitions", [3, 16])
def test_positions_number_all_rows_with_their_other_columns(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(20_000).select(
            F.pmod(F.col("id") * 7919, F.lit(20_000)).alias("key"), F.repeat(F.lit("x"), 50).alias("other"), "id")
        got = with_position(rows.repartition(5), [F.col("key")])
        assert got.count() == 20_000
        assert got.where("position != key + 1 or other is null").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_an_empty_silver_can_be_read(spark, mini, tmp_path):
    src = Sources(spark, mini)
    lake = lk.Lake(str(tmp_path / "lake"))
    lk.write_silver(lake, joins.silver_lines(src.order_details.limit(0), src.orders, src.customers, src.products))
    assert lk.read_silver(spark, lake).count() == 0


def test_amounts_with_many_decimals_are_exact_or_refused(spark):
    schema = "quantity bigint, unit_price double, discount double"
    one = spark.createDataFrame([(1000, 0.12345, 0.0)], schema)
    amount = line_total_cents("quantity", "unit_price", "discount")
    assert one.select(amount).first()[0] == Decimal("123.45")
    for row in ((10**13, 1.0, 0.0), (1, 0.1234567, 0.0), (1, 1.0, 0.12345678)):
        with pytest.raises(Exception, match="can't hold"):
            spark.createDataFrame([row], schema).select(
                exact_line_amount("quantity", "unit_price", "discount")).collect()


def test_strict_gate_and_audit_stop_the_job(spark):
    source = data_dir("sf0.001")
    report = reports.gold_quality_gate(spark, source).collect()
    assert not report[-1].passed and len(report) < 13  # the given tables break a rule before the last
    with pytest.raises(QualityError):
        reports.gold_quality_gate(spark, source, strict=True)
    with pytest.raises(QualityError):
        files.audit_dataset_files(spark, source, strict=True)


def test_a_batch_can_be_chosen_by_its_range(spark, mini):
    for job in (reports.star_join_batch, incremental.silver_incremental_load):
        orders = {r.order_id for r in job(spark, mini, 1005, 1012).collect()}
        assert orders == set(range(1005, 1013))
    scanned = {r.source_table: (r.min_order_id, r.max_order_id)
               for r in incremental.bronze_batch_scan(spark, mini, 1005, 1012).collect()}
    assert scanned == {"orders": (1005, 1012), "order_details": (1005, 1012)}
    with pytest.raises(ValueError):
        reports.star_join_batch(spark, mini, start=1005)


def test_a_failed_refresh_leaves_the_earlier_publication(spark):
    source = data_dir("sf0.001")  # its country mart has blank names, so the gate fails
    total = reports.grand_total(spark, source).first()[0]
    rows = pipelines.published_totals(spark, source).collect()
    assert len(rows) == 3 and {r.silver_total for r in rows} == {total}
    assert len({r.published_total for r in rows}) == 1 and 0 < rows[0].published_total < total


def test_a_passing_refresh_shows_the_whole_silver(spark, tmp_path):
    source = fixtures.build(spark, str(tmp_path))
    customers = spark.read.parquet(f"{source}/customers.parquet").fillna("Chile", ["country"])
    spark.createDataFrame(customers.collect(), customers.schema).write.mode("overwrite").parquet(
        f"{source}/customers.parquet")
    rows = pipelines.published_totals(spark, source).collect()
    assert len(rows) == 3 and all(r.published_total == r.silver_total > 0 for r in rows)


def test_all_missing_input_columns_are_named_before_the_join(spark, mini):
    src = Sources(spark, mini)
    src._cache["customers"] = src.customers.drop("company_name")
    src._cache["products"] = src.products.withColumnRenamed("product_name", "Product_Name")
    with pytest.raises(QualityError, match="customers.company_name, products.product_name"):
        reports.flat_sales_rows(src)


def test_fit_lines_go_onward_to_silver(spark, mini, tmp_path):
    src = Sources(spark, mini)
    lake = lk.Lake(str(tmp_path))
    pipelines.split_lines(src, lake)  # every line is fit
    assert lk.read_silver(spark, lake).count() == reports.star_join_left(spark, mini).count()
    unfit = spark.createDataFrame([(1001, 99, 1.0, 1, 0.0), (1001, 1, None, 1, 0.0)], fixtures.LINES_SCHEMA)
    src._cache["order_details"] = unfit.unionByName(src.order_details.where("order_id = 1002"))
    pipelines.split_lines(src, lake)
    assert {r.order_id for r in lk.read_silver(spark, lake).collect()} == {1002}


def test_ranges_of_all_widths_cover_their_keys(spark):
    ranges = [(-5, 3), (0, 0), (7, 8), (1, 2**40), (63, 64), (9, 4)]
    batches = spark.createDataFrame([(str(i), *r) for i, r in enumerate(ranges)],
                                    "batch_id string, start_key bigint, end_key bigint")
    keys = [-6, -5, 0, 3, 4, 7, 8, 9, 63, 64, 65, 2**40, 2**40 + 1]
    got = covering_batches(spark.createDataFrame([(k,) for k in keys], "order_id bigint"), batches)
    assert sorted((r.order_id, int(r.batch_id)) for r in got.collect()) == sorted(
        (k, i) for k in keys for i, (low, high) in enumerate(ranges) if low <= k <= high)


def test_descendants_end_in_circles_and_reach_all_levels(spark):
    chain = [(i, i - 1) for i in range(1, 12)]  # 0 is unknown
    people = spark.createDataFrame([*chain, (20, 21), (21, 20), (30, 30), (40, None)], "id long, boss long")
    got = {(r.id, r.below) for r in descendants(people, "id", "boss", "below").collect()}
    assert got == {(a, b) for a in range(1, 12) for b in range(a, 12)} | {
        (a, b) for a in (20, 21) for b in (20, 21)} | {(30, 30), (40, 40)}


def _repeated_keys(spark, lines):
    """Tables with repeated orders, customers and products, and lines that miss one or both partners."""
    orders = spark.createDataFrame(
        [(1, "A", 1, None), (1, "A", 1, None), (2, "B", 1, None), (3, None, 1, None), (3, "Z", 1, None)],
        "order_id long, customer_id string, employee_id long, order_date date")
    customers = spark.createDataFrame([("A", "a", None), ("A", "b", None), ("B", "c", None)],
                                      "customer_id string, company_name string, country string")
    products = spark.createDataFrame([(1, "p", 1, 1), (1, "q", 1, 1), (2, "r", 1, 1), (None, "s", 1, 1)],
                                     "product_id long, product_name string, category_id long, supplier_id long")
    details = spark.createDataFrame([(o, p, 1.0, 1, 0.0) for o, p in lines],
                                    "order_id long, product_id long, unit_price double, quantity long, discount double")
    return orders, details, customers, products


@pytest.mark.parametrize("lines", [[(1, 1), (1, 1), (1, 9), (2, 1), (3, 2), (3, None), (7, 1), (7, 2), (8, 9), (None, 1)], []])
def test_key_health_is_counted_while_silver_is_written(spark, tmp_path, lines):
    orders, details, customers, products = _repeated_keys(spark, lines)
    build = full_load.bronze_to_silver(spark, orders, details, customers, products, lk.Lake(str(tmp_path / "lake")))
    relations = {"order_details.order_id -> orders": (details, "order_id", orders),
                 "order_details.product_id -> products": (details, "product_id", products),
                 "orders.customer_id -> customers": (orders, "customer_id", customers)}
    want = {name: orphans(child, parent, key).count() for name, (child, key, parent) in relations.items()}
    assert build.orphans == want
    keys = {k["table"]: (k["rows"], k["distinct_keys"]) for k in build.keys}
    assert keys == {"orders": (5, 3), "customers": (3, 2), "products": (4, 3), "order_details": (len(lines), len(set(lines)))}
    assert build.silver.columns == joins.SILVER_COLUMNS
    plain = joins.silver_lines(details, orders, customers, products)
    assert sorted(map(str, build.silver.collect())) == sorted(map(str, plain.collect()))


def test_batches_without_lines_have_no_silver_rows(spark, tmp_path):
    source = fixtures.build(spark, str(tmp_path / "source"))
    lines = Sources(spark, source).order_details.where("order_id > 1040").toPandas()
    spark.createDataFrame(lines, fixtures.LINES_SCHEMA).write.mode("overwrite").parquet(f"{source}/order_details.parquet")
    assert {tuple(r) for r in incremental.silver_batch_sink(spark, source).collect()} == {("1001_1020", 0), ("1021_1030", 0)}


def test_lines_follow_their_order_into_every_batch(spark):
    orders, details, customers, products = _repeated_keys(spark, [(2, 2), (2, 2), (3, 2)])
    tagged = orders.where("order_id = 2").crossJoin(spark.createDataFrame([("a",), ("b",)], "batch_id string"))
    rows = joins.batch_silver_lines(tagged, details, customers, products, tag="batch_id").collect()
    assert sorted((r.batch_id, r.order_id) for r in rows) == [("a", 2), ("a", 2), ("b", 2), ("b", 2)]
