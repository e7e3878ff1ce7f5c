"""Incremental load: cursor, batch checks, merges that add up to the full load."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import fixtures
from conftest import assert_same_rows, duck, rows_of_spark
from saleslake.jobs import incremental, reports
from saleslake.operators import joins, marts
from saleslake.operators.cursor import read_cursor
from saleslake.plans import full_load
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    return fixtures.build(spark, str(tmp_path_factory.mktemp("mini")))


def _sorted(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_cursor_needs_both_tables(spark, mini):
    # 1021_1030 is committed for orders only, so it does not count.
    assert read_cursor(Sources(spark, mini).load_batches) == 1020


def test_detect_batch_is_a_dry_run(spark, mini):
    r = reports.detect_batch(spark, mini).first()
    assert (r["cursor"], r["start_key"], r["end_key"], r["has_work"]) == (1020, 1021, 1060, True)
    assert r["new_orders"] == 40 and r["new_rows"] == 40


def test_bronze_incremental_load_passes_and_lands(spark, mini):
    r = incremental.bronze_incremental_load(spark, mini).first()
    assert r["passed"] and r["batch_id"] == "1021_1060" and r["order_rows"] == 40
    assert r["line_rows"] == 80


def test_silver_batch_merge_equals_full_up_to_newest(spark, mini):
    got = incremental.silver_batch_merge(spark, mini)
    full = reports.star_join_left(spark, mini).where(F.col("order_id") <= 1060)
    assert _sorted(got) == _sorted(full)


def test_cycle_advances_cursor_last(spark, mini):
    r = incremental.incremental_cycle(spark, mini).first()
    assert (r["previous_cursor"], r["passed"], r["new_cursor"]) == (1020, True, 1060)


def test_catch_up_in_bounded_steps(spark, mini):
    rows = incremental.incremental_catch_up(spark, mini, max_ids=15).collect()
    assert [(r["step"], r["start_key"], r["end_key"], r["order_ids"], r["passed"]) for r in rows] == [
        (1, 1021, 1035, 15, True), (2, 1036, 1050, 15, True), (3, 1051, 1060, 10, True)]


def _loaded_lake(spark, src, root):
    """A lake with Silver up to the committed cursor, 1020, and marts built from it."""
    lake = lk.Lake(root, key_block=10)
    src.load_batches.write.parquet(lake.control)
    silver = joins.silver_lines(src.order_details, src.orders, src.customers, src.products)
    lk.write_silver(lake, silver.where("order_id <= 1020"))
    full_load.silver_to_gold(spark, lk.read_silver(spark, lake), lake, "first")
    lk.switch_current(spark, lake, replace(lk.read_current(spark, lake), marts=dict.fromkeys(marts.MARTS, "first")))
    return lake


def _stop(*args, **kwargs):
    raise OSError("the job stops here")


def test_a_repair_reads_orders_once_and_returns_the_rows_it_stored(spark, tmp_path, monkeypatch):
    source = fixtures.build(spark, str(tmp_path))
    tied, untimed = fixtures.order(1005, "C3", 400), fixtures.order(1007, "C3", 400)[:-1] + (None,)
    changes = [
        tied, tied, fixtures.order(1005, "C1", 300),  # repeated, and an older change
        fixtures.order(1006, None, 400), fixtures.order(1008, "nobody", 401), untimed,
        fixtures.order(1009, "C2", 8),  # known when its batch was committed
        fixtures.order(999, "C1", 400), fixtures.order(1060, "C1", 400),  # in no committed batch
    ]
    spark.createDataFrame(changes, fixtures.ORDERS_SCHEMA).write.parquet(f"{source}/order_changes.parquet")
    spark.createDataFrame([fixtures.order(1005, "C2", 400)], fixtures.ORDERS_SCHEMA).write.mode("append").parquet(
        f"{source}/sales_orders.parquet")
    read, join = [], incremental.join_keys
    monkeypatch.setattr(incremental, "join_keys", lambda df, *rest: read.extend(df.inputFiles()) or join(df, *rest))
    got = incremental.missed_changes_repair(spark, source)
    assert_same_rows(got, duck(source), incremental.MISSED_CHANGES_REPAIR_SQL)
    assert {(r.order_id, r.customer_id) for r in got.collect()} >= {(1005, "C3"), (1006, None), (1008, "nobody")}
    assert read and not any("sales_orders" in f for f in read)
    stored = spark.read.parquet(*got.inputFiles())
    assert stored.count() == got.count()


def test_blocks_hold_enough_lines_where_few_order_numbers_are_used(spark, tmp_path):
    lake = lk.Lake(str(tmp_path), key_block=10, block_lines=20)
    near = spark.range(100).withColumnRenamed("id", "order_id")
    far = near.select((F.col("order_id") * 100).alias("order_id")).union(spark.createDataFrame([(None,)], "order_id long"))
    assert lk.fit_key_block(lake, far.where("order_id is null")) == 10
    assert lk.fit_key_block(lk.Lake(str(tmp_path), key_block=10), far) == 10
    assert lk.fit_key_block(lake, near.unionByName(near)) == 10
    width, _ = lk.block_groups(lake, far)
    per_block = far.dropna().groupBy(F.floor(F.col("order_id") / width)).count().collect()
    assert [r["count"] for r in per_block] == [20] * 5


def test_batches_add_up_to_full_build(spark, mini):
    r = incremental.incremental_equals_full(spark, mini, max_ids=15).first()
    full_rows = reports.star_join_left(spark, mini).count()
    # Cursor 1020, then 40 orders above it in steps of 15: three batches.
    assert (r["batches"], r["full_rows"], r["incremental_rows"]) == (3, full_rows, full_rows)
    assert (r["only_in_full"], r["only_in_incremental"], r["equal"]) == (0, 0, True)


def test_line_above_newest_order_is_only_in_full_build(spark, mini, tmp_path):
    src = Sources(spark, mini)
    copy = str(tmp_path / "src")
    for name in ("sales_orders", "customers", "products", "employees", "load_batches"):
        src.table(name).write.parquet(f"{copy}/{name}.parquet")
    # An orphan line whose order number lies above every order: no cursor reaches it.
    extra = spark.createDataFrame([(2000, 1, 1.0, 1, 0.0)], fixtures.LINES_SCHEMA)
    src.order_details.unionByName(extra).write.parquet(f"{copy}/order_details.parquet")
    r = incremental.incremental_equals_full(spark, copy, max_ids=15).first()
    assert (r["only_in_full"], r["only_in_incremental"], r["equal"]) == (1, 0, False)
    assert r["full_rows"] == r["incremental_rows"] + 1


def test_upsert_is_newest_version_and_idempotent(spark, mini):
    got = incremental.bronze_orders_upsert(spark, mini)
    assert _sorted(got) == _sorted(reports.latest_order_versions(spark, mini))


def test_silver_is_replaced_by_its_own_rows(spark, mini, tmp_path):
    src = Sources(spark, mini)
    silver = joins.silver_lines(src.order_details, src.orders, src.customers, src.products)
    lake = lk.Lake(str(tmp_path), key_block=10)
    lk.write_silver(lake, silver)
    old = lk.read_current(spark, lake).silver
    lk.rewrite_silver(spark, lake)
    assert _sorted(lk.read_silver(spark, lake)) == _sorted(silver)
    assert not set(old) & set(lk.read_current(spark, lake).silver)


def test_rows_of_all_steps_are_joined_once(spark, mini, monkeypatch):
    built, build = [], joins.silver_lines
    monkeypatch.setattr(joins, "silver_lines", lambda *tables: built.append(1) or build(*tables))
    r = incremental.incremental_equals_full(spark, mini, max_ids=15).first()
    assert (r["batches"], r["equal"], len(built)) == (3, True, 2)  # the full build and the steps


def test_sums_follow_missing_values_and_groups_that_end(spark, mini):
    src = Sources(spark, mini)
    silver = joins.silver_lines(src.order_details, src.orders, src.customers, src.products)
    # Made up for the test: product 3 has no quantities, and one country has a single line.
    empty = F.when(F.col("product_id") != 3, F.col("quantity"))
    old = silver.withColumn("quantity", empty).withColumn("line_total", F.when(empty.isNotNull(), F.col("line_total")))
    single = old.where("order_id = 1002 and product_id = 1").withColumn("customer_country", F.lit("Chad"))
    before, added, removed = old.unionByName(single), old.where("product_id = 3"), single
    sums = marts.added_sums(marts.mart_sums(before).unionByName(marts.mart_sums(added, removed)))
    got, want = marts.marts_from_sums(sums), marts.build_marts(old.unionByName(added))
    for name in (*marts.MARTS, "__total"):
        assert _sorted(got[name]) == _sorted(want[name])


@pytest.mark.parametrize("key_block", [7, 100_000])
def test_lines_joined_by_block_equal_the_plain_join(spark, mini, tmp_path, key_block):
    src = Sources(spark, mini)
    # Made up for the test: lines and an order without a number, and a line without an order.
    lines = src.order_details.unionByName(spark.createDataFrame(
        [(None, 1, 1.0, 1, 0.0), (None, 9, 1.0, 1, 0.0), (-5, 1, 1.0, 1, 0.0)], fixtures.LINES_SCHEMA))
    orders = src.orders.unionByName(spark.createDataFrame([fixtures.order(None, "C1", 3)], fixtures.ORDERS_SCHEMA))
    lake = lk.Lake(str(tmp_path), key_block)
    for some in (lines, lines.limit(0)):
        full_load.load_silver(lake, some, orders, src.customers, src.products)
        plain = joins.silver_lines(some, orders, src.customers, src.products)
        assert _sorted(lk.read_silver(spark, lake)) == _sorted(plain)
