"""Plan shape: filters reach the scan, no Python UDF, no cross product."""

from __future__ import annotations

import fixtures
from conftest import data_dir
from saleslake.jobs import reports
from saleslake.operators import joins, matching
from saleslake.operators.cursor import covering_batches
from saleslake.operators.relational import join_keys, key_set_difference
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_the_scan(spark):
    plan = _plan(reports.incremental_orders_extract(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(order_id), GreaterThan(order_id," in plan


def test_silver_has_no_python_and_no_cartesian(spark):
    plan = _plan(reports.star_join_left(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_country_mart_reads_only_needed_columns(spark):
    plan = _plan(reports.sales_by_country(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:bigint,customer_id:string>" in plan


def test_keys_looking_for_their_batch_are_not_broadcast(spark):
    keys = spark.createDataFrame([(5,)], "order_id long")
    batches = spark.createDataFrame([("a", 1, 9)], "batch_id string, start_key long, end_key long")
    plan = _plan(covering_batches(keys, batches))
    assert "ShuffledHashJoin" in plan and "BroadcastHashJoin" not in plan


def test_shortened_ids_are_not_broadcast(spark):
    ids = spark.createDataFrame([("ALFKI",)], "id string")
    plan = _plan(matching.nearest_ids(ids, ids))
    assert "SortMergeJoin [part" in plan and "BroadcastHashJoin [part" not in plan


def test_key_sets_are_compared_in_one_shuffle(spark):
    keys = spark.range(5).withColumnRenamed("id", "order_id")
    plan = _plan(key_set_difference(keys, keys, "order_id", "left", "right"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_checks_of_marts_build_them_once(spark):
    plan = _plan(reports.check_required_values(spark, data_dir("sf0.01")))
    assert "FileScan" not in plan and "Expand" not in plan


def test_rows_stay_in_place_when_few_keys_are_looked_up(spark):
    rows, keys = (spark.range(n).withColumnRenamed("id", "order_id") for n in (9, 3))
    assert "Exchange hashpartitioning" not in _plan(join_keys(rows.repartition(3), keys.repartition(3), "order_id", "left_anti"))


def test_lines_meet_their_orders_where_their_block_is_written(spark, tmp_path):
    src = Sources(spark, fixtures.build(spark, str(tmp_path / "source")))
    _, group = lk.block_groups(lk.Lake(str(tmp_path)), src.order_details)
    plan = _plan(joins.silver_lines(src.order_details, src.orders, src.customers, src.products, group=group))
    assert plan.count("Exchange hashpartitioning") == 1
