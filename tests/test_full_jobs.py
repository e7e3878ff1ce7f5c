"""Jobs that load whole tables: snapshots, batches, Silver, the marts and profiles."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

import fixtures
from conftest import rows_of_spark
from saleslake.jobs import incremental, pipelines, reports
from saleslake.plans import full_load
from saleslake.sources import lake as lk
from saleslake.sources.tables import BRONZE_NAMES, Sources

ROWS = {"orders": 61, "order_details": 121, "customers": 3, "products": 3}


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    return fixtures.build(spark, str(tmp_path_factory.mktemp("full")))


def test_snapshots_replace_older_ones_and_equal_the_source(spark, mini, tmp_path):
    src, lake = Sources(spark, mini), lk.Lake(str(tmp_path))
    for source, bronze in BRONZE_NAMES.items():
        lk.write_snapshot(lake, bronze, src.table(source).union(src.table(source)))
    report = full_load.bronze_full_load(spark, src, lake)
    assert {tuple(r) for r in report.collect()} == {(t, n, n) for t, n in ROWS.items()}
    for source, bronze in BRONZE_NAMES.items():
        stored = lk.read_snapshot(spark, lake, bronze)
        assert stored.columns == src.table(source).columns
        assert Counter(rows_of_spark(stored)) == Counter(rows_of_spark(src.table(source)))
    with pytest.raises(ValueError):
        full_load.bronze_full_load(spark, src, lake, {"customers": "../customers"})


def test_every_layer_counts_the_same_rows(spark, mini):
    got = {tuple(r) for r in pipelines.reconcile_row_counts(spark, mini).collect()}
    assert got == {(t, layer, n, True) for t, n in ROWS.items() for layer in ("source", "bronze", "read")}


def test_silver_written_twice_holds_each_line_once(spark, mini):
    src = Sources(spark, mini)
    versions = Counter(r.order_id for r in src.orders.collect())
    rows, total = 0, Decimal(0)
    for line in src.order_details.collect():
        price, discount = Decimal(str(line.unit_price)), Decimal(str(line.discount))
        cents = (line.quantity * price * (1 - discount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows += versions[line.order_id]
        total += cents * versions[line.order_id]
    assert tuple(pipelines.silver_sink(spark, mini).first()) == (rows, float(total))


def test_marts_written_twice_hold_each_group_once(spark, mini):
    assert {tuple(r) for r in pipelines.gold_sink(spark, mini).collect()} == {
        ("sales_by_country", 3), ("sales_by_month", 2), ("sales_by_product", 3)}


def test_a_batch_landed_twice_is_there_once(spark, mini):
    assert {tuple(r) for r in incremental.bronze_batch_sink(spark, mini).collect()} == {
        ("orders", "1021_1060", 40), ("order_details", "1021_1060", 80)}


def test_a_profile_lists_the_stored_columns_in_order(spark, mini):
    got = sorted(tuple(r) for r in reports.profile_dataset(spark, mini).collect())
    columns = [c.split() for c in fixtures.ORDERS_SCHEMA.split(", ")]
    assert got == [(i, name, kind, True, 61) for i, (name, kind) in enumerate(columns, 1)]
