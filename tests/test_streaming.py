"""Streaming ingest lands each row exactly once across stops and restarts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

import fixtures
from conftest import rows_of_spark
from saleslake.operators import joins, marts
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources
from saleslake.streaming import jobs as stream


def test_ingest_exactly_once(spark, tmp_path):
    rows = [(1, 1, 1.0, 1, 0.0), (1, 1, 1.0, 1, 0.0), (2, 3, 2.5, None, 0.1), (3, 4, None, 2, None)]
    landing, bronze, ckpt = str(tmp_path / "in"), str(tmp_path / "bronze"), str(tmp_path / "ck")
    df = spark.createDataFrame(rows, stream.ORDER_LINE_SCHEMA)
    df.limit(2).write.mode("append").parquet(landing)
    stream.ingest_order_lines(spark, landing, bronze, ckpt)
    stream.ingest_order_lines(spark, landing, bronze, ckpt)
    df.subtract(df.limit(2)).write.mode("append").parquet(landing)
    stream.ingest_order_lines(spark, landing, bronze, ckpt)
    got = sorted(rows_of_spark(spark.read.parquet(bronze)), key=str)
    assert got == sorted([tuple(r) for r in rows], key=str)


def test_lines_delivered_again_land_once(spark, tmp_path):
    def arrival(order, product, day, quantity=1):
        at = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        return (order, product, None, quantity, 0.0, f"f{order}", at)

    rounds = [
        [arrival(1, 1, 0), arrival(1, 1, 0), arrival(2, 1, 0), arrival(2, 1, 1, 7), arrival(1, 1, 9, 8)],
        [arrival(3, 1, 10), arrival(1, 1, 10, 9), arrival(2, 2, 11)],
        [arrival(2, 1, 60, 5), arrival(9, 9, 60)],  # long after the watermark has passed the first delivery
        [arrival(9, 9, 61, 3), arrival(1, 2, 61)],
    ]
    want = {(1, 1): 0, (2, 1): 0, (3, 1): 10, (2, 2): 11, (9, 9): 60, (1, 2): 61}
    for split in (rounds, [sum(rounds, [])]):
        root = tmp_path / f"rounds-{len(split)}"
        landing, table, ckpt = (str(root / n) for n in ("in", "lines", "ck"))
        for rows in [*split, split[0], []]:
            spark.createDataFrame(rows, stream.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            stream.land_lines_once(spark, landing, table, ckpt)
        got = stream.landed_lines(spark, table).collect()
        first = dt.datetime(2024, 1, 1)
        assert {(r.order_id, r.product_id): (r.arrived_at.date() - first.date()).days for r in got} == want
        assert len(got) == len(want) and {r.quantity for r in got} == {1}


def test_a_repeated_micro_batch_lands_the_same_rows(spark, tmp_path):
    rows = [(k, 1, 1.0, k, 0.0, "f", dt.datetime(2024, 1, 1 + k, tzinfo=dt.timezone.utc)) for k in range(4)]
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "lines", "ck"))
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, stream.ARRIVAL_SCHEMA).write.mode("append").parquet(landing)
        stream.land_lines_once(spark, landing, table, ckpt)
    last = max(int(p.name) for p in (tmp_path / "ck" / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the job had stopped before it recorded the micro-batch
        (tmp_path / "ck" / "commits" / name).unlink(missing_ok=True)
    stream.land_lines_once(spark, landing, table, ckpt)
    assert sorted(r.order_id for r in stream.landed_lines(spark, table).collect()) == [0, 1, 2, 3]


def test_lines_and_orders_are_booked_in_any_order(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    line = lambda order, product, day, n: (order, product, 2.5, n, 0.1, "f", at(day))
    order = lambda order, customer, day: (order, customer, 1, at(0).date(), at(day))
    rounds = [
        ([], [line(1, 1, 0, 1), line(1, 1, 0, 1), line(2, 1, 3, 4), line(9, 1, 0, 1)]),  # lines before any order
        ([order(1, "A", 1), order(3, "C", 1)], [line(2, 1, 2, 3)]),
        ([order(2, "B", 400), order(1, "A2", 2), order(1, "A2", 2)], []),  # long awaited, and a newer version
        ([order(2, "old", 5)], [line(3, 2, 900, 6), line(1, 2, 900, 7), line(1, 1, 901, 8)]),
        ([], []),
    ]
    want = {(1, 1): ("A2", 1, 2.25), (1, 2): ("A2", 7, 15.75), (2, 1): ("B", 3, 6.75), (3, 2): ("C", 6, 13.5)}
    for split in (rounds, [(sum((o for o, _ in rounds), []), sum((x for _, x in rounds), []))]):
        root = tmp_path / f"rounds-{len(split)}"
        orders, lines, table, ckpt = (str(root / n) for n in ("orders", "lines", "table", "ck"))
        for new_orders, new_lines in split:
            spark.createDataFrame(new_orders, stream.ORDER_VERSION_SCHEMA).write.mode("append").parquet(orders)
            spark.createDataFrame(new_lines, stream.ARRIVAL_SCHEMA).write.mode("append").parquet(lines)
            stream.book_lines(spark, orders, lines, table, ckpt)
        got = stream.booked_lines(spark, table).collect()
        assert {(r.order_id, r.product_id): (r.customer_id, r.quantity, r.line_total) for r in got} == want
        assert len(got) == len(want)


def test_booked_lines_are_grouped_where_they_were_joined(spark, tmp_path, monkeypatch):
    plans, group = [], stream._first_and_newest

    def watched(pairs):
        plans.append(group(pairs)._jdf.queryExecution().executedPlan().toString())
        return group(pairs)

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    orders, lines, table, ckpt = (str(tmp_path / n) for n in ("orders", "lines", "table", "ck"))
    versions = [(1, None, None, None, at), (1, None, None, None, at), (None, "A", 1, at.date(), at)]
    arrivals = [(1, 1, None, 2, 0.0, "f", at), (1, 1, None, 2, 0.0, "f", at), (1, None, 2.0, 2, 0.0, "f", at),
                (None, 1, 1.0, 1, 0.0, "f", at)]  # a line or order without an order number matches nothing
    spark.createDataFrame(versions, stream.ORDER_VERSION_SCHEMA).write.parquet(orders)
    spark.createDataFrame(arrivals, stream.ARRIVAL_SCHEMA).write.parquet(lines)
    with monkeypatch.context() as patched:
        patched.setattr(stream, "_first_and_newest", watched)
        stream.book_lines(spark, orders, lines, table, ckpt)
    assert plans and not any("Exchange" in p for p in plans)
    got = stream.booked_lines(spark, table).select("order_id", "product_id", "customer_id", "line_total").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, None, None), (1, None, None, 4.0)]


@pytest.mark.parametrize("begun_with", ["3", "2"])
def test_a_join_keeps_one_store_and_goes_on_from_the_older_format(spark, tmp_path, monkeypatch, begun_with):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    orders, lines, table, ckpt = (str(tmp_path / n) for n in ("orders", "lines", "table", "ck"))

    def arrive(versions, arrivals):
        spark.createDataFrame(versions, stream.ORDER_VERSION_SCHEMA).write.mode("append").parquet(orders)
        spark.createDataFrame(arrivals, stream.ARRIVAL_SCHEMA).write.mode("append").parquet(lines)
        stream.book_lines(spark, orders, lines, table, ckpt)

    with monkeypatch.context() as patched:
        patched.setitem(stream.JOIN_STATE, "spark.sql.streaming.join.stateFormatVersion", begun_with)
        arrive([(2, "B", 1, at.date(), at)], [(1, 1, 2.0, 3, 0.0, "f", at)])
    arrive([(1, "A", 1, at.date(), at)], [(2, 1, 2.0, 4, 0.0, "f", at)])
    got = stream.booked_lines(spark, table).collect()
    assert sorted((r.order_id, r.customer_id, r.line_total) for r in got) == [(1, "A", 6.0), (2, "B", 8.0)]
    stores = {p.parent for p in (tmp_path / "ck" / "state" / "0" / "0").rglob("*.zip")}
    assert len(stores) == {"3": 1, "2": 4}[begun_with]


def test_the_country_mart_follows_arriving_lines_and_outlives_a_stop(spark, tmp_path, monkeypatch):
    src = Sources(spark, fixtures.build(spark, str(tmp_path / "source")))
    tables = (src.orders, src.customers, src.products)
    lake, landing, ckpt = lk.Lake(str(tmp_path / "lake")), str(tmp_path / "in"), str(tmp_path / "ck")
    lk.switch_current(spark, lake, replace(lk.read_current(spark, lake), marts={"sales_by_month": "other"}))

    def arrive(rows):
        rows.write.mode("append").parquet(landing)
        stream.country_sales_stream(spark, landing, *tables, lake, ckpt)

    def published():
        return sorted(rows_of_spark(lk.read_mart(spark, lake, "sales_by_country")), key=str)

    def expected(lines):
        return sorted(rows_of_spark(marts.sales_by_country(joins.silver_lines(lines, *tables))), key=str)

    early = src.order_details.where("order_id <= 1020")
    arrive(early)
    assert published() == expected(early)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(lk, "switch_current", lambda *a: 1 / 0)  # the job stops before it publishes
        arrive(src.order_details.where("order_id > 1020"))
    assert published() == expected(early)
    arrive(src.order_details.limit(0))
    assert published() == expected(src.order_details)
    assert lk.read_current(spark, lake).marts["sales_by_month"] == "other"


def test_months_close_after_the_allowed_lateness(spark, tmp_path):
    schema = spark.createDataFrame([], "order_id long, order_date date, modified_at timestamp").schema
    landing, sink, ckpt = (str(tmp_path / n) for n in ("in", "closed", "ck"))
    lines = spark.createDataFrame([(k, 1, 1.0, k, 0.0) for k in range(1, 8)], stream.ORDER_LINE_SCHEMA)
    arrivals = [[(1, 1), (2, 1)], [(1, 1), (3, 2)], [(4, 6)], [(5, 1), (6, 7)], [(7, 12)], []]  # order 5 is too late
    for orders in arrivals:
        rows = [(k, dt.date(2024, month, 9), dt.datetime(2024, month, 9)) for k, month in orders]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream.monthly_sales_late_cutoff(spark, landing, schema, lines, sink, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(sink).collect()) == [
        (2024, 1, 3.0, 2), (2024, 2, 3.0, 1), (2024, 6, 4.0, 1), (2024, 7, 6.0, 1)]
