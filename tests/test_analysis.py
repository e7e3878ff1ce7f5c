"""Comparisons, histories, matches, profiles and the star export on rows built for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

import fixtures
from conftest import data_dir, duck
from saleslake.jobs import analysis
from saleslake.operators import content, matching, profiles
from saleslake.operators.quality import QualityError
from saleslake.plans import star_export
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources


@pytest.fixture(scope="module")
def lines(spark):
    return spark.range(50_000).select(
        F.col("id").alias("order_id"), (F.col("id") % 7).alias("product_id"),
        F.when(F.col("id") % 3 > 0, F.col("id") / 8).alias("unit_price"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("quantity"), F.lit(0.0).alias("discount")).cache()


def test_differences_are_narrowed_down_to_few_keys(spark, lines):
    columns = analysis.LINE_COLUMNS
    lost, doubled, changed = lines.order_id == 777, lines.order_id == 30_000, lines.order_id == 49_998
    copy = (lines.where(~lost).withColumn("quantity", F.when(changed, 99).otherwise(F.col("quantity")))
            .union(lines.where(doubled)).repartition(3))
    ranges = content.differing_ranges(lines, copy, "order_id", columns, 0, 49_999)
    assert {k for low, high in ranges for k in range(low, high + 1)} == {777, 30_000, 49_998}
    got = content.content_differences(lines, copy, "order_id", columns).collect()
    assert sorted((r.order_id, r.quantity, r.source_rows, r.copy_rows) for r in got if r.order_id < 49_998) == [
        (777, 777 % 11, 1, 0), (30_000, None, 1, 2)]
    assert sorted((r.quantity, r.source_rows, r.copy_rows) for r in got if r.order_id == 49_998) == [
        (49_998 % 11, 1, 0), (99, 0, 1)]


def test_equal_copies_and_swapped_nulls(spark, lines):
    columns = analysis.LINE_COLUMNS
    assert content.differing_ranges(lines, lines.repartition(5), "order_id", columns, 0, 49_999) == []
    assert content.content_differences(lines, lines.limit(0), "order_id", columns).count() == 0
    schema = "order_id long, a double, b double"
    left = spark.createDataFrame([(1, None, 2.0), (2, 0.0, math.nan)], schema)
    right = spark.createDataFrame([(1, 2.0, None), (2, -0.0, math.nan)], schema)
    got = content.content_differences(left, right, "order_id", ["order_id", "a", "b"]).collect()
    assert {(r.order_id, r.a, r.b) for r in got} == {(1, None, 2.0), (1, 2.0, None)}


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_nearest_ids_equal_all_pairs(spark):
    texts = ["".join(t) for n in range(4) for t in itertools.product("aB é", repeat=n)]
    unknown, known = texts[::3] + ["far away"], texts[1::3] + [None]
    plain = lambda s: s.replace(" ", "").lower()
    want = set()
    for a in unknown:
        same = {(a, b, 0) for b in known if b is not None and plain(a) == plain(b)}
        near = {(a, b, 1) for b in known if b is not None and _one_edit_apart(plain(a), plain(b))}
        want |= same or near or {(a, None, None)}
    got = matching.nearest_ids(*[spark.createDataFrame([(t,) for t in x + x], "id string") for x in (unknown, known)])
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_stay_within_their_bounds(spark, folder):
    con = duck(data_dir(folder))
    rows = analysis.order_profile_by_month(spark, data_dir(folder)).collect()
    names = [c[0] for c in con.execute("DESCRIBE sales_orders").fetchall()]
    months = con.execute("SELECT DISTINCT year(modified_at), month(modified_at) FROM sales_orders").fetchall()
    assert len(rows) == len(names) * (len(months) + 1) == len({(r.year, r.month, r.column_name) for r in rows})
    for r in rows:
        where = "true" if r.year is None else f"year(modified_at) = {r.year} AND month(modified_at) = {r.month}"
        below = "0, 0" if r.median_est is None else (
            f"count(*) FILTER ({r.column_name} < {r.median_est!r}), count(*) FILTER ({r.column_name} > {r.median_est!r})")
        n, filled, distinct, smaller, larger = con.execute(
            f"SELECT count(*), count({r.column_name}), count(DISTINCT {r.column_name}), {below} "
            f"FROM sales_orders WHERE {where}").fetchone()
        assert (r.rows, r.nulls) == (n, n - filled)
        assert abs(r.distinct_est - distinct) <= 0.05 * distinct
        assert max(smaller, larger) <= 0.51 * filled
        assert (r.median_est is None) == (
            filled == 0 or r.column_name not in ("order_id", "employee_id", "ship_via", "freight"))


def test_a_new_month_leaves_stored_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "profiles")
    day = lambda month: dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(k % 90, "", day(1 + k // 100)) for k in range(300)], "n int, text string, at timestamp")
    profiles.store_summaries(rows.where("month(at) < 3"), "at", path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "profiles").glob("month=*/*.parquet")}
    profiles.store_summaries(rows.where("month(at) = 3"), "at", path)
    assert len(before) >= 2 and all(p.stat().st_mtime_ns == t for p, t in before.items())
    merged = profiles.describe(profiles.merge_summaries(profiles.read_summaries(spark, path)))
    got = {r.column_name: (r.rows, round(r.distinct_est)) for r in merged.collect()}
    assert got == {"n": (300, 90), "text": (300, 1), "at": (300, 3)}


def test_star_export_replaces_the_last_one_only_if_joins_are_safe(spark, tmp_path, monkeypatch):
    source = fixtures.build(spark, str(tmp_path / "source"))
    src, lake = Sources(spark, source), lk.Lake(str(tmp_path / "lake"))
    report = star_export.export_star(spark, src, lake).collect()
    assert len({r.total_sales for r in report}) == 1 and report[0].total_sales > 0
    first = lk.read_current(spark, lake).marts
    fact = lk.read_mart(spark, lake, star_export.FACT)
    assert fact.count() == src.order_details.count()
    for name in star_export.DIMENSIONS:
        dimension = lk.read_mart(spark, lake, f"star_{name}")
        assert fact.join(dimension, fact[name] == dimension["member"]).count() == fact.count()
    star_export.export_star(spark, src, lake)
    second = lk.read_current(spark, lake).marts
    assert second.keys() == first.keys() and second != first
    doubled = star_export.members
    monkeypatch.setattr(star_export, "members", lambda *a: doubled(*a).union(doubled(*a)))
    with pytest.raises(QualityError):
        star_export.export_star(spark, src, lake)
    assert lk.read_current(spark, lake).marts == second
