"""Gold gate, publication and the version log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixtures
from saleslake.operators import marts, quality
from saleslake.plans import full_load, publish
from saleslake.sources import lake as lk
from saleslake.sources.tables import Sources
from saleslake.operators import joins


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    src = Sources(spark, fixtures.build(spark, str(tmp_path_factory.mktemp("pub"))))
    s = joins.silver_lines(src.order_details, src.orders, src.customers, src.products)
    # Country C3 has NULL country; keep only clean countries so the gate can pass.
    return s.where(F.col("customer_country").isNotNull())


def test_gate_passes_clean_marts_and_stops_at_first_failure(spark, silver):
    built = marts.build_marts(silver)
    rows = quality.gate_report(built).collect()
    assert len(rows) == 13 and all(r["passed"] for r in rows)
    bad = dict(built)
    bad["sales_by_product"] = built["sales_by_product"].withColumn("units_sold", F.lit(-10).cast("bigint"))
    rows = quality.gate_report(bad).collect()
    assert [(r["mart"], r["rule"], r["passed"]) for r in rows][-1] == (
        "sales_by_product", "non_negative", False)
    assert len(rows) == 13
    early = dict(built)
    early["sales_by_country"] = built["sales_by_country"].withColumn("total_sales", F.lit(None).cast("double"))
    rows = quality.gate_report(early).collect()
    assert len(rows) < 13 and [r["passed"] for r in rows] == [True] * (len(rows) - 1) + [False]


def test_publish_all_or_nothing(spark, silver, tmp_path):
    lake = lk.Lake(str(tmp_path))
    ok = publish.gold_refresh_publish(spark, silver, lake).collect()
    assert all(r["published"] for r in ok)
    before = lk.read_mart(spark, lake, "sales_by_country").count()
    dirty = silver.unionByName(silver.limit(1).withColumn("customer_country", F.lit(None).cast("string")))
    failed = publish.gold_refresh_publish(spark, dirty, lake).collect()
    assert not any(r["published"] for r in failed)
    assert lk.read_mart(spark, lake, "sales_by_country").count() == before


def test_version_switch_is_one_step(spark, silver, tmp_path):
    lake = lk.Lake(str(tmp_path))
    first = publish.publish_version(spark, silver, lake).collect()
    assert all(r["current"] for r in first)
    published = lk.read_current(spark, lake).marts
    assert published == {r["mart"]: r["version"] for r in first}
    dirty = silver.withColumn("quantity", F.lit(-1).cast("bigint"))
    second = publish.publish_version(spark, dirty, lake).collect()
    assert not any(r["current"] for r in second)
    assert lk.read_current(spark, lake).marts == published


def test_a_stop_before_the_switch_leaves_all_earlier_marts(spark, silver, tmp_path, monkeypatch):
    lake = lk.Lake(str(tmp_path))
    publish.gold_refresh_publish(spark, silver, lake)
    before = {m: sorted(lk.read_mart(spark, lake, m).collect()) for m in ("sales_by_month", "sales_by_product")}

    def stop(*args):
        raise OSError("the job stops here")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(lk, "write_text_once", stop)
        publish.gold_refresh_publish(spark, silver.where("order_id < 1010"), lake)
    assert before == {m: sorted(lk.read_mart(spark, lake, m).collect()) for m in before}


def test_the_newest_audited_run_is_promoted(spark, silver, tmp_path):
    lake = lk.Lake(str(tmp_path))
    for run, top in (("a", 1010), ("b", 1020), ("c", 1030)):
        full_load.silver_to_gold(spark, silver.where(F.col("order_id") < top), lake, run)
    (tmp_path / "gold" / "sales_by_month" / "run=c" / "_SUCCESS").unlink()
    chosen = publish.promote_audited_runs(spark, lake).collect()
    assert len(chosen) == 3
    assert lk.read_current(spark, lake).marts == {
        "sales_by_country": "c", "sales_by_month": "b", "sales_by_product": "c"}
