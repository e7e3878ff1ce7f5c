"""Gold publication: gate, file audit, then publish all marts or none.

Marts are written as runs that no reader sees.  A run is published by naming it
in the lake's current entry, which is one step for all three marts: readers
never meet marts of two runs, and a failure at any point leaves the earlier
marts published.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.money import sum_amounts
from saleslake.operators import files, quality
from saleslake.operators import marts as mt
from saleslake.operators.marts import MARTS
from saleslake.plans.full_load import write_marts
from saleslake.sources import lake as lk

#: Stored sums of the marts' groups.
MART_SUMS_SCHEMA = """
    mart string, customer_country string, year int, month int, product_id long, product_name string,
    lines long, units long, unit_lines long, cents decimal(38,2), cent_lines long
"""


@dataclass
class MartChecks:
    run: str
    mart_rows: dict[str, int]
    reconciled: dict[str, bool]
    gate_rows: list
    gate_passed: dict[str, bool]
    audit_ok: dict[str, bool]

    @property
    def all_passed(self) -> bool:
        return (all(self.reconciled.values()) and all(self.gate_passed.values())
                and all(self.audit_ok.values()))


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def gate_marts(marts: dict[str, DataFrame]) -> tuple[list, dict[str, bool]]:
    """Run the content gate; per mart, True when none of its rules failed.

    A mart whose rules were not reached (an earlier rule failed) is False.
    """
    rows = quality.gate_report(marts).collect()
    evaluated = {m: [r for r in rows if r["mart"] == m] for m in MARTS}
    expected = {m: [r for mm, r in quality.GATE_RULES if mm == m] for m in MARTS}
    passed = {m: len(evaluated[m]) == len(expected[m]) and all(r["passed"] for r in evaluated[m])
              for m in MARTS}
    return rows, passed


def _store_sums(lake: lk.Lake, sums: DataFrame) -> str:
    name = new_run_id()
    lk.write_replace(sums, f"{lake.mart_sums}/{name}")
    return name


def _read_sums(spark: SparkSession, lake: lk.Lake, names: list[str]) -> DataFrame:
    return spark.read.schema(MART_SUMS_SCHEMA).parquet(*[f"{lake.mart_sums}/{n}" for n in names])


def with_change(lake: lk.Lake, current: lk.Current, added: DataFrame, removed: DataFrame) -> lk.Current:
    """``current`` with what a change of Silver, given by its rows, adds to the sums of the marts.

    A lake without stored sums needs no changes of them.
    """
    if current.sums is None:
        return current
    return replace(current, changes=[*current.changes, _store_sums(lake, mt.mart_sums(added, removed))])


def with_sums(spark: SparkSession, lake: lk.Lake, current: lk.Current) -> lk.Current:
    """``current`` with sums of the marts' groups that cover its Silver.

    Silver is read for them once.  From then on each change of it stores what it adds
    and removes, and only these small sums are added up.
    """
    if current.sums is None:
        sums = mt.mart_sums(lk.read_blocks(spark, lake, current.silver))
    elif current.changes:
        sums = mt.added_sums(_read_sums(spark, lake, [current.sums, *current.changes]))
    else:
        return current
    return replace(current, sums=_store_sums(lake, sums), changes=[])


def marts_of(spark: SparkSession, lake: lk.Lake, current: lk.Current) -> dict[str, DataFrame]:
    """The marts of the Silver that ``current`` names, from its stored sums."""
    return mt.marts_from_sums(_read_sums(spark, lake, [current.sums]))


def refresh_marts(spark: SparkSession, lake: lk.Lake) -> str:
    """Publish the marts of the current Silver, all three or none; returns their run.

    Each mart must reconcile with the Silver total first, or the job stops.  After
    the first refresh Silver itself is no longer read, and doing it again changes no mart.
    """
    current = with_sums(spark, lake, lk.read_current(spark, lake))
    run = new_run_id()
    write_marts(marts_of(spark, lake, current), lake, run)
    lk.switch_current(spark, lake, replace(current, marts=dict.fromkeys(MARTS, run)))
    return run


def build_and_check(spark: SparkSession, built: dict[str, DataFrame], lake: lk.Lake) -> MartChecks:
    """Reconcile and write built marts, then gate and audit what was written."""
    run = new_run_id()
    try:
        gold = write_marts(built, lake, run)
    except quality.QualityError:
        recon = mt.reconcile(built["__total"], built).collect()
        return MartChecks(run, {r["mart"]: r["mart_rows"] for r in recon},
                          {r["mart"]: bool(r["ok"]) for r in recon}, [],
                          {m: False for m in MARTS}, {m: False for m in MARTS})
    recon = {r["mart"]: bool(r["ok"]) for r in gold.reconciliation}
    rows = {r["mart"]: r["mart_rows"] for r in gold.reconciliation}
    written = {m: lk.read_parquet(spark, p) for m, p in gold.written.items()}
    gate_rows, gate_passed = gate_marts(written)
    verdicts = files.audit_folders(spark, list(gold.written.values())).collect()
    by_path = {r["dataset"]: r["verdict"] == "ok" for r in verdicts}
    audit_ok = {m: by_path.get(p.rstrip("/"), False) for m, p in gold.written.items()}
    return MartChecks(run, rows, recon, gate_rows, gate_passed, audit_ok)


def publish_marts(spark: SparkSession, lake: lk.Lake, checks: MartChecks) -> bool:
    """Publish the checked run of every mart in one step, or publish none."""
    if checks.all_passed:
        lk.switch_current(spark, lake, replace(lk.read_current(spark, lake), marts={m: checks.run for m in MARTS}))
    return checks.all_passed


def promote_audited_runs(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """Publish, per mart, the newest written run whose files pass the audit.

    All marts are audited before any is published.  A mart without a passing
    run keeps its published one.  Returns the chosen runs, as
    ``files.publish_candidates`` reports them.
    """
    folders = [lake.gold_run(n.removeprefix("run="), m) for m in MARTS
               for n in lk.list_names(spark, f"{lake.root.rstrip('/')}/gold/{m}")]
    chosen = files.publish_candidates(files.list_folders(spark, folders), MARTS).checkpoint()
    runs = {r.mart: r.dataset.rpartition("run=")[2] for r in chosen.collect()}
    current = lk.read_current(spark, lake)
    lk.switch_current(spark, lake, replace(current, marts=current.marts | runs))
    return chosen


def refresh_report(spark: SparkSession, checks: MartChecks, published: bool) -> DataFrame:
    rows = [(m, checks.mart_rows.get(m), checks.reconciled.get(m, False),
             checks.gate_passed.get(m, False), published) for m in MARTS]
    return spark.createDataFrame(
        rows, "mart string, mart_rows bigint, reconciled boolean, gate_passed boolean, published boolean")


def gold_refresh_publish(spark: SparkSession, silver: DataFrame, lake: lk.Lake) -> DataFrame:
    """Rebuild Gold from Silver, gate and audit it, publish all marts or none."""
    checks = build_and_check(spark, mt.build_marts(silver, persist=True), lake)
    published = publish_marts(spark, lake, checks)
    return refresh_report(spark, checks, published)


def publish_version(spark: SparkSession, silver: DataFrame, lake: lk.Lake) -> DataFrame:
    """Write all marts as one new version (a run); make it current only if all pass."""
    checks = build_and_check(spark, mt.build_marts(silver, persist=True), lake)
    current = publish_marts(spark, lake, checks)
    rows = []
    for m in MARTS:
        ok = (checks.reconciled.get(m, False) and checks.gate_passed.get(m, False)
              and checks.audit_ok.get(m, False))
        rows.append((checks.run, m, checks.mart_rows.get(m), ok, current))
    return spark.createDataFrame(
        rows, "version string, mart string, mart_rows bigint, passed boolean, current boolean")


def all_marts(spark: SparkSession, lake: lk.Lake) -> DataFrame:
    """The rows of the three published marts in one table; columns that a mart doesn't have are NULL."""
    parts = [lk.read_mart(spark, lake, m).withColumn("mart", F.lit(m)) for m in MARTS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "mart", *mt.GROUP_COLUMNS, "units_sold", "total_sales")


def published_totals(spark: SparkSession, silver: DataFrame, lake: lk.Lake) -> DataFrame:
    """The exact total of each published mart beside the total of Silver."""
    total = silver.agg(sum_amounts("line_total").alias("silver_total"))
    parts = [lk.read_mart(spark, lake, m).agg(sum_amounts("total_sales").alias("published_total"))
             .select(F.lit(m).alias("mart"), "published_total") for m in MARTS]
    return reduce(DataFrame.unionByName, parts).join(F.broadcast(total))
