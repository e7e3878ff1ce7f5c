"""Readable quality rules learned by sequential covering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.common import fitting_labels, stage_table
from saleslake.llm.statistics import COUNTS, FEATURES, document_statistics


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x >= self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        c = F.col(self.feature)
        return c >= F.lit(self.threshold) if self.above else c <= F.lit(self.threshold)


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions, and that no earlier rule decided, are rejected."""

    conditions: tuple[Condition, ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([c.holds(table) for c in self.conditions])

    def column(self) -> Column:
        out = self.conditions[0].column()
        for c in self.conditions[1:]:
            out = out & c.column()
        return out


def _take(table: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[rows] for k, v in table.items()}


def _grow(table, bad: np.ndarray, max_conditions: int, cuts: int) -> list[Condition]:
    """Add the condition of greatest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (~bad[inside]).any():
        p0, n0 = bad[inside].sum(), inside.sum()
        best, best_gain = None, 1e-9
        for name, x in table.items():
            for cut in np.unique(np.quantile(x[inside], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    kept = inside & (x >= cut if above else x <= cut)
                    p, n = bad[kept].sum(), kept.sum()
                    if p and n < n0:
                        gain = p * (np.log2(p / n) - np.log2(p0 / n0))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, float(cut)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return rule


def _prune(rule: list[Condition], table, bad: np.ndarray) -> list[Condition]:
    """Drop last conditions while that doesn't lower (bad - good) / covered on rows kept for pruning."""
    def worth(conditions):
        covered = Rule(tuple(conditions)).covers(table)
        return (2 * bad[covered].sum() - covered.sum()) / max(covered.sum(), 1)

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.95,
    max_rules: int = 12,
    max_conditions: int = 4,
    cuts: int = 33,
) -> list[Rule]:
    """An ordered list of rules that cover the rows marked ``bad``.

    Each rule is grown on two thirds of the rows that no earlier rule covers and
    pruned on the rest; learning ends with the first rule that is right for
    fewer than ``min_precision`` of the rows it covers.
    """
    left, rules = np.ones(len(bad), bool), []
    third = np.arange(len(bad)) % 3 == 0
    while len(rules) < max_rules and (bad & left & ~third).any():
        rows = left & ~third
        rule = _grow(_take(table, rows), bad[rows], max_conditions, cuts)
        if not rule:
            break
        if (left & third).any():
            rule = _prune(rule, _take(table, left & third), bad[left & third])
        found = Rule(tuple(rule))
        covered = found.covers(table) & left
        if bad[covered].sum() < min_precision * max(covered.sum(), 1):
            break
        rules.append(found)
        left &= ~covered
    return rules


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1; 0 keeps it."""
    out = None
    for i, rule in enumerate(rules, 1):
        out = F.when(rule.column(), i) if out is None else out.when(rule.column(), i)
    return F.lit(0) if out is None else out.otherwise(0)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fit_rows: int = 10_000,
) -> DataFrame:
    """Counts, the fixed limits and the learned verdict for every document.

    ``base_failed`` marks documents of fewer than 20 words or with more than 30%
    of their words in repeated windows.  Of the others, a decision list learned
    from at most ``max_fit_rows`` labelled documents (label 0: bad) rejects some:
    ``rule`` is the number of the deciding rule, 0 for none.  Null and empty
    texts fail the limits.  Without labels only the limits decide.  Rows that share
    an id are judged each; an empty table gives an empty result.
    """
    stats = stage_table(document_statistics(docs, id_col, text_col), "quality-statistics")
    chosen = fitting_labels(labels.withColumnRenamed(label, "__label").select(id_col, "__label"),
                            id_col, "__label", max_fit_rows)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    fit = (stats.where(~failed).join(F.broadcast(chosen), id_col)
           .orderBy(F.xxhash64(id_col), id_col, *FEATURES).limit(max_fit_rows)
           .select("label", *FEATURES).toPandas())
    table = {c: fit[c].to_numpy(float) for c in FEATURES}
    rules = learn_rules(table, fit["label"].to_numpy() == 0) if len(fit) else []
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("rule", F.when(F.col("base_failed"), 0).otherwise(decision(rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
        .select(id_col, *COUNTS, "base_failed", "kept", "rule"))
