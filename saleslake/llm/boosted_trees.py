"""Histogram gradient-boosted trees, flattened into arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from saleslake.llm.common import fitting_labels, held_out, stage_table
from saleslake.llm.statistics import FEATURES, document_statistics


@dataclass
class Forest:
    """All nodes of all trees, one array per attribute.

    An inner node sends a row to ``left`` if its feature is at most
    ``threshold``, else to ``left + 1``.  A leaf points to itself and holds a
    ``value``; its threshold is infinite.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = self.left[node] + (x[rows, self.feature[node]] > self.threshold[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    min_rows: int = 10,
    shrink: float = 1.0,
) -> Forest:
    """Boost regression trees on the logistic loss; splits are sought in histograms.

    Without rows, or with one label only, the forest has no trees and predicts
    the smoothed share of label 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    feature, threshold, left, value, roots = [], [], [], [], []

    def node() -> int:
        feature.append(0)
        threshold.append(np.inf)
        left.append(len(left))
        value.append(0.0)
        return len(left) - 1

    if len(y) and 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], 1)
        raw = np.full(len(y), start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-raw))
            gradient, curve = y - p, p * (1 - p)
            roots.append(node())
            level = [(roots[-1], np.arange(len(y)))]
            for d in range(depth + 1):
                below = []
                for at, rows in level:
                    g, h = gradient[rows].sum(), curve[rows].sum()
                    best = (1e-6, 0, 0)
                    for f, edge in enumerate(edges if d < depth else []):
                        size = len(edge) + 1
                        b = binned[rows, f]
                        gl = np.cumsum(np.bincount(b, gradient[rows], size))[:-1]
                        hl = np.cumsum(np.bincount(b, curve[rows], size))[:-1]
                        nl = np.cumsum(np.bincount(b, minlength=size))[:-1]
                        gain = gl**2 / (hl + shrink) + (g - gl)**2 / (h - hl + shrink) - g**2 / (h + shrink)
                        gain[(nl < min_rows) | (len(rows) - nl < min_rows)] = 0
                        if len(gain) and gain.max() > best[0]:
                            best = (gain.max(), f, int(gain.argmax()))
                    gain, f, cut = best
                    if gain <= 1e-6:
                        value[at] = rate * g / (h + shrink)
                        raw[rows] += value[at]
                        continue
                    goes_left = binned[rows, f] <= cut
                    feature[at], threshold[at], left[at] = f, edges[f][cut], node()
                    below += [(left[at], rows[goes_left]), (node(), rows[~goes_left])]
                level = below
    return Forest(np.array(roots, int), np.array(feature, int), np.array(threshold), np.array(left, int),
                  np.array(value), depth, start)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fit_rows: int = 10_000,
) -> DataFrame:
    """Probability that a document is good, for every document.

    Trees are fitted to the statistics of at most ``max_fit_rows`` labelled
    documents outside the held-out fold.  Null and empty texts are scored by
    their statistics, which are zeros.  Rows that share an id are scored each;
    an empty table gives an empty result.
    """
    stats = stage_table(document_statistics(docs, id_col, text_col), "quality-features")
    chosen = fitting_labels(labels.withColumnRenamed(label, "__label").select(id_col, "__label"),
                            id_col, "__label", max_fit_rows)
    fit = (stats.join(F.broadcast(chosen), id_col)
           .orderBy(F.xxhash64(id_col), id_col, *FEATURES).limit(max_fit_rows)
           .select("label", *FEATURES).toPandas())
    forest = fit_forest(fit[list(FEATURES)].to_numpy(float), fit["label"].to_numpy(float))
    rows = stats.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), *FEATURES)
    out = StructType([rows.schema["id"], rows.schema["held_out"], StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in FEATURES], 1).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(forest.predict(x), pa.float64())], out.names)

    return (rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
