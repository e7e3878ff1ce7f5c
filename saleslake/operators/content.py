"""Comparison of two copies of a table by content, reading in full only the key ranges that differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key ranges that one pass compares, about.
RANGES = 256

Ranges = list[tuple[int, int]]


def _within(key: str, ranges: Ranges) -> Column:
    return reduce(Column.__or__, (F.col(key).between(low, high) for low, high in ranges), F.lit(False))


def _both(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str], ranges: Ranges) -> DataFrame:
    """The rows of both tables in some ranges; ``side`` is 1 for the source and -1 for the copy."""
    parts = [df.where(_within(key, ranges)).select(*columns, F.lit(side).cast("long").alias("side"))
             for df, side in ((source, 1), (copy, -1))]
    return parts[0].unionByName(parts[1])


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str],
                     low: int, high: int, ranges: int = RANGES) -> Ranges:
    """Inclusive ranges of ``key`` within ``[low, high]`` that hold all differences.

    Each pass sums the row hashes of both tables per range, which doesn't depend
    on the order of rows and tells a doubled row from a single one.  Ranges with
    equal sums are done; the others are cut again, as long as that halves what is
    left to read.  Different rows have equal sums with a chance of about 2^-64.
    """
    found = [(low, high)]
    left = high - low + 1
    row_hash = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(20,0)")
    while found:
        width = 1 << ((left - 1) // ranges).bit_length()  # powers of two, so that later ranges lie within earlier ones
        start = F.col(key) - F.pmod(F.col(key) - F.lit(low), F.lit(width))
        starts = [r.start for r in (
            _both(source, copy, key, columns, found).groupBy(start.alias("start"))
            .agg(F.sum("side").alias("rows"), F.sum(row_hash * F.col("side")).alias("hashes"))
            .where("rows != 0 or hashes != 0").select("start").orderBy("start").collect())]
        found = []
        for first in starts:
            if found and found[-1][1] == first - 1:
                found[-1] = (found[-1][0], first + width - 1)
            else:
                found.append((first, first + width - 1))
        if width == 1 or 2 * len(starts) * width > left:
            break
        left = len(starts) * width
    return [(first, min(last, high)) for first, last in found]


def content_differences(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct rows that occur a different number of times in a table and its copy.

    ``columns`` followed by ``source_rows`` and ``copy_rows``.  Compared are the
    rows whose ``key`` lies between the smallest and the largest of the copy; an
    empty copy gives no rows.  NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.
    """
    low, high = copy.agg(F.min(key), F.max(key)).first()
    ranges = [] if low is None else differing_ranges(source, copy, key, columns, low, high)
    return (_both(source, copy, key, columns, ranges).groupBy(*columns)
            .agg(F.count_if(F.col("side") == 1).alias("source_rows"), F.count_if(F.col("side") == -1).alias("copy_rows"))
            .where("source_rows != copy_rows"))
