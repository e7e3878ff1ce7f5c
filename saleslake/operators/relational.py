"""Generic relational operators: counts, keys, orphans, set differences,
ordering with positions, projections and filters.

All of them are declarative DataFrame plans, so Catalyst prunes columns,
pushes filters into the Parquet scans and plans partial (map-side)
aggregation before every shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions.text import is_blank
from saleslake.session import checkpoint_root

#: Keys that ``join_keys`` sends to every executor, at most (8 bytes each for numbers).
MAX_SENT_KEYS = 2_000_000


def row_count_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``(table, rows)``, repeated rows included.

    Each count is its own aggregate over a column-free scan (Parquet answers
    it from the footers); the per-table results are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    return _union_all(parts)


def distinct_key_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Aggregate expression: distinct key tuples, a NULL counted as a value.

    Wrapping the key in a struct makes ``count(DISTINCT ...)`` count tuples
    with NULL members instead of skipping them.
    """
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def distinct_key_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: ``(table, key_columns, distinct_keys)``."""
    parts = []
    for name, (df, keys) in tables.items():
        parts.append(
            df.agg(distinct_key_count(df, keys).cast("bigint").alias("distinct_keys"))
            .select(F.lit(name).alias("table"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    "distinct_keys")
        )
    return _union_all(parts)


def key_health(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``distinct_keys`` of one table in a single pass."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        distinct_key_count(df, keys).cast("bigint").alias("distinct_keys"),
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key tuples occurring more than once, with their row count.

    A ``GROUP BY ... HAVING count > 1``: partial counts are combined before
    the shuffle, so a hot key costs one partial row per map task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key has no equal parent key (repeats kept).

    A NULL child key never matches, so it is an orphan.  Only the parent's
    distinct keys take part in the anti join; its other columns are pruned.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("__parent_key")).distinct()
    return child.join(keys, child[child_key] == keys["__parent_key"], "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """One row: ``orphans`` = number of child rows without a parent."""
    return orphans(child, parent, child_key, parent_key).agg(
        F.count(F.lit(1)).cast("bigint").alias("orphans"))


def key_set_difference(left: DataFrame, right: DataFrame, key: str,
                       left_side: str, right_side: str) -> DataFrame:
    """Distinct non-NULL keys found on one side only, labelled by side.

    One grouping of both sides' keys: each side is read and shuffled once, repeats
    are combined before the shuffle, and no task sorts or holds keys twice.
    """
    both = left.select(key, F.lit(True).alias("__left")).unionByName(right.select(key, F.lit(False).alias("__left")))
    found = both.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.bool_or("__left").alias("__in_left"), F.bool_and("__left").alias("__only_left"))
    return found.where(F.col("__in_left") == F.col("__only_left")).select(
        F.when(F.col("__in_left"), left_side).otherwise(right_side).alias("side"), key)


def join_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (``left_semi``) or is not (``left_anti``).

    ``keys`` is counted, so it should be stored.  Up to ``MAX_SENT_KEYS`` rows, its keys go
    to every executor and the rows of ``df`` stay where they are; more are shuffled.
    """
    wanted = keys.select(key)
    return df.join(F.broadcast(wanted) if wanted.count() <= MAX_SENT_KEYS else wanted, key, how)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in the given order, which must be total.

    A ``row_number`` over an unpartitioned window would pull every row into
    one task.  Here a global sort range-partitions the rows, and the sorted
    rows are stored once with their place (partition and row in it).  Offsets
    and positions both come from that stored result: a second run of the sort
    could cut the ranges elsewhere.  The offsets have one row per partition, so
    the join leaves the stored rows in their order.
    """
    place, part = "__place", "__part"
    checkpoint_root(df.sparkSession)
    stored = (
        df.orderBy(*order)
        .withColumn(place, F.monotonically_increasing_id())
        .checkpoint()
        .withColumn(part, F.shiftright(F.col(place), 33))
    )
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
        .select(part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    in_part = F.col(place) - F.shiftleft(F.col(part), 33)
    return (
        stored.join(F.broadcast(offsets), part)
        .withColumn(name, (F.col("__offset") + in_part + 1).cast("bigint"))
        .select(name, *df.columns)
    )


def descendants(df: DataFrame, key: str, parent: str, name: str) -> DataFrame:
    """Every ``key`` paired with itself and with all keys below it, as column ``name``.

    Each step joins the pairs with themselves, which doubles the levels they
    reach, until none is new.  So deep trees take few steps, and circles end.
    """
    nodes = df.select(key).where(F.col(key).isNotNull()).distinct()
    links = df.select(F.col(parent).alias(key), F.col(key).alias(name)).join(nodes, key, "left_semi")
    checkpoint_root(df.sparkSession)
    pairs = nodes.select(key, F.col(key).alias(name)).unionByName(links).dropna().distinct().checkpoint()
    known = 0
    while (count := pairs.count()) > known:
        known = count
        below = pairs.select(F.col(key).alias(name), F.col(name).alias("__below"))
        pairs = pairs.join(below, name).select(key, F.col("__below").alias(name)).distinct().checkpoint()
    return pairs


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename columns: ``[(source, target), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def outside_range(key: str, start: int, end: int) -> Column:
    """``key < start OR key > end``; a NULL key gives NULL, so a filter drops it."""
    c = F.col(key)
    return (c < F.lit(start)) | (c > F.lit(end))


def any_null_or_blank(columns: Sequence[str]) -> Column:
    """True when any listed text column is NULL or only spaces."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_blank(c)
    return cond


def set_where(df: DataFrame, column: str, condition: Column, value) -> DataFrame:
    """Replace ``column`` with ``value`` on rows meeting ``condition``.

    Column order and type are kept; nothing stored is touched.
    """
    dtype = df.schema[column].dataType
    replaced = F.when(condition, F.lit(value).cast(dtype)).otherwise(F.col(column))
    return df.withColumn(column, replaced)


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
