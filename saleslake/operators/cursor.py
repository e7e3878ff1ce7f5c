"""The incremental load's key cursor and the batch it selects.

The cursor is the largest ``end_key`` of a batch committed for both the
orders and the order lines in the control log.  ``started`` and ``failed``
rows never count, and no committed batch means no lower bound.

The cursor and the batch end are single values.  They are fixed first and
then used as literals, so the range filters reach the Parquet (or JDBC)
scans as pushed predicates and only the new key range is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_TABLES = ("orders", "order_details")

#: Key ranges that ``covering_batches`` sends to every executor, at most (about 200 bytes each).
MAX_SENT_RANGES = 1_000_000


def committed_batches(load_batches: DataFrame) -> DataFrame:
    """Batches committed for both tables: ``(batch_id, end_key, committed_at)``.

    A batch committed twice counts once; ``committed_at`` is its latest
    commit.
    """
    committed = load_batches.where(
        (F.col("status") == "committed") & F.col("source_table").isin(*BATCH_TABLES))
    return (
        committed.groupBy("batch_id")
        .agg(
            F.count_distinct("source_table").alias("__tables"),
            F.max("end_key").alias("end_key"),
            F.max("recorded_at").alias("committed_at"),
        )
        .where(F.col("__tables") == len(BATCH_TABLES))
        .drop("__tables")
    )


def cursor_state(load_batches: DataFrame) -> DataFrame:
    """One row: ``(cursor, last_batch_id, committed_at)``; NULLs without state.

    Among batches with the largest ``end_key`` the latest committed one is
    reported.
    """
    b = committed_batches(load_batches)
    best = F.max_by(F.struct("end_key", "batch_id", "committed_at"),
                    F.struct("end_key", "committed_at", "batch_id"))
    return b.agg(best.alias("__b")).select(
        F.col("__b.end_key").alias("cursor"),
        F.col("__b.batch_id").alias("last_batch_id"),
        F.col("__b.committed_at").alias("committed_at"),
    )


def read_cursor(load_batches: DataFrame) -> int | None:
    """The cursor as a value (``None`` when no batch qualifies)."""
    return cursor_state(load_batches).first()["cursor"]


def above(df: DataFrame, cursor: int | None, key: str = "order_id") -> DataFrame:
    """Rows with ``key > cursor`` (every row when there is no cursor)."""
    if cursor is None:
        return df
    return df.where(F.col(key) > F.lit(cursor))


def in_range(df: DataFrame, low_exclusive: int | None, high_inclusive: int,
             key: str = "order_id") -> DataFrame:
    """Rows with ``low < key <= high`` (no lower bound when ``low`` is None)."""
    out = df.where(F.col(key) <= F.lit(high_inclusive))
    if low_exclusive is not None:
        out = out.where(F.col(key) > F.lit(low_exclusive))
    return out


def between(df: DataFrame, start: int, end: int, key: str = "order_id") -> DataFrame:
    """Rows with ``start <= key <= end``."""
    return df.where((F.col(key) >= F.lit(start)) & (F.col(key) <= F.lit(end)))


def new_key_stats(orders: DataFrame, cursor: int | None) -> DataFrame:
    """One row over orders above the cursor.

    ``new_rows`` (repeats and later versions included), ``new_orders``
    (distinct ids), ``start_key`` and ``end_key``.
    """
    return above(orders, cursor).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_rows"),
        F.count_distinct("order_id").cast("bigint").alias("new_orders"),
        F.min("order_id").alias("start_key"),
        F.max("order_id").alias("end_key"),
    )


@dataclass(frozen=True)
class Batch:
    """One key range of the incremental load: ``cursor < order_id <= end_key``."""

    cursor: int | None
    start_key: int
    end_key: int

    @property
    def batch_id(self) -> str:
        return batch_id(self.start_key, self.end_key)


def batch_id(start_key: int, end_key: int) -> str:
    return f"{start_key}_{end_key}"


def next_batch(orders: DataFrame, cursor: int | None) -> Batch | None:
    """The batch above the cursor up to the largest order number, if any.

    Its end is fixed here, before any line is read, so an order arriving
    later cannot slip into the line read without its header.
    """
    row = above(orders, cursor).agg(
        F.min("order_id").alias("s"), F.max("order_id").alias("e")).first()
    if row["s"] is None:
        return None
    return Batch(cursor, int(row["s"]), int(row["e"]))


def chosen_batch(orders: DataFrame, load_batches: DataFrame, start: int | None, end: int | None) -> Batch | None:
    """The batch of order numbers ``start`` to ``end``, or the next one above the committed cursor."""
    if (start is None) != (end is None):
        raise ValueError("a batch needs both start and end")
    if start is None:
        return next_batch(orders, read_cursor(load_batches))
    return Batch(start - 1, start, end)


def bounded_batches(orders: DataFrame, cursor: int | None, max_ids: int) -> DataFrame:
    """Split the order ids above the cursor into steps of ``max_ids`` ids.

    ``(step, start_key, end_key, order_ids)``: step k holds the k-th run of
    ``max_ids`` distinct ids in increasing order.  Dense ranks come from a
    distributed sort of the distinct ids (``with_position``), never from a
    single-partition window.
    """
    from saleslake.operators.relational import with_position

    ids = above(orders.select("order_id"), cursor).distinct()
    ranked = with_position(ids, [F.col("order_id").asc()], "rank")
    steps = ranked.withColumn("step", ((F.col("rank") - 1) / F.lit(max_ids)).cast("int") + 1)
    return (
        steps.groupBy("step")
        .agg(F.min("order_id").alias("start_key"), F.max("order_id").alias("end_key"),
             F.count(F.lit(1)).cast("bigint").alias("order_ids"))
    )


def covering_batches(keys: DataFrame, batches: DataFrame, key: str = "order_id",
                     start: str = "start_key", end: str = "end_key", stored: bool = False) -> DataFrame:
    """Range join: each key row paired with every batch whose range covers it.

    A range is filed under blocks at least as long as itself, of which it touches
    at most two.  Block lengths are powers of 16, so that a key looks in few
    blocks (one of each length in use, at most 16) and a block holds few disjoint
    ranges.  So the join is an equi-join, and neither a very wide range nor many
    narrow ones blow up either side.

    Both sides are shuffled: Spark's size estimate leaves out that each key looks in
    several blocks, so it could send all keys to every executor.  ``stored`` batches are
    counted, and up to ``MAX_SENT_RANGES`` go to every executor while the keys stay where they are.
    """
    size, block = "__size", "__block"
    filed = batches.where(F.col(start) <= F.col(end)).withColumn(
        size, F.least(F.ceil(F.length(F.bin(F.col(end) - F.col(start))) / 4) * 4, F.lit(63)).cast("int"))
    sizes = [F.lit(r[0]) for r in filed.select(size).distinct().collect()]

    def block_of(c: str) -> Column:
        return F.call_function("shiftright", F.col(c), F.col(size))

    filed = filed.withColumn(block, F.explode(F.array_distinct(F.array(block_of(start), block_of(end)))))
    looking = keys.withColumn(size, F.explode(F.array(*sizes).cast("array<int>"))).withColumn(block, block_of(key))
    sent = stored and batches.count() <= MAX_SENT_RANGES
    return (looking.join(filed.hint("broadcast" if sent else "shuffle_hash"), [size, block])
            .where((F.col(key) >= F.col(start)) & (F.col(key) <= F.col(end))).drop(size, block))


def batch_in_charge(batches: DataFrame) -> DataFrame:
    """Disjoint key ranges ``(low, high)``, each with the batch that counts there.

    Where batches overlap (reruns), the latest ``recorded_at`` wins, ties to the
    larger ``batch_id``.
    """
    from saleslake.operators.relational import with_position

    edges = batches.where(F.col("start_key") <= F.col("end_key")).select(
        F.explode(F.array(F.col("start_key"), F.col("end_key") + 1)).alias("low")).distinct()
    numbered = with_position(edges, [F.col("low")], "n")
    following = numbered.select((F.col("n") - 1).alias("n"), (F.col("low") - 1).alias("high"))
    winner = F.max_by(F.struct("batch_id", "recorded_at"), F.struct("recorded_at", "batch_id"))
    return (covering_batches(numbered.join(following, "n"), batches, "low").groupBy("low", "high")
            .agg(winner.alias("b")).select("low", "high", "b.*"))
