"""Mixing of sources to target weights with a limit on repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.common import WORD, stage_table
from saleslake.operators.relational import with_position

#: Parts into which a source's seeded document order is cut to find where its sample ends.
ORDER_BUCKETS = 4096


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add ``target``: a share of ``total`` by ``weight``, at most ``epochs`` times ``source_size``.

    What the limit takes from one source goes to the others in proportion to
    their weights, until no source is above its limit.  Each round brings one
    row of sums to the driver.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    weight = F.col("weight").cast("double")
    level, full = 0.0, -1
    while True:
        is_full = cap <= weight * F.lit(level)
        found = sources.agg(
            F.coalesce(F.sum(F.when(is_full, cap)), F.lit(0.0)).alias("given"),
            F.sum(F.when(~is_full, weight)).alias("open"),
            F.count_if(is_full).alias("full")).first()
        if found.full == full or not found.open:
            break
        full, level = found.full, (total - found.given) / found.open
    unlimited = not found.open
    return sources.withColumn("target", cap if unlimited else F.least(cap, weight * F.lit(level)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    epochs: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of each document.

    Sources in code-point order, null last, get ``weights`` in turn and share
    as many words as all documents have; no source is repeated more than
    ``epochs`` times.  A source's target is met by whole repetitions of all its
    documents, and one more of those that come first in a seeded order; of the
    document where that order reaches the target, a part counts.  So the words
    taken equal the target up to rounding, and reruns agree.

    Returns one row per document: the id, the source, ``size``, ``source_size``,
    ``target`` and ``taken``.  Null and empty texts have size 0 and are taken 0
    times.  Rows that share an id and source are taken alike.  An empty table
    gives an empty result.

    A source may hold most rows: its sizes are summed per part of the order
    before the shuffle, and only documents of the one part in which the sample
    ends are ordered one by one.
    """
    sized = stage_table(docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("place"),
    ).withColumn("bucket", F.pmod("place", F.lit(ORDER_BUCKETS)).cast("int")), "mix-sizes")

    buckets = stage_table(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    totals = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    sources = stage_table(
        with_position(totals, [F.col("source").asc_nulls_last()]).select(
            "source", "source_size",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight")),
        "mix-sources")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = (
        water_fill(sources, total, epochs)
        .withColumn("whole", whole.cast("long"))
        .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))

    # The part of the order in which each source's sample ends.
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    ends = (
        buckets.withColumn("so_far", so_far)
        .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("so_far") > F.col("rest")) & (F.col("so_far") - F.col("words") <= F.col("rest")))
        .groupBy("source").agg(
            F.min("bucket").alias("last_bucket"),
            F.min_by(F.col("rest") - F.col("so_far") + F.col("words"), "bucket").alias("left")))
    plan = stage_table(
        targets.join(ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
        .select(F.col("source").alias("s"), "source_size", "target", "whole",
                F.coalesce("last_bucket", F.lit(ORDER_BUCKETS)).alias("last_bucket"),
                F.coalesce("left", F.lit(0)).alias("left")),
        "mix-plan")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
    before = F.coalesce(
        F.sum("words").over(Window.partitionBy("source").orderBy("place", "id")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (
        placed.where((F.col("bucket") == F.col("last_bucket")) & (F.col("size") > 0))
        .groupBy("source", "place", "id", "left").agg(F.sum("size").alias("words"))
        .withColumn("part", F.greatest(F.lit(0), F.least("words", F.col("left") - before)) / F.col("words"))
        .where("part > 0")
        .select(F.col("source").alias("last_source"), F.col("id").alias("last_id"), "part"))
    extra = F.when(F.col("bucket") < F.col("last_bucket"), F.lit(1.0)).otherwise(F.coalesce("part", F.lit(0.0)))
    return (
        placed.join(last, F.col("id").eqNullSafe(F.col("last_id"))
                    & F.col("source").eqNullSafe(F.col("last_source")), "left")
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                (F.col("whole") * F.col("size") + F.round(extra * F.col("size"))).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source", **options) -> DataFrame:
    """``docs`` with each row as often as :func:`mix_sources` takes it, columns as they are.

    Documents stay whole: the one that is taken in part stays out or comes once
    more, whichever is nearer.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    mix = (
        mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
        .where("taken > 0").groupBy(F.col(id_col).alias("__id"), F.col(source_col).alias("__source"))
        .agg(F.max(times).alias("__times")).where("__times > 0"))
    return (
        docs.join(mix, F.col(id_col).eqNullSafe(F.col("__id")) & F.col(source_col).eqNullSafe(F.col("__source")))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
        .select(docs.columns))
