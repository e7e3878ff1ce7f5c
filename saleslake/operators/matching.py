"""Known ids that an unknown id was probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_id(text: Column | str) -> Column:
    """An id without spaces (U+0020) and in lower case."""
    return F.lower(F.replace(F.col(text) if isinstance(text, str) else text, F.lit(" "), F.lit("")))


def _shortened(text: str) -> Column:
    """Hashes of a text and of all texts with one of its characters left out.

    Two texts share one if they differ by one inserted, deleted or replaced
    character.
    """
    size = F.char_length(text)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), size),
        lambda at: F.xxhash64(F.concat(F.substring(text, F.lit(1), at), F.substring(text, at + 2, size)))))


def nearest_ids(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``(orphan_id, candidate_id, distance)`` for every id of ``unknown``, whose first column holds them.

    Candidates are the ids of ``known`` (its first column) at the smallest
    distance: 0 if only case or spaces differ, 1 if one more character does.  An
    id without any has one row with NULLs.  Only ids that share a shortened form
    are compared, and ids that differ in case or spaces alone are compared once.
    The joins are sort-merge joins: an id has many shortened forms, which Spark's size
    estimate leaves out, so it could send all of them to every executor.
    """
    left = unknown.select(F.col(unknown.columns[0]).alias("orphan_id")).distinct().withColumn("a", plain_id("orphan_id"))
    right = (known.select(F.col(known.columns[0]).alias("candidate_id")).dropna().distinct()
             .withColumn("b", plain_id("candidate_id")))
    pairs = (
        left.select("a").distinct().select("a", F.explode(_shortened("a")).alias("part"))
        .join(right.select("b").distinct().select("b", F.explode(_shortened("b")).alias("part")).hint("merge"), "part")
        .select("a", "b").distinct()
        .withColumn("distance", F.levenshtein("a", "b", 1)).where("distance >= 0")
        .withColumn("least", F.min("distance").over(Window.partitionBy("a"))).where("distance = least"))
    matches = pairs.join(right.hint("merge"), "b").select("a", "candidate_id", "distance")
    return left.join(matches, "a", "left").select("orphan_id", "candidate_id", "distance")
