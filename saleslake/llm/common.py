"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import saleslake
from saleslake.session import new_run_folder

#: The white space that separates words: space, tab, line feed, vertical tab,
#: form feed and carriage return.  Other Unicode spaces belong to words.
WORD = r"[^\x20\x09-\x0D]+"


#: Leading bits of a key's CRC-32 by which rows are picked before a shuffle.
MARK_BITS = 26

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Tasks import it, also where it is not installed.
    """
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = Path(saleslake.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/saleslake", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the folder, ready for functions that run on executors."""
    ship_package(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    It cuts lineage like a checkpoint, and Spark then knows the size of the
    table, so it can choose a broadcast join by itself.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    make: Callable[[], Callable[[list[str]], Sequence]],
    schema: str,
) -> DataFrame:
    """The id of each document with columns computed from its whole text.

    ``make`` runs once per task and returns a function from a list of texts
    (null: empty) to one array per column of ``schema``.  Only the two named
    columns reach Python, so further columns of ``docs`` cannot clash.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    out = StructType([rows.schema["id"], *StructType.fromDDL(schema).fields])
    kinds = [to_arrow_type(field.dataType) for field in out.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in small_batches(batches):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            columns = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                       for x, kind in zip(compute(texts), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], out.names)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def held_out(id_col: str, folds: int = 5):
    """Whether a row is kept away from fitting: CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % folds == 0,
                      F.lit(False))


def fitting_labels(labels: DataFrame, id_col: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids outside the held-out fold, in hash order."""
    return (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
        .groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    )


def mark(rows: DataFrame, key: str) -> np.ndarray:
    """One bit for each value of the first 26 bits of a key's CRC-32: whether a row has it.

    The marks have 8 MB however many rows there are.  With more keys than bits
    they let other rows pass too, which costs time and changes no result.
    """
    place = F.shiftright(F.crc32(F.col(key).cast("binary")), 32 - MARK_BITS)
    words = (
        rows.groupBy(F.shiftright(place, 5).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("bits"))
        .toPandas())
    marks = np.zeros(1 << MARK_BITS - 5, np.uint32)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks


def marked(marks: np.ndarray, keys: Sequence[bytes]) -> pa.Array:
    """Whether each key has its mark."""
    place = np.array([zlib.crc32(k) for k in keys], np.int64) >> 32 - MARK_BITS
    return pa.array((marks[place >> 5] >> (place % 32).astype(np.uint32)) & 1 == 1)


def drop_rows(docs: DataFrame, verdicts: DataFrame, id_col: str, digest: Column) -> DataFrame:
    """``docs`` without the rows that ``verdicts`` rejects, columns as they are.

    A row is known by its id and the digest of its text, so rows that share an
    id are judged one by one.  ``verdicts`` has ``id``, ``digest`` and ``kept``
    for every row.  Of rows that share both, one stays if any is kept.

    Only rows with the mark of a rejected or repeated row are joined, so the
    texts of all others are never shuffled.
    """
    def name(id_: Column, text: Column) -> Column:
        return F.concat(F.hex(text), F.coalesce(F.concat(F.lit(":"), id_.cast("string")), F.lit("")))

    doubtful = stage_table(
        verdicts.groupBy("id", "digest").agg(F.count_if("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .where("kept = 0 or rows > 1").select(name(F.col("id"), F.col("digest")).alias("__row"), "kept"), "verdicts")
    shared = docs.sparkSession.sparkContext.broadcast(mark(doubtful, "__row"))

    @F.pandas_udf("boolean")
    def is_marked(names: pd.Series) -> pd.Series:
        return marked(shared.value, [n.encode() for n in names]).to_pandas()

    named = docs.withColumn("__row", name(F.col(f"`{id_col}`"), digest)).withColumn("__marked", is_marked("__row"))
    suspects = named.where("__marked")
    left = named.where("not __marked").unionByName(suspects.join(doubtful, "__row", "left_anti").select(named.columns))
    repeated = doubtful.where("kept > 0")
    if not repeated.isEmpty():
        left = left.unionByName(
            suspects.join(repeated, "__row", "left_semi").dropDuplicates(["__row"]).select(named.columns))
    return left.select(docs.columns)
