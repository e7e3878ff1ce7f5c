"""Exact deduplication of texts with streaming state on disk."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saleslake.llm.common import drop_rows, mark, marked, small_batches, stage_table
from saleslake.session import new_run_folder

#: Keep streaming state on disk, without reserving space ahead in every partition's store.  All stores of an
#: executor share one limit of memory, however many partitions it holds.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def lower_ascii(text: str | None) -> bytes:
    """The UTF-8 bytes of a text with A-Z, and nothing else, in lower case."""
    return (text or "").encode().lower()


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _digests(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[bytes], bytes],
             marks: np.ndarray | None = None) -> DataFrame:
    """id and digest of every row; with ``marks`` only of marked digests, and the content too."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    shared = None if marks is None else docs.sparkSession.sparkContext.broadcast(marks)
    out = StructType([rows.schema["id"], *StructType.fromDDL(
        "digest binary" if shared is None else "digest binary, content binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            contents = [lower_ascii(t) for t in batch.column(1).to_pylist()]
            digests = [digest(c) for c in contents]
            if shared is None:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], out.names)
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(contents, pa.binary())], out.names,
            ).filter(marked(shared.value, digests))

    return rows.mapInArrow(run, out)


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    """For each key the largest id, that row's locator and the number of rows."""
    return rows.groupBy(*keys).agg(
        F.max("id").alias("keep_id"),
        F.coalesce(F.max_by("locator", "id"), F.max("locator")).alias("keep_locator"),
        F.count(F.lit(1)).alias("group_size"))


def remember(spark: SparkSession, arrivals: str, schema: StructType, state_dir: str) -> DataFrame:
    """Stream staged digests through keyed state and return what is known of each digest.

    ``arrivals`` is a folder of Parquet files with ``id``, ``digest`` and
    ``locator``.  The state, kept in RocksDB and saved under ``state_dir``
    without expiry, holds for each digest the largest id, that row's locator and
    the number of rows.  A later call with both folders goes on from there and
    reads only new files.  Rows of one digest are combined before the shuffle,
    so a text that fills a third of the table sends one row per task.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    known = _groups(spark.readStream.schema(schema).parquet(arrivals), "digest")

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/known/batch={batch}")

    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (known.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{state_dir}/state").trigger(availableNow=True).start()
         .awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(known.schema.add("batch", "long")).parquet(f"{state_dir}/known")
    if changes.agg(F.count_distinct("batch")).first()[0] < 2:
        return changes.drop("batch")
    newest = changes.groupBy("digest").agg(
        F.max_by(F.struct("keep_id", "keep_locator", "group_size"), "batch").alias("now"))
    return stage_table(newest.select("digest", "now.*"), "dedup-known")


def _judge(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    return rows.join(groups, [*keys]).select(
        "id", "digest", "keep_id", "group_size", (F.col("locator") == F.col("keep_locator")).alias("kept"))


def deduplicate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal if they are the same after lower-casing A-Z; null counts as
    empty.  The row with the largest id stays; of rows that share that id, one.
    A group without any id keeps one row.

    Digests go through the streaming state of :func:`remember`.  A digest that
    occurs twice or more is a hit, and the full bytes of hits are compared.  If
    texts of one digest differ, they are grouped by their bytes instead.

    Returns one row per row of ``docs``: the id, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "dedup-arrivals")
    found = _digests(docs, id_col, text_col, digest).withColumn("locator", F.monotonically_increasing_id())
    found.write.parquet(path)
    arrivals = spark.read.schema(found.schema).parquet(path)
    known = remember(spark, path, found.schema, new_run_folder(spark, "dedup-state"))
    judged = _judge(arrivals, known, "digest")

    contents = _digests(docs, id_col, text_col, digest, mark(known.where("group_size > 1"), "digest"))
    mixed = stage_table(
        contents.select("digest", "content").distinct()
        .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"),
        "dedup-mixed")
    if not mixed.isEmpty():
        rows = stage_table(
            contents.join(mixed, "digest", "left_semi").withColumn("locator", F.monotonically_increasing_id()),
            "dedup-contents")
        judged = judged.join(mixed, "digest", "left_anti").unionByName(
            _judge(rows, _groups(rows, "digest", "content"), "digest", "content"))
    return judged.withColumnRenamed("id", id_col)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without rows whose text another row repeats; columns as they are.

    One row of each group of equal texts stays, also if ids are null or repeated.
    """
    judged = deduplicate(docs, id_col, text_col).select(F.col(f"`{id_col}`").alias("id"), "digest", "kept")
    lower = F.translate(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return drop_rows(docs, judged, id_col, F.unhex(F.sha2(lower.cast("binary"), 256)))
