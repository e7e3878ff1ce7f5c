"""File-level checks of lake dataset folders, over a file listing.

A listing has one row per file: ``(file_path, dataset, file_name,
size_bytes, modified_at)``, where ``dataset`` is the folder of one run of
one dataset.  The same rules run over the lake's stored listing table and
over a fresh listing of folders just written (``list_folders``): Spark's
own readers skip zero-byte files and markers, so the audit needs the
listing rather than a scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("dataset", StringType()),
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])


def _direct(listing: DataFrame) -> DataFrame:
    """Files lying directly in their dataset folder, each listed once."""
    return listing.where(
        F.col("file_path") == F.concat(F.col("dataset"), F.lit("/"), F.col("file_name"))
    )


def audit(listing: DataFrame) -> DataFrame:
    """One row per dataset: ``(dataset, parts, zero_byte_parts, has_success, verdict)``.

    Parts are distinct ``part-*.parquet`` files directly in the folder; the
    verdict is the first failing rule: no parts, a zero-byte part, no
    ``_SUCCESS`` marker, else ``ok``.  Rows listed twice count once.
    """
    datasets = listing.select("dataset").distinct()
    direct = _direct(listing.select("dataset", "file_path", "file_name", "size_bytes"))
    is_part = F.col("file_name").startswith("part-") & F.col("file_name").endswith(".parquet")
    parts = (
        direct.where(is_part).select("dataset", "file_path", "size_bytes").distinct()
        .groupBy("dataset").agg(
            F.count_distinct("file_path").cast("bigint").alias("parts"),
            F.count_distinct(F.when(F.col("size_bytes") == 0, F.col("file_path"))).cast("bigint")
            .alias("zero_byte_parts"),
        )
    )
    success = (
        direct.where(F.col("file_name") == "_SUCCESS").select("dataset").distinct()
        .withColumn("has_success", F.lit(True))
    )
    out = (
        datasets.join(parts, "dataset", "left").join(success, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
            F.coalesce("zero_byte_parts", F.lit(0)).cast("bigint").alias("zero_byte_parts"),
            F.coalesce("has_success", F.lit(False)).alias("has_success"),
        )
    )
    verdict = (
        F.when(F.col("parts") == 0, F.lit("no_parts"))
        .when(F.col("zero_byte_parts") > 0, F.lit("zero_byte_part"))
        .when(~F.col("has_success"), F.lit("no_success"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("verdict", verdict)


def audit_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Audit folders by path; a folder with no files at all is ``missing``."""
    listing = list_folders(spark, folders)
    found = audit(listing)
    wanted = spark.createDataFrame([(f,) for f in folders], "dataset string")
    return wanted.join(found, "dataset", "left").select(
        "dataset",
        F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
        F.coalesce("zero_byte_parts", F.lit(0)).cast("bigint").alias("zero_byte_parts"),
        F.coalesce("has_success", F.lit(False)).alias("has_success"),
        F.coalesce("verdict", F.lit("missing")).alias("verdict"),
    )


def scanned_files(listing: DataFrame) -> DataFrame:
    """Files a scan of each folder reads: ``(dataset, file_path, size_bytes)``.

    Parquet parts directly in the folder whose names do not start with a
    dot or an underscore; markers, checksums and subfolders are skipped.
    Zero-byte parts are listed like any part.
    """
    name = F.col("file_name")
    keep = name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")
    return (
        _direct(listing).where(keep)
        .select("dataset", "file_path", "size_bytes").distinct()
    )


def publish_candidates(listing: DataFrame, marts: Sequence[str]) -> DataFrame:
    """Per mart, the newest written run whose files pass the audit.

    Candidate folders are those whose path has a ``gold/<mart>/`` segment;
    among passing folders the latest file ``modified_at`` wins, ties to the
    larger dataset string.  ``(mart, dataset, parts, bytes)``; a mart
    without a passing folder has no row.
    """
    mart_of = F.lit(None).cast("string")
    for m in marts:
        mart_of = F.when(F.col("dataset").contains(f"/gold/{m}/"), F.lit(m)).otherwise(mart_of)
    folders = (
        listing.groupBy("dataset").agg(F.max("modified_at").alias("__latest"))
        .withColumn("mart", mart_of).where(F.col("mart").isNotNull())
    )
    ok = audit(listing).where(F.col("verdict") == "ok").select("dataset")
    passing = folders.join(ok, "dataset")
    chosen = passing.groupBy("mart").agg(
        F.max_by("dataset", F.struct("__latest", "dataset")).alias("dataset"))
    read = scanned_files(listing).groupBy("dataset").agg(
        F.count_distinct("file_path").cast("bigint").alias("parts"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )
    return chosen.join(read, "dataset", "left").select(
        "mart", "dataset",
        F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def replaced_runs(listing: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Run folders that a newer complete run of their series has replaced: ``(dataset, files, bytes)``.

    A series is the path before ``/run=``.  Its newest folder that passes the
    audit stays, and so does everything newer, which may still be written.
    Series whose last path segment is in ``keep`` hold different rows in every run
    and are never listed.
    """
    series = F.substring_index("dataset", "/run=", 1)
    runs = listing.where(F.col("dataset").contains("/run=") & ~F.substring_index(series, "/", -1).isin(*keep))
    folders = (
        runs.groupBy("dataset", "file_path")
        .agg(F.max("size_bytes").alias("size"), F.max("modified_at").alias("modified_at"))
        .groupBy("dataset")
        .agg(F.count("file_path").alias("files"), F.sum("size").alias("bytes"),
             F.max("modified_at").alias("latest"))
        .select("*", series.alias("series"), F.struct("latest", "dataset").alias("age")))
    complete = audit(runs).where("verdict = 'ok'").select("dataset")
    newest = folders.join(complete, "dataset", "left_semi").groupBy("series").agg(F.max("age").alias("newest"))
    return folders.join(newest, "series").where("age < newest").select("dataset", "files", "bytes")


def list_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the files under each folder (recursively) through Hadoop's FileSystem.

    This is file-system metadata, read the way Spark's own file index reads
    it; the listing of one dataset folder is bounded by its file count.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        qualified = fs.makeQualified(path).toString().rstrip("/")
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            full = st.getPath().toString()
            rel = full[len(qualified):] if full.startswith(qualified) else full
            rows.append((folder.rstrip("/") + rel, folder.rstrip("/"), st.getPath().getName(),
                         int(st.getLen()), st.getModificationTime()))
    import datetime as _dt

    data = [(p, d, n, s, _dt.datetime.fromtimestamp(m / 1000, _dt.timezone.utc))
            for p, d, n, s, m in rows]
    return spark.createDataFrame(data, LISTING_SCHEMA)
