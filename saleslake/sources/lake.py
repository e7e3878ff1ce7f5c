"""The lake's folder layout, sinks and scans.

::

    {root}/bronze/{table}/                                full snapshots
    {root}/bronze_batches/{table}/batch_id={s_e}/         incremental batches
    {root}/silver/sales_fact/version={v}/key_block={n}/   blocks of the Silver fact
    {root}/silver_batches/batch_id={s_e}/                 batch Silver candidates
    {root}/silver_steps/{id}/                             Silver rows of a catch-up's steps
    {root}/gold/{mart}/run={run}/                         written Gold runs
    {root}/mart_sums/{id}/                                sums of the marts' groups, or a change of them
    {root}/current/{seq}                                  what readers see; the last entry counts
    {root}/control/load_batches/                          appended cursor commits

Snapshots and batches live under separate roots, so a scan of a snapshot
never picks up a batch.

Silver and the marts are never changed in place.  New Silver blocks and new
mart runs are written beside the old ones, and one small file, renamed into
``current`` once it is complete, makes them what readers see.  A job that stops
midway leaves readers with the earlier Silver and the earlier marts.  Replaced
folders stay until a clean-up removes them.

Silver is stored in blocks of order numbers, so that merging a key range
rewrites only the blocks it touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.sources.tables import check_identifier

#: Order numbers in one Silver block, at least.
DEFAULT_KEY_BLOCK = 100_000

#: Blocks that a full build of Silver has at most, give or take one.
MAX_BLOCKS = 1_000

#: Groups of order numbers that a full build of Silver is dealt out by, at least, and numbers in a group, at most.
MIN_GROUPS, MAX_GROUP = 64, 1_000_000

#: Columns of the stored Silver fact.
SILVER_SCHEMA = """
    order_id long, product_id long, customer_id string, employee_id long, order_date date,
    customer_name string, customer_country string, product_name string, category_id long, supplier_id long,
    quantity long, unit_price double, discount double, line_total double, key_block long
"""


@dataclass(frozen=True)
class Lake:
    """A lake's folder and the least width of its Silver blocks, in order numbers.

    Where few numbers are in use, such blocks hold few lines.  ``block_lines`` widens the blocks of
    a full build until they hold that many on average.
    """

    root: str
    key_block: int = DEFAULT_KEY_BLOCK
    block_lines: int = 0

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, table: str) -> str:
        return self._p("bronze", check_identifier(table))

    def bronze_batch_root(self, table: str) -> str:
        return self._p("bronze_batches", check_identifier(table))

    def bronze_batch(self, table: str, batch_id: str) -> str:
        return f"{self.bronze_batch_root(table)}/batch_id={batch_id}"

    @property
    def silver(self) -> str:
        return self._p("silver", "sales_fact")

    def silver_batch(self, batch_id: str) -> str:
        return self._p("silver_batches", f"batch_id={batch_id}")

    @property
    def mart_sums(self) -> str:
        return self._p("mart_sums")

    def gold_run(self, run: str, mart: str) -> str:
        return self._p("gold", mart, f"run={run}")

    @property
    def current(self) -> str:
        return self._p("current")

    @property
    def control(self) -> str:
        return self._p("control", "load_batches")


@dataclass(frozen=True)
class Current:
    """What readers of a lake see: Silver's block folders and one run of each published mart.

    ``key_block`` is the width that Silver's blocks were written with (None
    before the first build) and ``seq`` the number of the entry.

    ``sums`` names the stored sums of the marts' groups (None if there are none) and
    ``changes`` what Silver's later changes add to them.
    """

    seq: int = 0
    key_block: int | None = None
    silver: list[str] = field(default_factory=list)
    marts: dict[str, str] = field(default_factory=dict)
    sums: str | None = None
    changes: list[str] = field(default_factory=list)


def read_current(spark: SparkSession, lake: Lake) -> Current:
    entries = [n for n in list_names(spark, lake.current) if n.isdigit()]
    if not entries:
        return Current()
    return Current(**json.loads(read_text(spark, f"{lake.current}/{max(entries)}")))


def switch_current(spark: SparkSession, lake: Lake, new: Current) -> None:
    """Make ``new``, derived from the entry it names, what readers see, in one step."""
    new = replace(new, seq=new.seq + 1)
    if not write_text_once(spark, f"{lake.current}/{new.seq:020d}", json.dumps(asdict(new))):
        raise RuntimeError("another job changed the lake at the same time; run this one again")


# ------------------------------------------------------------------ sinks

def write_replace(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with the rows of ``df``.

    A Spark overwrite: the folder's previous files are removed by the
    write itself, so a rerun never leaves old parts behind.
    """
    df.write.mode("overwrite").parquet(path)


def write_snapshot(lake: Lake, table: str, df: DataFrame) -> str:
    """Land a table unchanged under its Bronze name, replacing the last snapshot."""
    path = lake.bronze(table)
    write_replace(df, path)
    return path


def write_batch(lake: Lake, table: str, batch_id: str, df: DataFrame) -> str:
    """Land one batch of a table under its id; an empty batch is rejected.

    The batch folder is written directly (a rerun of the same range
    replaces only that folder).
    """
    if df.isEmpty():
        raise ValueError(f"empty batch {batch_id} for {table}: nothing to land")
    path = lake.bronze_batch(table, batch_id)
    write_replace(df, path)
    return path


def block_groups(lake: Lake, lines: DataFrame) -> tuple[int, Column]:
    """The block width for some order lines, and the group of an order number when blocks are written.

    A group is a block or an equal part of one: few blocks are split to keep all tasks
    busy, and wide ones so that no task gets more than ``MAX_GROUP`` order numbers, however
    unevenly they lie.
    """
    low, high, _ = bounds = _bounds(lines)
    width = _width(lake, *bounds)
    blocks = 1 if low is None else high // width - low // width + 1
    parts = min(width, max(-(-MIN_GROUPS // blocks), -(-width // MAX_GROUP)))
    number = F.col("order_id")
    part = F.floor(F.pmod(number, F.lit(width)) / -(-width // parts))
    return width, F.floor(number / width) * parts + part


def fit_key_block(lake: Lake, silver: DataFrame) -> int:
    """A block width that gives the order numbers of ``silver`` a bounded number of blocks."""
    return _width(lake, *_bounds(silver))


def _bounds(lines: DataFrame) -> tuple[int | None, int | None, int]:
    """The smallest and largest order number of some lines, and how many lines have one."""
    return tuple(lines.agg(F.min("order_id"), F.max("order_id"), F.count("order_id")).first())


def _width(lake: Lake, low: int | None, high: int | None, lines: int) -> int:
    if low is None:
        return lake.key_block
    numbers = high - low + 1
    return max(lake.key_block, -(-numbers // MAX_BLOCKS), -(-numbers * lake.block_lines // lines))


def write_blocks(lake: Lake, silver: DataFrame, key_block: int,
                 watch: Callable[[DataFrame], DataFrame] = lambda rows: rows, stored: bool = False) -> list[str]:
    """Write Silver rows in new block folders, which no reader sees yet, and name them.

    The rows are rebalanced by block rather than hash-partitioned: each
    block lands in few files, yet adaptive execution splits a block too
    large for one task across several, so a hot block never becomes a
    single straggler.

    ``watch`` gets the rows as they go into the files, after the last shuffle.
    Metrics observed there count each row once, also when executors are lost.

    Rows that lie together by blocks of this width already (``stored``), such as those read
    from them, are not shuffled.

    Each file has its rows by order number, so that what the lines of an order share
    is stored about once.  Silver is the largest table of the lake and is written again with
    every change, so it is packed more tightly than Spark does by default.
    """
    version = f"version=v{uuid.uuid4().hex[:12]}"
    rows = silver.withColumn("key_block", F.floor(F.col("order_id") / key_block))
    if not stored:
        rows = rows.hint("rebalance", "key_block")
    (watch(rows).sortWithinPartitions("key_block", "order_id")
     .write.partitionBy("key_block").option("compression", "zstd").parquet(f"{lake.silver}/{version}"))
    names = list_names(silver.sparkSession, f"{lake.silver}/{version}")
    return [f"{version}/{n}" for n in names if n.startswith("key_block=")]


def write_silver(lake: Lake, silver: DataFrame, watch: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 key_block: int | None = None) -> None:
    """Replace the whole Silver fact, in blocks as wide as its order numbers need.

    Rows that lie together by blocks already come with the width of these, ``key_block``.
    """
    spark = silver.sparkSession
    width = key_block or fit_key_block(lake, silver)
    folders = write_blocks(lake, silver, width, watch, stored=key_block is not None)
    current = read_current(spark, lake)
    switch_current(spark, lake, replace(current, key_block=width, silver=folders, sums=None, changes=[]))


def rewrite_silver(spark: SparkSession, lake: Lake) -> None:
    """Replace the whole Silver fact by its own rows, in new files."""
    current = read_current(spark, lake)
    folders = write_blocks(lake, read_silver(spark, lake), current.key_block, stored=True)
    switch_current(spark, lake, replace(current, silver=folders))


def write_silver_batch(lake: Lake, batch_id: str, df: DataFrame) -> str:
    path = lake.silver_batch(batch_id)
    write_replace(df, path)
    return path


# ------------------------------------------------------------------ scans

def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset folder's Parquet parts only (markers and checksums skipped)."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def read_snapshot(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    return read_parquet(spark, lake.bronze(table))


def read_batch(spark: SparkSession, lake: Lake, table: str, start: int, end: int) -> DataFrame:
    """Read one landed batch, addressed by its inclusive key range.

    Only that batch's folder is listed and read.
    """
    return read_parquet(spark, lake.bronze_batch(table, f"{start}_{end}"))


def read_blocks(spark: SparkSession, lake: Lake, folders: list[str]) -> DataFrame:
    """The Silver rows of some block folders, with their block column."""
    if not folders:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return (spark.read.schema(SILVER_SCHEMA).option("basePath", lake.silver)
            .parquet(*[f"{lake.silver}/{f}" for f in folders]).drop("version"))


def read_silver_blocks(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current Silver fact with its block column."""
    return read_blocks(spark, lake, read_current(spark, lake).silver)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current Silver fact (without its block column)."""
    return read_silver_blocks(spark, lake).drop("key_block")


def read_mart(spark: SparkSession, lake: Lake, mart: str) -> DataFrame:
    """A mart as published."""
    return read_parquet(spark, lake.gold_run(read_current(spark, lake).marts[mart], mart))


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that must not exist yet; False if it already does.

    The text is written in full under a name of its own, which is then renamed:
    a reader never finds the file without its text.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        return False
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return fs.rename(draft, p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly in a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
