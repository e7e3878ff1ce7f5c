"""Streaming pipelines over folders of arriving Parquet files.

Each function starts one run of a stream with an ``availableNow`` trigger:
it consumes every file that has arrived, commits its progress to the
checkpoint folder and stops.  Running it again (after a stop, a crash or
new arrivals) resumes from the checkpoint, so each file is processed once
and the sinks see every row exactly once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from saleslake.functions.money import line_total_cents, round_half_up_cents
from saleslake.operators import joins
from saleslake.plans.publish import new_run_id
from saleslake.sources import lake as lk

# Declared schema of arriving order-line files (never inferred).
ORDER_LINE_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("quantity", LongType()),
    StructField("discount", DoubleType()),
])


# Order lines as hourly files deliver them.
ARRIVAL_SCHEMA = StructType([
    *ORDER_LINE_SCHEMA, StructField("file_name", StringType()), StructField("arrived_at", TimestampType()),
])


# What booking needs of arriving order versions.
ORDER_VERSION_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("customer_id", StringType()),
    StructField("employee_id", LongType()), StructField("order_date", DateType()),
    StructField("modified_at", TimestampType()),
])

# A streamed join keeps its state on disk, both sides in one store for each partition (Spark's
# older format takes four).  A stream goes on with the format it began with.
JOIN_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_arriving(spark: SparkSession, landing: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def ingest_order_lines(spark: SparkSession, landing: str, bronze: str, checkpoint: str) -> None:
    """Append arriving order-line files to the Bronze table, exactly once.

    The file sink records committed batches in its own log and the source
    records consumed files in the checkpoint, so a restart neither loses
    nor repeats rows.
    """
    lines = read_arriving(spark, landing, ORDER_LINE_SCHEMA)
    q = (lines.writeStream.format("parquet").option("path", bronze)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def landed_lines(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table that :func:`land_lines_once` writes."""
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(table).select(*ARRIVAL_SCHEMA.names)


def land_lines_once(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    remembered: str = "7 days", lateness: str = "1 day") -> None:
    """Land one row per order and product, its earliest arrival, however often files are delivered again.

    The stream's state holds the keys of arrivals of the last ``remembered`` time
    or so; a watermark that trails the newest arrival by ``lateness`` closes older
    ones.  A key that the state doesn't know may still have landed long ago, so
    only such keys are looked up in the table, in the order numbers that the
    micro-batch spans.  Arrivals come in order of ``arrived_at``, so what the
    watermark drops has been delivered before.

    Each micro-batch writes its own folder of the table.  One that is repeated
    after a stop replaces that folder and doesn't see it, so it lands the same rows.
    """
    values = [c for c in ARRIVAL_SCHEMA.names if c not in ("order_id", "product_id")]
    batch_time = F.current_timestamp()  # one value for all rows of a micro-batch, also when it is repeated
    recent = (
        read_arriving(spark, landing, ARRIVAL_SCHEMA).withColumn("batch_time", batch_time)
        .withWatermark("arrived_at", lateness)
        .groupBy(F.window("arrived_at", remembered), "order_id", "product_id")
        .agg(F.min_by(F.struct(*values), "arrived_at").alias("first"),
             F.min("batch_time").alias("since"), F.max("batch_time").alias("now")))

    def land(batch: DataFrame, number: int) -> None:
        # A micro-batch may span two windows, so its own keys are collapsed once more.
        new = (batch.where("since = now").groupBy("order_id", "product_id")
               .agg(F.min_by("first", "first.arrived_at").alias("first"))
               .select("order_id", "product_id", "first.*").select(*ARRIVAL_SCHEMA.names).persist())
        low, high = new.agg(F.min("order_id"), F.max("order_id")).first()
        if low is not None:
            rows = new
            if lk.list_names(batch.sparkSession, table):
                known = batch.sparkSession.read.schema(ARRIVAL_SCHEMA).parquet(table).where(
                    (F.col("batch") < number) & F.col("order_id").between(low, high))
                rows = new.join(known, ["order_id", "product_id"], "left_anti").select(*ARRIVAL_SCHEMA.names)
            rows.write.mode("overwrite").parquet(f"{table}/batch={number}")
        new.unpersist()

    q = (recent.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(land).trigger(availableNow=True).start())
    q.awaitTermination()


def book_lines(spark: SparkSession, order_landing: str, line_landing: str, table: str, checkpoint: str) -> None:
    """Book order lines while orders and lines both arrive, whichever of the two comes first.

    The join keeps both sides in its state for good, on disk: a line waits for its
    order and an order for its lines, however long that takes, and a new version
    of an order meets the lines that are already booked.  Each micro-batch writes
    what it found to its own folder of the table, which a repeated micro-batch
    replaces.  Read the table with :func:`booked_lines`.
    """
    orders = read_arriving(spark, order_landing, ORDER_VERSION_SCHEMA).select(
        "order_id", F.struct("modified_at", "customer_id", "employee_id", "order_date").alias("version"))
    lines = read_arriving(spark, line_landing, ARRIVAL_SCHEMA).select(
        F.col("order_id").alias("booked_order"), "product_id",
        F.struct("arrived_at", "quantity", "unit_price", "discount").alias("arrival"))

    def book(batch: DataFrame, number: int) -> None:
        # Spark knows the joined rows to lie together by the lines' key only.  Grouped by that
        # column, not by its equal of the orders, they are not shuffled again.
        pairs = batch.drop("order_id").withColumnRenamed("booked_order", "order_id")
        _first_and_newest(pairs).write.mode("overwrite").parquet(f"{table}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in JOIN_STATE}
    for key, value in JOIN_STATE.items():
        spark.conf.set(key, value)
    try:
        (lines.join(orders, F.col("booked_order") == F.col("order_id")).writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint).foreachBatch(book).trigger(availableNow=True).start()
         .awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _first_and_newest(pairs: DataFrame) -> DataFrame:
    """Per order and product: the earliest arrival of the line and the newest version of the order."""
    return pairs.groupBy("order_id", "product_id").agg(
        F.min_by("arrival", "arrival.arrived_at").alias("arrival"),
        F.max_by("version", "version.modified_at").alias("version"))


def booked_lines(spark: SparkSession, table: str) -> DataFrame:
    """One row per order and product of a table that :func:`book_lines` writes, with its half-up line total."""
    schema = ("order_id long, product_id long, "
              "arrival struct<arrived_at: timestamp, quantity: long, unit_price: double, discount: double>, "
              "version struct<modified_at: timestamp, customer_id: string, employee_id: long, order_date: date>")
    return _first_and_newest(spark.read.schema(schema).parquet(table)).select(
        "order_id", "product_id", "version.customer_id", "version.employee_id", "version.order_date",
        "version.modified_at", "arrival.quantity", "arrival.unit_price", "arrival.discount",
    ).withColumn("line_total", line_total_cents("quantity", "unit_price", "discount").cast("double"))


def country_sales_stream(spark: SparkSession, landing: str, orders: DataFrame, customers: DataFrame,
                         products: DataFrame, lake: lk.Lake, checkpoint: str) -> None:
    """Keep the lake's published country mart current from arriving order lines.

    Each line is left-joined to its order, customer and product (a
    stream-static join; orphans keep NULLs) and its half-up line total is
    added to its country's exact decimal sum in the state store.  Every
    micro-batch writes the current totals as a new run of the mart and then
    publishes it in one step, so readers always find one whole version, also
    after a stop midway.  The other marts stay as published.
    """
    lines = read_arriving(spark, landing, ORDER_LINE_SCHEMA)
    enriched = joins.silver_lines(lines, orders, customers, products).select(
        "customer_country",
        line_total_cents("quantity", "unit_price", "discount").alias("cents"))
    totals = enriched.groupBy("customer_country").agg(F.sum("cents").alias("__sum"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        out = batch.select("customer_country",
                           round_half_up_cents("__sum").cast("double").alias("total_sales"))
        run = new_run_id()  # a repeated micro-batch must not touch the run that readers see
        out.write.parquet(lake.gold_run(run, "sales_by_country"))
        current = lk.read_current(spark, lake)
        lk.switch_current(spark, lake, replace(current, marts=current.marts | {"sales_by_country": run}))

    q = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish).trigger(availableNow=True).start())
    q.awaitTermination()


def monthly_sales_late_cutoff(spark: SparkSession, landing: str, order_schema: StructType,
                              order_details: DataFrame, sink: str, checkpoint: str,
                              allowed_lateness: str = "45 days") -> None:
    """Monthly sales from orders streamed in entry order, closing late months.

    Each order's month start is its event time, with a watermark that trails
    the newest month start seen by ``allowed_lateness``.  An order whose
    month is already closed is dropped; a later version of an order already
    seen is dropped too (de-duplication within the watermark), so each
    order counts once.  Orders meet their lines in a stream-static join and
    the month's exact total is appended to the sink once its month closes.
    """
    orders = read_arriving(spark, landing, order_schema, max_files_per_trigger=1)
    months = (
        orders.select("order_id",
                      F.to_timestamp(F.date_trunc("month", F.col("order_date").cast("timestamp")))
                      .alias("month_start"))
        .withWatermark("month_start", allowed_lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    lines = order_details.select("order_id", "quantity", "unit_price", "discount")
    joined = months.join(lines, "order_id", "inner").select(
        "month_start", line_total_cents("quantity", "unit_price", "discount").alias("cents"))
    monthly = joined.groupBy("month_start").agg(
        F.sum("cents").alias("__sum"), F.count(F.lit(1)).alias("lines"))
    out = monthly.select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        round_half_up_cents("__sum").cast("double").alias("total_sales"),
        F.col("lines").cast("bigint").alias("lines"))
    q = (out.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
