"""Incremental versions of the reports, and streaming de-duplication and alerts.

Input is a folder that receives Parquet files of one table, in any order and split. Each
job runs with an ``availableNow`` trigger: it processes every file not yet recorded in its
checkpoint and stops, so it can be stopped and started again at any point without losing
or repeating input. No watermark is set, so late rows of any date are counted.

Running totals are kept in the streaming state store. Every micro-batch writes the groups it
changed to a folder of its own, replacing that folder if the batch is replayed, so the output is
exactly once. At the end of a run they are merged with the totals stored by the run before, so
that readers open one table, however many batches there have been.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import delivery_days, full_name, mean_of, year_month
from ledgerline.model import TABLES
from ledgerline.session import exists, spread

LATE_DAYS = 7

# State held on the executors' disks instead of in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_arrivals(spark: SparkSession, source: str, table: str, files_per_batch: int = 64) -> DataFrame:
    """A stream over the Parquet files of ``table`` arriving in ``source``, with the declared schema.

    ``files_per_batch`` bounds each micro-batch, so a backlog is worked off in batches of a
    known size instead of one batch of everything; each batch commits its state once.
    """
    return (
        spark.readStream.schema(TABLES[table].schema())
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process all input that has arrived, with state on disk unless the session names a state store."""
    unset = spark.conf.get(STATE_STORE, None) is None
    if unset:
        spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored_runs(spark: SparkSession, out: str) -> int:
    """How many runs have stored their totals; doubling, then halving, needs few look-ups."""
    finished = lambda n: exists(spark, f"{out}/totals-{n}/_SUCCESS")
    step = 1
    while finished(step):
        step *= 2
    low, high = step // 2, step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if finished(middle) else (low, middle)
    return low


def keep_totals(aggregated: DataFrame, keys: list[str], out: str, checkpoint: str) -> None:
    """Bring the table of current totals up to date with all input that has arrived.

    Run n writes its batches below ``out``/changes-<n> and its totals to ``out``/totals-<n>. A run
    that breaks off leaves no finished totals, so the next one goes on in the same folders.
    """
    spark = aggregated.sparkSession
    run = _stored_runs(spark, out) + 1

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/changes-{run}/batch_id={batch_id}")

    _run(spark, aggregated.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    if exists(spark, f"{out}/changes-{run}"):
        log = spark.read.parquet(f"{out}/changes-{run}")
        if run > 1:
            before = spark.read.parquet(f"{out}/totals-{run - 1}")
            log = log.unionByName(before.withColumn("batch_id", F.lit(-1)))
        values = [c for c in log.columns if c not in keys and c != "batch_id"]
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        latest.select(*keys, "v.*").write.mode("overwrite").parquet(f"{out}/totals-{run}")


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The table of totals stored by the last finished run of ``keep_totals``."""
    return spark.read.parquet(f"{out}/totals-{_stored_runs(spark, out)}")


def keep_merged(
    rows: DataFrame, merge: Callable[[DataFrame], DataFrame], out: str, checkpoint: str
) -> None:
    """Keep a stored table that ``merge`` makes of all rows of an append-only stream.

    Each batch and the table of the run before are merged separately first, then together. So ``merge`` must
    accept its own results and give the same, whichever rows were merged before. Folders and restarts are
    those of ``keep_totals``, and ``current_totals`` reads the table.
    """
    spark = rows.sparkSession
    run = _stored_runs(spark, out) + 1

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge(batch).write.mode("overwrite").parquet(f"{out}/changes-{run}/batch_id={batch_id}")

    _run(spark, rows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)
    if exists(spark, f"{out}/changes-{run}"):
        parts = spark.read.parquet(f"{out}/changes-{run}").drop("batch_id")
        if run > 1:
            parts = parts.unionByName(spark.read.parquet(f"{out}/totals-{run - 1}"))
        merge(parts).write.mode("overwrite").parquet(f"{out}/totals-{run}")


def append_rows(rows: DataFrame, out: str, checkpoint: str) -> None:
    """Append a stream's rows to Parquet files; the sink's log keeps it exactly once."""
    _run(rows.sparkSession, rows.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# Monthly revenue


def update_monthly_revenue(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    orders = read_arrivals(spark, source, "customerorder")
    monthly = orders.groupBy(year_month("custorderrecddate").alias("month")).agg(
        F.sum("custorderpayment").alias("total_revenue")
    )
    keep_totals(monthly, ["month"], out, checkpoint)


def monthly_revenue_now(spark: SparkSession, out: str) -> DataFrame:
    return current_totals(spark, out).orderBy(F.col("month").asc_nulls_last())


# Units sold per product; names are joined when the totals are read.


def update_product_units_sold(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    lines = read_arrivals(spark, source, "customerorderitem")
    per = lines.groupBy("prodid").agg(F.sum("quantity").alias("times_sold"))
    keep_totals(per, ["prodid"], out, checkpoint)


def product_units_sold_now(spark: SparkSession, out: str, products: DataFrame) -> DataFrame:
    totals = current_totals(spark, out)
    return totals.join(products.select("prodid", "prodname"), "prodid").select(
        "prodid", "prodname", "times_sold"
    )


# Mean delivery days per supplier, kept as exact partial sums.


def update_supplier_delivery_time(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    orders = read_arrivals(spark, source, "supplierorder").where(F.col("supplierid").isNotNull())
    per = orders.groupBy("supplierid").agg(
        F.sum(delivery_days()).alias("days_sum"), F.count(delivery_days()).alias("days_n")
    )
    keep_totals(per, ["supplierid"], out, checkpoint)


def supplier_delivery_time_now(spark: SparkSession, out: str, suppliers: DataFrame) -> DataFrame:
    totals = current_totals(spark, out)
    return totals.join(suppliers.select("supplierid", "suppliername"), "supplierid").select(
        "supplierid", "suppliername", mean_of("days_sum", "days_n").alias("avg_delivery_time")
    )


# Total payments per customer.


def update_customer_revenue(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    orders = read_arrivals(spark, source, "customerorder").where(F.col("custid").isNotNull())
    per = orders.groupBy("custid").agg(F.sum("custorderpayment").alias("total_revenue"))
    keep_totals(per, ["custid"], out, checkpoint)


def customer_revenue_now(spark: SparkSession, out: str, customers: DataFrame) -> DataFrame:
    totals = current_totals(spark, out)
    names = customers.select("custid", full_name("custfname", "custlname").alias("customer_name"))
    return totals.join(names, "custid").select("custid", "customer_name", "total_revenue")


# Alerts for late purchase orders.


def alert_late_supplier_orders(
    spark: SparkSession, source: str, out: str, checkpoint: str, late_days: int = LATE_DAYS
) -> None:
    orders = read_arrivals(spark, source, "supplierorder")
    late = orders.where(delivery_days() > F.lit(late_days)).select(
        "suporderid", "supplierid", "empid", delivery_days().alias("delivery_days")
    )
    append_rows(late, out, checkpoint)


# De-duplicating ingest.


def ingest_distinct_order_lines(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Store each distinct (custorderid, prodid, quantity) line once; seen lines stay in state."""
    lines = read_arrivals(spark, source, "customerorderitem")
    append_rows(lines.dropDuplicates(["custorderid", "prodid", "quantity"]), out, checkpoint)


def pass_first_order_copies(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Pass each custorderid's first arriving row; seen keys stay in state across restarts."""
    orders = read_arrivals(spark, source, "customerorder")
    append_rows(orders.dropDuplicates(["custorderid"]), out, checkpoint)


def read_appended(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """Rows committed by an append stream (the sink's log hides files of failed attempts)."""
    df = spark.read.parquet(out)
    return df.select(*TABLES[table].column_names) if table else df


# Units per month and product, from orders and lines that arrive apart.


def _land(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Store each micro-batch of a stream in a folder of its own, replaced if the batch is replayed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    _run(rows.sparkSession, rows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def update_product_units_by_month(spark: SparkSession, orders: str, lines: str, out: str, checkpoint: str) -> None:
    """Match arriving orders and lines; either side waits in a stored table until the other comes.

    Repeated orders count once, all lines count. Orders without a receipt date match nothing.

    Run n stores the orders that arrive below ``out``/orders and the lines below ``out``/changes-<n>. Then all
    orders so far meet these lines and those still waiting, in one join. ``out``/matched-<n> holds the units
    it finds by month and product, and without a month those of lines that go on waiting. A run that breaks off leaves
    no finished totals, so the next one goes on in the same folders.
    """
    run = _stored_runs(spark, out) + 1
    dated = read_arrivals(spark, orders, "customerorder").where("custorderrecddate IS NOT NULL")
    _land(dated.select("custorderid", "custorderrecddate"), f"{out}/orders", f"{checkpoint}/orders")
    units = F.col("quantity").cast("bigint").alias("units")
    arrived = read_arrivals(spark, lines, "customerorderitem").select("custorderid", "prodid", units)
    _land(arrived, f"{out}/changes-{run}", f"{checkpoint}/lines")

    sums = F.sum("units").alias("units")
    parts = [spark.read.parquet(f"{out}/changes-{run}").drop("batch_id")] if exists(spark, f"{out}/changes-{run}") else []
    if run > 1:
        waiting = spark.read.parquet(f"{out}/matched-{run - 1}").where("month IS NULL")
        parts.append(waiting.select("custorderid", "prodid", "units"))
    if not parts:
        return
    due = reduce(DataFrame.unionByName, parts)
    n = due.count()
    due = spread(due, n, "custorderid")
    if exists(spark, f"{out}/orders"):
        known = spark.read.parquet(f"{out}/orders").select("custorderid", "custorderrecddate")
        known = spread(known, n, "custorderid").dropDuplicates(["custorderid"])
        due = due.join(known, "custorderid", "left").withColumn("month", year_month("custorderrecddate"))
    else:
        due = due.withColumn("month", F.lit(None).cast("string"))
    still = F.when(F.col("month").isNull(), F.col("custorderid")).alias("custorderid")
    matched = spread(due.select("month", "prodid", still, "units"), n, "month", "prodid", "custorderid")
    matched.groupBy("month", "prodid", "custorderid").agg(sums).write.mode("overwrite").parquet(f"{out}/matched-{run}")

    totals = spark.read.parquet(f"{out}/matched-{run}").where("month IS NOT NULL").select("month", "prodid", "units")
    if run > 1:
        totals = totals.unionByName(spark.read.parquet(f"{out}/totals-{run - 1}"))
        totals = spread(totals, totals.count(), "month", "prodid").groupBy("month", "prodid").agg(sums)
    totals.write.mode("overwrite").parquet(f"{out}/totals-{run}")


# Spells of buying per customer.


def merge_spells(spells: DataFrame, gap_days: int) -> DataFrame:
    """Join a customer's spells that overlap or follow within ``gap_days``. One order is a spell of one day."""
    sums = [F.sum("n_orders").alias("n_orders"), F.sum("total_payments").cast("decimal(20,2)").alias("total_payments")]
    spells = spells.groupBy("custid", "spell_start", "spell_end").agg(*sums)
    in_order = Window.partitionBy("custid").orderBy("spell_start", "spell_end")
    reached = F.max("spell_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spells = spells.withColumn("opens", F.coalesce(F.datediff("spell_start", reached) > gap_days, F.lit(True)))
    spells = spells.withColumn("number", F.count_if("opens").over(in_order))
    dates = [F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end")]
    return spells.groupBy("custid", "number").agg(*dates, *sums).drop("number")


def update_customer_order_spells(
    spark: SparkSession, source: str, out: str, checkpoint: str, gap_days: int = 30
) -> None:
    """Keep the longest runs of each customer's orders with at most ``gap_days`` days from one to the next.

    No order is too late: it joins, lengthens or merges the stored spells around its date. Use the same
    ``gap_days`` for every run on one table.
    """
    orders = read_arrivals(spark, source, "customerorder").dropDuplicates(["custorderid"])
    orders = orders.where("custid IS NOT NULL AND custorderrecddate IS NOT NULL").select(
        "custid",
        F.col("custorderrecddate").alias("spell_start"),
        F.col("custorderrecddate").alias("spell_end"),
        F.lit(1).cast("bigint").alias("n_orders"),
        F.col("custorderpayment").cast("decimal(20,2)").alias("total_payments"),
    )
    keep_merged(orders, lambda x: merge_spells(x, gap_days), out, checkpoint)
