"""A stored sales fact table, kept by month, that is brought up to date by rewriting the months that changed.

Files are only ever added. Each refresh writes the months it touches as a new version, and then one small
file that says which version of each month holds. Until that file is there, readers see the table as it
was, so a refresh that breaks off does no harm and is simply run again. The files of all other months stay
as they are. Refreshes of one table must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import year_month
from ledgerline.model import Tables
from ledgerline.operators.fulfilment import sales_facts
from ledgerline.session import looked_up, spread, stored

FACTS = """custorderid bigint, prodid bigint, quantity int, custid bigint, custstate string, supplierid bigint,
region string, list_value decimal(21,2), list_margin decimal(22,2), order_month string, version string"""
VERSIONS = "order_month string, number bigint, version string"


def _write(facts: DataFrame, months: DataFrame | None, number: int, folder: str) -> None:
    """Add the facts as a new version of ``months``, or of all months that they have.

    Each task that brought lines together adds a file to each of their months, so the facts are not moved again.
    """
    version = F.lit(uuid.uuid4().hex)
    facts.withColumn("version", version).write.mode("append").partitionBy("order_month", "version").parquet(f"{folder}/facts")
    if months is None:
        written = facts.sparkSession.read.schema(FACTS).parquet(f"{folder}/facts")
        months = written.where(F.col("version") == version).select("order_month").distinct()
    held = months.select("order_month", F.lit(number).cast("bigint").alias("number"), version.alias("version"))
    held.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def store_sales_fact(t: Tables, folder: str) -> None:
    """Write the facts of all sales lines to a new table in ``folder``. Lines with conflicting quantities are left out."""
    _write(sales_facts(t, t["customerorderitem"]), None, 1, folder)


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(f"{folder}/versions")


def read_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The facts as of the last finished refresh. A filter on ``order_month`` reads the files of those months only."""
    latest = _versions(spark, folder).groupBy("order_month").agg(F.max_by("version", "number").alias("version"))
    facts = spark.read.schema(FACTS).parquet(f"{folder}/facts")
    current = facts.join(F.broadcast(latest.select("version", F.col("order_month").alias("m"))), "version")
    current = current.where(F.col("order_month").eqNullSafe(F.col("m")))
    return current.select(
        "custorderid", "prodid", "quantity", "order_month", "custid", "custstate", "supplierid", "region", "list_value", "list_margin"
    )


def changed_orders(before: Tables, now: Tables) -> DataFrame:
    """(custorderid) of orders that are new, gone or different, or have such lines. Repeated rows do not matter."""
    ids = None
    for name in ("customerorder", "customerorderitem"):
        old, new = before[name].withColumn("_new", F.lit(False)), now[name].withColumn("_new", F.lit(True))
        rows = spread(old.unionByName(new), old.count() + new.count(), "custorderid")
        rows = rows.groupBy(*now[name].columns).agg(F.min("_new").alias("a"), F.max("_new").alias("b"))
        rows = rows.where("a = b").select("custorderid")
        ids = rows if ids is None else ids.unionAll(rows)
    return ids.distinct()


def refresh_sales_fact(t: Tables, changed: DataFrame, folder: str) -> DataFrame:
    """Bring the table in ``folder`` up to date with ``t`` after the ``changed`` orders (custorderid) did change.

    Touched are the months in which these orders are now and those in which the table has them. Only the
    lines of touched months are joined and written again. Changed prices, customers or suppliers show up
    in months that are touched for another reason; to apply them everywhere, store the table anew.
    """
    spark = changed.sparkSession
    changed = stored(changed.select("custorderid"), "changed-orders")
    of_changed = lambda df: df.join(looked_up(changed), "custorderid", "left_semi")
    facts = read_sales_fact(spark, folder).select("custorderid", "order_month")
    orders = t["customerorder"].select("custorderid", year_month("custorderrecddate").alias("order_month"))
    lines = of_changed(t["customerorderitem"]).select("custorderid").distinct()
    months = lines.join(of_changed(orders), "custorderid", "left").unionByName(of_changed(facts))
    months = stored(months.select("order_month").distinct(), "touched-months")
    if months.isEmpty():
        return read_sales_fact(spark, folder)

    touched = F.broadcast(months.select(F.col("order_month").alias("m")))
    within = lambda df: df.join(touched, F.col("order_month").eqNullSafe(F.col("m")), "left_semi")
    scope = stored(within(orders.unionAll(facts)).select("custorderid").unionAll(changed).distinct(), "orders-in-scope")
    lines = stored(t["customerorderitem"].join(looked_up(scope), "custorderid", "left_semi"), "lines-in-scope")
    number = _versions(spark, folder).agg(F.max("number")).first()[0] + 1
    _write(within(sales_facts(t, lines)), months, number, folder)
    return read_sales_fact(spark, folder)
