"""Draft purchase orders for products that run short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import Tables, read_tables
from ledgerline.operators.quality import dedupe_lines
from ledgerline.operators.sales import distinct_orders
from ledgerline.session import new_work_folder


def draft_purchase_orders(t: Tables, folder: str) -> DataFrame:
    """What to order so that every product is back at its reorder level, by product.

    Units on their way from suppliers count as available, units owed to customers do not. ``folder``/lines gets
    the lines returned here, ``folder``/orders one draft for each supplier with its number of lines and total
    cost; lines without a cost price add nothing to it. Products of unknown suppliers share the draft of
    their supplier id, null included, so that a buyer can place them.
    """
    coming = t["supplierorder"].where("suporderrecddate IS NULL").select("suporderid")
    coming = t["supplierorderitem"].dropDuplicates(["suporderid", "prodid"]).join(coming, "suporderid", "left_semi")
    coming = coming.groupBy("prodid").agg(F.sum("quantity").alias("on_order"))
    waiting = distinct_orders(t["customerorder"].where("custordershipdate IS NULL")).select("custorderid")
    lines, _ = dedupe_lines(t["customerorderitem"])
    owed = lines.where("quantity > 0").join(waiting, "custorderid", "left_semi").groupBy("prodid").agg(F.sum("quantity").alias("owed"))

    none = F.lit(0).cast("bigint")
    stock = t["product"].join(coming, "prodid", "left").join(owed, "prodid", "left").select(
        "supplierid", "prodid", F.coalesce("on_order", none).alias("on_order"), F.coalesce("owed", none).alias("owed"),
        "prodonhand", "prodreorder", "prodcostprice",
    )
    stock = stock.withColumn("available", F.col("prodonhand") + F.col("on_order") - F.col("owed")).where("available < prodreorder")
    stock = stock.withColumn("order_units", F.col("prodreorder") - F.col("available"))
    cost = (F.col("order_units") * F.col("prodcostprice")).cast("decimal(31,2)")
    found = stock.select("supplierid", "prodid", "on_order", "owed", "available", "order_units", cost.alias("order_cost"))
    found.write.parquet(f"{folder}/lines")
    found = found.sparkSession.read.parquet(f"{folder}/lines")
    drafts = found.groupBy("supplierid").agg(F.count("*").alias("n_lines"), F.sum("order_cost").alias("total_cost"))
    drafts.write.parquet(f"{folder}/orders")
    return found


def draft_purchase_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``draft_purchase_orders`` over a folder; the drafts go to a new shared work folder."""
    return draft_purchase_orders(read_tables(spark, folder), new_work_folder(spark, "draft-orders"))


DRAFT_PURCHASE_ORDERS_SQL = """
WITH b AS (
  SELECT i.prodid, SUM(i.quantity) AS on_order FROM (SELECT DISTINCT * FROM supplierorderitem) i
  JOIN supplierorder s ON i.suporderid = s.suporderid WHERE s.suporderrecddate IS NULL GROUP BY i.prodid
), l AS (
  SELECT custorderid, prodid, MIN(quantity) AS quantity FROM customerorderitem GROUP BY custorderid, prodid
  HAVING COUNT(quantity) = COUNT(*) AND MIN(quantity) = MAX(quantity) AND MIN(quantity) > 0
), w AS (
  SELECT l.prodid, SUM(l.quantity) AS owed FROM l
  WHERE custorderid IN (SELECT custorderid FROM customerorder WHERE custordershipdate IS NULL) GROUP BY l.prodid
), a AS (
  SELECT p.*, CAST(COALESCE(on_order, 0) AS BIGINT) AS on_order, CAST(COALESCE(owed, 0) AS BIGINT) AS owed,
         CAST(prodonhand + COALESCE(on_order, 0) - COALESCE(owed, 0) AS BIGINT) AS available
  FROM product p LEFT JOIN b ON p.prodid = b.prodid LEFT JOIN w ON p.prodid = w.prodid
)
SELECT supplierid, prodid, on_order, owed, available, prodreorder - available AS order_units,
       CAST((prodreorder - available) * prodcostprice AS DECIMAL(31,2)) AS order_cost
FROM a WHERE available < prodreorder
"""
