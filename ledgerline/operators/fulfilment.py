"""Sales lines followed through: facts and their subtotals, origin of goods, stock for the backlog, past stock.

All but the origin of goods take one row for each order and product. Pairs whose rows disagree on the quantity are
written to a table of their own, so that someone can settle them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import state_code, year_month
from ledgerline.model import Tables, folder_query, read_tables
from ledgerline.operators.quality import dedupe_lines, dedupe_order_lines
from ledgerline.operators.sales import distinct_orders
from ledgerline.session import looked_up, new_work_folder, shared_folder, spread, stored


def build_sales_fact(t: Tables, folder: str) -> DataFrame:
    """Write every sales line with its order, customer, product and supplier to ``folder``/facts.

    Lines stay whether or not these are known; what an unknown one would give is null. Pairs with
    conflicting quantities go to ``folder``/conflicts instead. Returns the stored table.
    """
    dedupe_order_lines(t, f"{folder}/conflicts")
    facts = sales_facts(t, t["customerorderitem"])
    facts.write.parquet(f"{folder}/facts")
    return facts.sparkSession.read.parquet(f"{folder}/facts")


def _known_lines(t: Tables, lines: DataFrame, *about: str) -> DataFrame:
    """Consistent sales lines with the month, customer and state of their order, and ``about`` their product.

    Customers are joined to orders and products to lines before both are brought together by order. So the
    result can be summed by order without moving it again.
    """
    customers = t["customer_account"].select("custid", state_code("custstate").alias("custstate"))
    orders = t["customerorder"].select("custorderid", "custorderrecddate", "custid").join(looked_up(customers), "custid", "left")
    orders = distinct_orders(spread(orders, lines.count(), "custorderid"))
    orders = orders.select("custorderid", year_month("custorderrecddate").alias("order_month"), "custid", "custstate")
    products = t["product"].join(t["supplier_account"].select("supplierid", "region"), "supplierid", "left")
    clean, _ = dedupe_lines(lines, looked_up(products.select("prodid", *about)))
    return clean.join(orders, "custorderid", "left")


def sales_facts(t: Tables, lines: DataFrame) -> DataFrame:
    """Sales lines with what is known about them, one row for each order and product whose rows agree."""
    return _known_lines(t, lines, "supplierid", "region", "prodlistprice", "prodcostprice").select(
        "custorderid",
        "prodid",
        "quantity",
        "order_month",
        "custid",
        "custstate",
        "supplierid",
        "region",
        (F.col("quantity") * F.col("prodlistprice")).alias("list_value"),
        (F.col("quantity") * (F.col("prodlistprice") - F.col("prodcostprice"))).alias("list_margin"),
    )


def build_sales_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``build_sales_fact`` over a folder; its tables go to a new shared work folder."""
    return build_sales_fact(read_tables(spark, folder), new_work_folder(spark, "sales-fact"))


BUILD_SALES_FACT_SQL = """
WITH l AS (
  SELECT custorderid, prodid, MIN(quantity) AS quantity FROM customerorderitem GROUP BY custorderid, prodid
  HAVING COUNT(quantity) = 0 OR (COUNT(quantity) = COUNT(*) AND MIN(quantity) = MAX(quantity))
)
SELECT l.custorderid, l.prodid, l.quantity, strftime(o.custorderrecddate, '%Y-%m') AS order_month, o.custid,
       rtrim(c.custstate, ' ') AS custstate, p.supplierid, s.region, l.quantity * p.prodlistprice AS list_value,
       l.quantity * (p.prodlistprice - p.prodcostprice) AS list_margin
FROM l LEFT JOIN (SELECT DISTINCT * FROM customerorder) o ON l.custorderid = o.custorderid
LEFT JOIN customer_account c ON o.custid = c.custid
LEFT JOIN product p ON l.prodid = p.prodid LEFT JOIN supplier_account s ON p.supplierid = s.supplierid
"""


def allocate_stock_to_backlog(t: Tables, conflicts_path: str) -> DataFrame:
    """Share each product's stock among its unshipped order lines, oldest order first.

    A line may be served in part. Undated orders come last, and products that are unknown or have
    no stock serve nothing. Units are summed by product and day first, so only the lines of one
    product and day are put in order together, however popular the product is.
    """
    waiting = distinct_orders(t["customerorder"].where(F.col("custordershipdate").isNull()))
    day = F.coalesce("custorderrecddate", F.lit("9999-12-31").cast("date"))
    lines = dedupe_order_lines(t, conflicts_path).where(F.col("quantity") > 0)
    shared_folder(lines.sparkSession)
    lines = lines.join(waiting.select("custorderid", day.alias("day")), "custorderid").checkpoint()

    earlier_days = Window.partitionBy("prodid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stock = F.greatest(F.coalesce("prodonhand", F.lit(0)), F.lit(0))
    daily = lines.groupBy("prodid", "day").agg(F.sum("quantity").alias("units"))
    daily = daily.withColumn("before", F.coalesce(F.sum("units").over(earlier_days), F.lit(0)))
    daily = daily.join(t["product"].select("prodid", "prodonhand"), "prodid", "left")
    daily = daily.select("prodid", "day", (stock - F.col("before")).alias("left"))

    same_day = Window.partitionBy("prodid", "day").orderBy("custorderid").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("left") - F.coalesce(F.sum("quantity").over(same_day), F.lit(0))
    served = lines.join(daily, ["prodid", "day"]).withColumn(
        "allocated", F.least(F.greatest(left, F.lit(0)), F.col("quantity")).cast("int")
    )
    return served.select(
        "custorderid", "prodid", "quantity", "allocated", (F.col("quantity") - F.col("allocated")).alias("short")
    )


def allocate_stock_to_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``allocate_stock_to_backlog`` over a folder; conflicts go to a new shared work folder."""
    out = new_work_folder(spark, "backlog")
    return allocate_stock_to_backlog(read_tables(spark, folder), f"{out}/conflicts")


@folder_query
def stock_history(t: Tables) -> DataFrame:
    """Stock of every product at the end of each day on which something was shipped or delivered.

    Levels are worked out backwards from current stock. Movements are summed by product and day
    before anything else, so the window sees at most one row a day for each product.
    """
    clean, _ = dedupe_lines(t["customerorderitem"])
    shipped = distinct_orders(t["customerorder"].where(F.col("custordershipdate").isNotNull()))
    sold = clean.join(shipped.select("custorderid", "custordershipdate"), "custorderid").select(
        "prodid", F.col("custordershipdate").alias("stock_date"), F.lit(0).alias("moved_in"), F.col("quantity").alias("moved_out")
    )
    delivered = t["supplierorder"].where(F.col("suporderrecddate").isNotNull())
    bought = t["supplierorderitem"].dropDuplicates(["suporderid", "prodid"])
    bought = bought.join(delivered.select("suporderid", "suporderrecddate"), "suporderid").select(
        "prodid", F.col("suporderrecddate").alias("stock_date"), F.col("quantity").alias("moved_in"), F.lit(0).alias("moved_out")
    )
    daily = sold.unionAll(bought).groupBy("prodid", "stock_date").agg(
        F.coalesce(F.sum("moved_in"), F.lit(0)).alias("units_in"), F.coalesce(F.sum("moved_out"), F.lit(0)).alias("units_out")
    )
    later = Window.partitionBy("prodid").orderBy(F.desc("stock_date")).rowsBetween(Window.unboundedPreceding, -1)
    undone = F.coalesce(F.sum(F.col("units_out") - F.col("units_in")).over(later), F.lit(0))
    out = daily.join(t["product"].select("prodid", "prodonhand"), "prodid").select(
        "prodid", "stock_date", "units_in", "units_out", (F.col("prodonhand") + undone).alias("closing_stock")
    )
    return out.orderBy("prodid", "stock_date")


@folder_query
def last_purchase_before_sale(t: Tables) -> DataFrame:
    """Each sales line with the last delivery of its product before the day on which the line was shipped.

    Of several deliveries on one day the one with the largest ``suporderid`` counts. Deliveries and shipments
    are matched by product and day, so however many lines a product has, its days are all that is put in order.
    Lines that are unshipped, or shipped before any delivery, stay without one.
    """
    shipped = distinct_orders(t["customerorder"]).select("custorderid", "custordershipdate")
    lines = t["customerorderitem"].select("custorderid", "prodid").distinct().join(shipped, "custorderid", "left")
    purchases = t["supplierorder"].where("suporderrecddate IS NOT NULL")
    purchases = purchases.select("suporderid", "supplierid", "suporderrecddate")
    delivered = t["supplierorderitem"].select("suporderid", "prodid").join(purchases, "suporderid")
    last = F.max(F.struct("suporderrecddate", "suporderid", "supplierid")).alias("delivery")
    delivered = delivered.groupBy("prodid", F.col("suporderrecddate").alias("day")).agg(last)

    shipments = lines.where("custordershipdate IS NOT NULL").groupBy("prodid", F.col("custordershipdate").alias("day")).agg(
        F.lit(True).alias("ships")
    )
    earlier = Window.partitionBy("prodid").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    days = delivered.withColumn("ships", F.lit(False)).unionByName(shipments, allowMissingColumns=True)
    days = days.withColumn("day", F.unix_date("day"))
    found = days.withColumn("delivery", F.max("delivery").over(earlier)).where("ships AND delivery IS NOT NULL")
    found = stored(found.select("prodid", F.date_from_unix_date("day").alias("custordershipdate"), "delivery.*"), "last-deliveries")
    return lines.join(found, ["prodid", "custordershipdate"], "left").select(
        "custorderid",
        "prodid",
        "custordershipdate",
        "suporderid",
        "supplierid",
        "suporderrecddate",
        F.datediff("custordershipdate", "suporderrecddate").alias("days_in_stock"),
    )


LAST_PURCHASE_BEFORE_SALE_SQL = """
WITH l AS (
  SELECT DISTINCT i.custorderid, i.prodid, o.custordershipdate
  FROM customerorderitem i LEFT JOIN customerorder o ON i.custorderid = o.custorderid
), d AS (
  SELECT i.prodid, s.suporderrecddate, MAX(s.suporderid) AS suporderid
  FROM supplierorderitem i JOIN supplierorder s ON i.suporderid = s.suporderid
  WHERE s.suporderrecddate IS NOT NULL GROUP BY i.prodid, s.suporderrecddate
)
SELECT l.custorderid, l.prodid, l.custordershipdate, d.suporderid, s.supplierid, d.suporderrecddate,
       CAST(l.custordershipdate - d.suporderrecddate AS INTEGER) AS days_in_stock
FROM l ASOF LEFT JOIN d ON l.prodid = d.prodid AND l.custordershipdate > d.suporderrecddate
LEFT JOIN supplierorder s ON d.suporderid = s.suporderid
"""


@folder_query
def sales_cube(t: Tables) -> DataFrame:
    """Orders, units and list-price value for every combination of month, state and region, with all subtotals.

    An order has one month and one state but may hold products of several regions. So lines are summed by
    order and region first, and one row of each order is marked. Orders are then counted by adding up, all rows
    within a region and marked ones across regions, and only the small sums take part in the subtotals.
    """
    sums = [F.sum("units").alias("units"), F.sum("list_value").alias("list_value")]
    value = F.col("quantity") * F.col("prodlistprice")
    lines = _known_lines(t, t["customerorderitem"], "region", "prodlistprice")
    lines = lines.withColumn("list_value", value).withColumnRenamed("quantity", "units")
    by_region = lines.groupBy("custorderid", "order_month", "custstate", "region").agg(*sums)
    marked = F.row_number().over(Window.partitionBy("custorderid").orderBy("region")) == 1
    by_region = by_region.withColumn("marked", marked)
    keys = ["order_month", "custstate", "region"]
    small = by_region.groupBy(*keys).agg(F.count("*").alias("in_region"), F.count_if("marked").alias("orders"), *sums)
    all_regions = F.grouping("region") == 1
    return small.cube(*keys).agg(
        (F.grouping("order_month") == 1).alias("all_months"),
        (F.grouping("custstate") == 1).alias("all_states"),
        all_regions.alias("all_regions"),
        F.when(all_regions, F.sum("orders")).otherwise(F.sum("in_region")).alias("n_orders"),
        F.sum("units").alias("units"),
        F.sum("list_value").cast("decimal(31,2)").alias("list_value"),
    )


SALES_CUBE_SQL = """
WITH l AS (
  SELECT custorderid, prodid, MIN(quantity) AS quantity FROM customerorderitem GROUP BY custorderid, prodid
  HAVING COUNT(quantity) = 0 OR (COUNT(quantity) = COUNT(*) AND MIN(quantity) = MAX(quantity))
), f AS (
  SELECT l.custorderid, strftime(o.custorderrecddate, '%Y-%m') AS order_month, rtrim(c.custstate, ' ') AS custstate,
         s.region, l.quantity, l.quantity * p.prodlistprice AS list_value
  FROM l LEFT JOIN (SELECT DISTINCT * FROM customerorder) o ON l.custorderid = o.custorderid
  LEFT JOIN customer_account c ON o.custid = c.custid
  LEFT JOIN product p ON l.prodid = p.prodid LEFT JOIN supplier_account s ON p.supplierid = s.supplierid
)
SELECT order_month, custstate, region, GROUPING(order_month) = 1 AS all_months, GROUPING(custstate) = 1 AS all_states,
       GROUPING(region) = 1 AS all_regions, COUNT(DISTINCT custorderid) AS n_orders,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(list_value) AS DECIMAL(31,2)) AS list_value
FROM f GROUP BY CUBE (order_month, custstate, region)
"""
