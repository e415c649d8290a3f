"""Product reports: units sold, list-price revenue, margins, stock and supply.

Sales and purchase lines are first summed per product (partial aggregation on the map
side, so a product on a large share of all lines never lands whole in one task), and only
the per-product totals are joined to ``product``, whose key is unique. The join is then one
row per product on each side; Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import down, up
from ledgerline.model import Tables, folder_query


def units_per_product(lines: DataFrame) -> DataFrame:
    """prodid, units (sum of quantity, nulls skipped) and line count per product of any lines."""
    return lines.groupBy("prodid").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n_lines")
    )


@folder_query
def product_units_sold(t: Tables) -> DataFrame:
    """Units sold per product over every sales line, most first; unsold products absent."""
    sold = units_per_product(t["customerorderitem"])
    out = sold.join(t["product"].select("prodid", "prodname"), "prodid").select(
        "prodid", "prodname", F.col("units").alias("times_sold")
    )
    return out.orderBy(down("times_sold"), up("prodid"))


PRODUCT_UNITS_SOLD_SQL = """
SELECT p.prodid, p.prodname, CAST(SUM(i.quantity) AS BIGINT) AS times_sold
FROM customerorderitem i JOIN product p ON i.prodid = p.prodid
GROUP BY p.prodid, p.prodname
ORDER BY times_sold DESC NULLS FIRST, p.prodid
"""


@folder_query
def product_revenue(t: Tables) -> DataFrame:
    """Units sold times the current list price per product, highest first.

    The price is constant per product, so the sum of line terms equals the product's
    unit total times its price, with the same nulls and the same decimal(31,2) type.
    """
    sold = units_per_product(t["customerorderitem"])
    out = sold.join(t["product"].select("prodid", "prodname", "prodlistprice"), "prodid").select(
        "prodid", "prodname", (F.col("units") * F.col("prodlistprice")).alias("total_revenue")
    )
    return out.orderBy(down("total_revenue"), up("prodid"))


PRODUCT_REVENUE_SQL = """
SELECT p.prodid, p.prodname,
       CAST(SUM(i.quantity * p.prodlistprice) AS DECIMAL(31,2)) AS total_revenue
FROM customerorderitem i JOIN product p ON i.prodid = p.prodid
GROUP BY p.prodid, p.prodname
ORDER BY total_revenue DESC NULLS FIRST, p.prodid
"""


def margin() -> F.Column:
    return F.col("prodlistprice") - F.col("prodcostprice")


@folder_query
def product_margin(t: Tables) -> DataFrame:
    """List minus cost price for every product row, highest first."""
    out = t["product"].select("prodid", "prodname", margin().alias("profit_margin"))
    return out.orderBy(down("profit_margin"), up("prodid"))


PRODUCT_MARGIN_SQL = """
SELECT prodid, prodname, prodlistprice - prodcostprice AS profit_margin
FROM product ORDER BY profit_margin DESC NULLS FIRST, prodid
"""


def below_reorder(products: DataFrame) -> DataFrame:
    return products.where(F.col("prodonhand") < F.col("prodreorder"))


@folder_query
def products_below_reorder(t: Tables) -> DataFrame:
    """Products whose stock is strictly below the reorder level, by name in binary order."""
    out = below_reorder(t["product"]).select("prodid", "prodname", "prodonhand", "prodreorder")
    return out.orderBy(up("prodname"), up("prodid"))


PRODUCTS_BELOW_REORDER_SQL = """
SELECT prodid, prodname, prodonhand, prodreorder FROM product
WHERE prodonhand < prodreorder
ORDER BY prodname COLLATE "binary" NULLS LAST, prodid
"""


@folder_query
def reorder_proposal(t: Tables) -> DataFrame:
    """Products below their reorder level, the shortfall, and the supplier to order from."""
    short = below_reorder(t["product"]).select(
        "prodid",
        "prodname",
        "prodonhand",
        "prodreorder",
        (F.col("prodreorder") - F.col("prodonhand")).alias("shortfall"),
        "supplierid",
    )
    suppliers = t["supplier_account"].select("supplierid", "suppliername")
    out = short.join(suppliers, "supplierid", "left").select(
        "prodid", "prodname", "prodonhand", "prodreorder", "shortfall", "supplierid", "suppliername"
    )
    return out.orderBy(F.col("shortfall").desc(), up("prodid"))


REORDER_PROPOSAL_SQL = """
SELECT p.prodid, p.prodname, p.prodonhand, p.prodreorder,
       p.prodreorder - p.prodonhand AS shortfall, p.supplierid, s.suppliername
FROM product p LEFT JOIN supplier_account s ON p.supplierid = s.supplierid
WHERE p.prodonhand < p.prodreorder
"""


@folder_query
def product_scorecard(t: Tables) -> DataFrame:
    """Every product with units sold, list-price revenue, unit margin and a reorder flag."""
    sold = units_per_product(t["customerorderitem"])
    p = t["product"]
    joined = p.join(sold, "prodid", "left")
    counted = F.col("units").isNotNull()  # at least one line with a quantity
    out = joined.select(
        "prodid",
        "prodname",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
        F.when(counted, F.col("units") * F.col("prodlistprice"))
        .otherwise(F.lit(0))
        .cast("decimal(31,2)")
        .alias("list_revenue"),
        margin().alias("profit_margin"),
        (F.col("prodonhand") < F.col("prodreorder")).alias("below_reorder"),
    )
    return out.orderBy(up("prodid"))


PRODUCT_SCORECARD_SQL = """
WITH sold AS (
  SELECT prodid, SUM(quantity) AS units, COUNT(*) AS n_lines FROM customerorderitem GROUP BY prodid
)
SELECT p.prodid, p.prodname,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
       CAST(CASE WHEN s.units IS NULL THEN 0 ELSE s.units * p.prodlistprice END
            AS DECIMAL(31,2)) AS list_revenue,
       p.prodlistprice - p.prodcostprice AS profit_margin,
       p.prodonhand < p.prodreorder AS below_reorder
FROM product p LEFT JOIN sold s ON p.prodid = s.prodid
"""


@folder_query
def purchased_units_per_product(t: Tables) -> DataFrame:
    """Units bought and distinct purchase orders per product, from purchase lines."""
    lines = t["supplierorderitem"]
    # Distinct (product, order) pairs first: a bounded, map-side-combinable shuffle.
    per_order = lines.groupBy("prodid", "suporderid").agg(F.sum("quantity").alias("q"))
    bought = per_order.groupBy("prodid").agg(
        F.sum("q").alias("purchased_units"), F.count(F.lit(1)).alias("n_orders")
    )
    out = bought.join(t["product"].select("prodid", "prodname"), "prodid").select(
        "prodid", "prodname", "purchased_units", "n_orders"
    )
    return out.orderBy(down("purchased_units"), up("prodid"))


PURCHASED_UNITS_PER_PRODUCT_SQL = """
SELECT p.prodid, p.prodname, CAST(SUM(i.quantity) AS BIGINT) AS purchased_units,
       COUNT(DISTINCT i.suporderid) AS n_orders
FROM supplierorderitem i JOIN product p ON i.prodid = p.prodid
GROUP BY p.prodid, p.prodname
"""


@folder_query
def stock_flow_per_product(t: Tables) -> DataFrame:
    """Units bought against units sold for every product, next to current stock."""
    bought = t["supplierorderitem"].groupBy("prodid").agg(F.sum("quantity").alias("b"))
    sold = t["customerorderitem"].groupBy("prodid").agg(F.sum("quantity").alias("s"))
    p = t["product"].select("prodid", "prodonhand")
    joined = p.join(bought, "prodid", "left").join(sold, "prodid", "left")
    out = joined.select(
        "prodid",
        F.coalesce("b", F.lit(0)).cast("bigint").alias("units_bought"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("units_sold"),
        (F.coalesce("b", F.lit(0)) - F.coalesce("s", F.lit(0))).cast("bigint").alias("net_units"),
        "prodonhand",
    )
    return out.orderBy(up("prodid"))


STOCK_FLOW_PER_PRODUCT_SQL = """
WITH b AS (SELECT prodid, SUM(quantity) AS b FROM supplierorderitem GROUP BY prodid),
     s AS (SELECT prodid, SUM(quantity) AS s FROM customerorderitem GROUP BY prodid)
SELECT p.prodid, CAST(COALESCE(b.b, 0) AS BIGINT) AS units_bought,
       CAST(COALESCE(s.s, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(b.b, 0) - COALESCE(s.s, 0) AS BIGINT) AS net_units, p.prodonhand
FROM product p LEFT JOIN b ON p.prodid = b.prodid LEFT JOIN s ON p.prodid = s.prodid
"""


@folder_query
def sales_revenue_by_supplier(t: Tables) -> DataFrame:
    """List-price sales revenue per supplier of the products sold."""
    sold = units_per_product(t["customerorderitem"])
    per_product = sold.join(
        t["product"].select("prodid", "prodlistprice", "supplierid").where(
            F.col("supplierid").isNotNull()
        ),
        "prodid",
    ).select("supplierid", "units", (F.col("units") * F.col("prodlistprice")).alias("rev"))
    per_supplier = per_product.groupBy("supplierid").agg(
        F.sum("units").alias("units"), F.sum("rev").cast("decimal(31,2)").alias("list_revenue")
    )
    out = per_supplier.join(t["supplier_account"].select("supplierid", "suppliername"), "supplierid")
    out = out.select("supplierid", "suppliername", "units", "list_revenue")
    return out.orderBy(down("list_revenue"), up("supplierid"))


SALES_REVENUE_BY_SUPPLIER_SQL = """
SELECT s.supplierid, s.suppliername, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.quantity * p.prodlistprice) AS DECIMAL(31,2)) AS list_revenue
FROM customerorderitem i JOIN product p ON i.prodid = p.prodid
JOIN supplier_account s ON p.supplierid = s.supplierid
GROUP BY s.supplierid, s.suppliername
"""


@folder_query
def inventory_cover(t: Tables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per product: stock, units sold in a period, daily sales rate, days of cover and turnover.

    The period runs from ``start`` to ``end`` (receipt dates, both included) and defaults to
    the whole history of sales orders. Lines count when their order was received in the
    period; a semi join keeps each line once however often its order row is repeated, and
    the per-product sums are partial aggregates, so a best-selling product is combined on
    the map side. Days of cover is stock over the daily rate (none without sales); turnover
    is units sold over stock (none without stock). Slowest-moving stock comes last.
    """
    orders = t["customerorder"].where(F.col("custorderrecddate").isNotNull())
    if start is None or end is None:
        span = orders.agg(F.min("custorderrecddate"), F.max("custorderrecddate")).first()
        start = start or span[0]
        end = end or span[1]
    lines = t["customerorderitem"]
    if start is None:
        n_days, sold = None, lines.where(F.lit(False))
    else:
        start_col, end_col = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
        in_period = orders.where(F.col("custorderrecddate").between(start_col, end_col)).select("custorderid")
        n_days = (F.datediff(end_col, start_col) + 1).cast("double")
        sold = lines.join(in_period, "custorderid", "left_semi")
    per = sold.groupBy("prodid").agg(F.sum("quantity").alias("units"))
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    daily = units / n_days if n_days is not None else F.lit(None).cast("double")
    out = t["product"].join(per, "prodid", "left").select(
        "prodid",
        "prodname",
        "prodonhand",
        units.alias("units_sold"),
        daily.alias("daily_units"),
        F.when(daily > 0, F.col("prodonhand") / daily).alias("days_of_cover"),
        F.when(F.col("prodonhand") > 0, units / F.col("prodonhand")).alias("turnover"),
    )
    return out.orderBy(up("days_of_cover"), up("prodid"))


INVENTORY_COVER_SQL = """
WITH span AS (
  SELECT MIN(custorderrecddate) AS s, MAX(custorderrecddate) AS e FROM customerorder
), sold AS (
  SELECT prodid, SUM(quantity) AS u FROM customerorderitem
  WHERE custorderid IN (
    SELECT custorderid FROM customerorder, span WHERE custorderrecddate BETWEEN span.s AND span.e
  )
  GROUP BY prodid
), r AS (
  SELECT p.prodid, p.prodname, p.prodonhand, CAST(COALESCE(sold.u, 0) AS BIGINT) AS units_sold,
         COALESCE(sold.u, 0) / CAST(span.e - span.s + 1 AS DOUBLE) AS daily_units
  FROM product p CROSS JOIN span LEFT JOIN sold ON p.prodid = sold.prodid
)
SELECT prodid, prodname, prodonhand, units_sold, daily_units,
       CASE WHEN daily_units > 0 THEN prodonhand / daily_units END AS days_of_cover,
       CASE WHEN prodonhand > 0 THEN units_sold / prodonhand END AS turnover
FROM r ORDER BY days_of_cover NULLS LAST, prodid
"""
