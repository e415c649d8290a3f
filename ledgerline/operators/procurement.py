"""Procurement reports: delivery time, lateness, spend and buyers.

Purchase orders are aggregated per supplier (or employee) before the dimension join, so a
supplier with a large share of all purchase orders is collapsed on the map side. Delivery
days are integers, so partial sums and counts recombine exactly into per-state means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import delivery_days, down, full_name, mean_of, state_code, up
from ledgerline.model import Tables, folder_query

LATE_DAYS = 7


def orders_per_supplier(orders: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Exact partial aggregates of purchase orders per non-null supplierid."""
    d = delivery_days()
    return (
        orders.where(F.col("supplierid").isNotNull())
        .groupBy("supplierid")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(d).alias("days_sum"),
            F.count(d).alias("days_n"),
            F.stddev_samp(d).alias("days_sd"),
            F.sum("suporderamount").alias("spent"),
            F.count_if(d > F.lit(late_days)).alias("late_orders"),
            F.count_if(F.col("suporderrecddate").isNull()).alias("open_orders"),
        )
    )


def _suppliers(t: Tables, *cols) -> DataFrame:
    return t["supplier_account"].select("supplierid", *cols)


@folder_query
def supplier_delivery_time(t: Tables) -> DataFrame:
    """Mean delivery days per supplier, slowest first."""
    per = orders_per_supplier(t["supplierorder"]).join(_suppliers(t, "suppliername"), "supplierid")
    out = per.select(
        "supplierid", "suppliername", mean_of("days_sum", "days_n").alias("avg_delivery_time")
    )
    return out.orderBy(down("avg_delivery_time"), up("supplierid"))


SUPPLIER_DELIVERY_TIME_SQL = """
SELECT s.supplierid, s.suppliername,
       AVG(o.suporderrecddate - o.supordersenddate) AS avg_delivery_time
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY s.supplierid, s.suppliername
ORDER BY avg_delivery_time DESC NULLS FIRST, s.supplierid
"""


@folder_query
def delivery_time_by_state(t: Tables) -> DataFrame:
    """Mean delivery days per supplier state, each purchase order weighted equally."""
    per = orders_per_supplier(t["supplierorder"]).join(
        _suppliers(t, state_code("supplierstate").alias("supplierstate")), "supplierid"
    )
    out = per.groupBy("supplierstate").agg(
        mean_of(F.sum("days_sum"), F.sum("days_n")).alias("avg_delivery_time")
    )
    return out.orderBy(down("avg_delivery_time"), up("supplierstate"))


DELIVERY_TIME_BY_STATE_SQL = """
SELECT rtrim(s.supplierstate) AS supplierstate,
       AVG(o.suporderrecddate - o.supordersenddate) AS avg_delivery_time
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY rtrim(s.supplierstate)
ORDER BY avg_delivery_time DESC NULLS FIRST, supplierstate NULLS LAST
"""


@folder_query
def supplier_late_orders(t: Tables, late_days: int = LATE_DAYS) -> DataFrame:
    """Purchase orders taking more than ``late_days`` days per supplier; never-late absent."""
    late = t["supplierorder"].where(delivery_days() > F.lit(late_days))
    per = late.groupBy("supplierid").agg(F.count(F.lit(1)).alias("late_orders"))
    out = per.join(_suppliers(t, "suppliername"), "supplierid").select(
        "supplierid", "suppliername", "late_orders"
    )
    return out.orderBy(F.col("late_orders").desc(), up("supplierid"))


SUPPLIER_LATE_ORDERS_SQL = """
SELECT s.supplierid, s.suppliername, COUNT(*) AS late_orders
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
WHERE o.suporderrecddate - o.supordersenddate > 7
GROUP BY s.supplierid, s.suppliername
ORDER BY late_orders DESC, s.supplierid
"""


@folder_query
def supplier_spend(t: Tables) -> DataFrame:
    """Total purchase amount per supplier, highest first."""
    per = orders_per_supplier(t["supplierorder"]).join(_suppliers(t, "suppliername"), "supplierid")
    out = per.select("supplierid", "suppliername", F.col("spent").alias("total_spent"))
    return out.orderBy(down("total_spent"), up("supplierid"))


SUPPLIER_SPEND_SQL = """
SELECT s.supplierid, s.suppliername, CAST(SUM(o.suporderamount) AS DECIMAL(20,2)) AS total_spent
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY s.supplierid, s.suppliername
ORDER BY total_spent DESC NULLS FIRST, s.supplierid
"""


@folder_query
def supplier_reliability(t: Tables) -> DataFrame:
    """Sample standard deviation of delivery days per supplier, steadiest first."""
    per = orders_per_supplier(t["supplierorder"]).join(_suppliers(t, "suppliername"), "supplierid")
    out = per.select("supplierid", "suppliername", F.col("days_sd").alias("delivery_variance"))
    return out.orderBy(up("delivery_variance"), up("supplierid"))


SUPPLIER_RELIABILITY_SQL = """
SELECT s.supplierid, s.suppliername,
       STDDEV_SAMP(o.suporderrecddate - o.supordersenddate) AS delivery_variance
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY s.supplierid, s.suppliername
ORDER BY delivery_variance NULLS LAST, s.supplierid
"""


def orders_per_employee(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("empid").isNotNull())
        .groupBy("empid")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("suporderamount").alias("spent"),
            F.count("suporderamount").alias("n_amounts"),
        )
    )


def _employees(t: Tables) -> DataFrame:
    return t["employee"].select("empid", full_name("empfname", "emplname").alias("employee_name"))


@folder_query
def employee_orders_placed(t: Tables) -> DataFrame:
    """Purchase orders placed per employee, most first."""
    per = orders_per_employee(t["supplierorder"]).join(_employees(t), "empid")
    out = per.select("empid", "employee_name", F.col("n_orders").alias("orders_placed"))
    return out.orderBy(F.col("orders_placed").desc(), up("empid"))


EMPLOYEE_ORDERS_PLACED_SQL = """
SELECT e.empid, e.empfname || ' ' || e.emplname AS employee_name, COUNT(*) AS orders_placed
FROM supplierorder o JOIN employee e ON o.empid = e.empid
GROUP BY e.empid, e.empfname, e.emplname
ORDER BY orders_placed DESC, e.empid
"""


@folder_query
def employee_avg_order_amount(t: Tables) -> DataFrame:
    """Mean purchase order amount per employee, highest first."""
    per = orders_per_employee(t["supplierorder"]).join(_employees(t), "empid")
    out = per.select("empid", "employee_name", mean_of("spent", "n_amounts").alias("avg_order_amount"))
    return out.orderBy(down("avg_order_amount"), up("empid"))


EMPLOYEE_AVG_ORDER_AMOUNT_SQL = """
SELECT e.empid, e.empfname || ' ' || e.emplname AS employee_name,
       CAST(SUM(o.suporderamount) AS DOUBLE) / COUNT(o.suporderamount) AS avg_order_amount
FROM supplierorder o JOIN employee e ON o.empid = e.empid
GROUP BY e.empid, e.empfname, e.emplname
ORDER BY avg_order_amount DESC NULLS FIRST, e.empid
"""


@folder_query
def supplier_scorecard(t: Tables, late_days: int = LATE_DAYS) -> DataFrame:
    """Per supplier: orders, spend, mean and spread of delivery days, late and open orders."""
    per = orders_per_supplier(t["supplierorder"], late_days).join(
        _suppliers(t, "suppliername"), "supplierid"
    )
    out = per.select(
        "supplierid",
        "suppliername",
        "n_orders",
        F.col("spent").alias("total_spent"),
        mean_of("days_sum", "days_n").alias("avg_delivery_days"),
        F.col("days_sd").alias("delivery_stddev"),
        "late_orders",
        "open_orders",
    )
    return out.orderBy(up("supplierid"))


SUPPLIER_SCORECARD_SQL = """
SELECT s.supplierid, s.suppliername, COUNT(*) AS n_orders,
       CAST(SUM(o.suporderamount) AS DECIMAL(20,2)) AS total_spent,
       AVG(o.suporderrecddate - o.supordersenddate) AS avg_delivery_days,
       STDDEV_SAMP(o.suporderrecddate - o.supordersenddate) AS delivery_stddev,
       COUNT(*) FILTER (WHERE o.suporderrecddate - o.supordersenddate > 7) AS late_orders,
       COUNT(*) FILTER (WHERE o.suporderrecddate IS NULL) AS open_orders
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY s.supplierid, s.suppliername
"""


@folder_query
def open_purchase_orders(t: Tables, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Purchase orders sent by ``as_of`` and not yet received, with days open."""
    as_of_col = F.lit(as_of).cast("date")
    out = t["supplierorder"].where(
        F.col("suporderrecddate").isNull()
        & F.col("supordersenddate").isNotNull()
        & (F.col("supordersenddate") <= as_of_col)
    )
    out = out.select(
        "suporderid",
        "supplierid",
        "empid",
        "supordersenddate",
        "suporderamount",
        F.datediff(as_of_col, F.col("supordersenddate")).alias("days_open"),
    )
    return out.orderBy(F.col("days_open").desc(), up("suporderid"))


OPEN_PURCHASE_ORDERS_SQL = """
SELECT suporderid, supplierid, empid, supordersenddate, suporderamount,
       CAST(DATE '2025-12-31' - supordersenddate AS INTEGER) AS days_open
FROM supplierorder
WHERE suporderrecddate IS NULL AND supordersenddate IS NOT NULL
  AND supordersenddate <= DATE '2025-12-31'
"""


@folder_query
def supplier_spend_by_region(t: Tables) -> DataFrame:
    """Purchase order count and spend per supplier region exactly as stored."""
    per = orders_per_supplier(t["supplierorder"]).join(_suppliers(t, "region"), "supplierid")
    out = per.groupBy("region").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.sum("spent").cast("decimal(20,2)").alias("total_spent"),
    )
    return out.orderBy(down("total_spent"), up("region"))


SUPPLIER_SPEND_BY_REGION_SQL = """
SELECT s.region, COUNT(*) AS n_orders, CAST(SUM(o.suporderamount) AS DECIMAL(20,2)) AS total_spent
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY s.region
"""


@folder_query
def employee_supplier_spend(t: Tables) -> DataFrame:
    """Purchase order count and spend for each known buyer and known supplier pair."""
    per = (
        t["supplierorder"]
        .where(F.col("empid").isNotNull() & F.col("supplierid").isNotNull())
        .groupBy("empid", "supplierid")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("suporderamount").alias("total_spent"))
    )
    out = per.join(t["employee"].select("empid"), "empid", "left_semi").join(
        _suppliers(t), "supplierid", "left_semi"
    )
    out = out.select("empid", "supplierid", "n_orders", "total_spent")
    return out.orderBy(up("empid"), up("supplierid"))


EMPLOYEE_SUPPLIER_SPEND_SQL = """
SELECT o.empid, o.supplierid, COUNT(*) AS n_orders,
       CAST(SUM(o.suporderamount) AS DECIMAL(20,2)) AS total_spent
FROM supplierorder o JOIN employee e ON o.empid = e.empid
JOIN supplier_account s ON o.supplierid = s.supplierid
GROUP BY o.empid, o.supplierid
"""


@folder_query
def supplier_delivery_percentiles(t: Tables) -> DataFrame:
    """Exact median and 90th percentile of delivery days per known supplier.

    ``percentile`` interpolates linearly at position 1 + p(n - 1). Its partial state is a
    map from value to count, bounded by the number of distinct day values, not by rows.
    """
    d = delivery_days()
    per = (
        t["supplierorder"]
        .where(F.col("supplierid").isNotNull() & d.isNotNull())
        .groupBy("supplierid")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.percentile(d, F.array(F.lit(0.5), F.lit(0.9))).alias("q"),
        )
    )
    out = per.join(_suppliers(t), "supplierid", "left_semi").select(
        "supplierid",
        "n_delivered",
        F.col("q")[0].alias("median_days"),
        F.col("q")[1].alias("p90_days"),
    )
    return out.orderBy(up("supplierid"))


SUPPLIER_DELIVERY_PERCENTILES_SQL = """
SELECT o.supplierid, COUNT(*) AS n_delivered,
       quantile_cont(o.suporderrecddate - o.supordersenddate, 0.5) AS median_days,
       quantile_cont(o.suporderrecddate - o.supordersenddate, 0.9) AS p90_days
FROM supplierorder o JOIN supplier_account s ON o.supplierid = s.supplierid
WHERE o.suporderrecddate IS NOT NULL AND o.supordersenddate IS NOT NULL
GROUP BY o.supplierid
"""


@folder_query
def supplier_delivery_outliers(t: Tables, z: float = 3.0) -> DataFrame:
    """Purchase orders whose delivery days lie more than ``z`` deviations from the supplier mean.

    The outlying numbers of days are found per supplier first. Orders then join on supplier and
    days, so those of a large supplier spread over many tasks.
    """
    d = delivery_days()
    delivered = (
        t["supplierorder"]
        .where(F.col("supplierid").isNotNull() & d.isNotNull())
        .select("suporderid", "supplierid", d.alias("delivery_days"))
    )
    stats = delivered.groupBy("supplierid").agg(
        F.avg("delivery_days").alias("supplier_mean"),
        F.stddev_samp("delivery_days").alias("supplier_stddev"),
    ).where(F.col("supplier_stddev") > 0)
    outlying = delivered.select("supplierid", "delivery_days").distinct().join(stats, "supplierid").where(
        F.abs(F.col("delivery_days") - F.col("supplier_mean")) > F.lit(z) * F.col("supplier_stddev")
    )
    out = delivered.join(outlying, ["supplierid", "delivery_days"])
    out = out.select("suporderid", "supplierid", "delivery_days", "supplier_mean", "supplier_stddev")
    return out.orderBy(up("suporderid"))


SUPPLIER_DELIVERY_OUTLIERS_SQL = """
WITH d AS (
  SELECT suporderid, supplierid, CAST(suporderrecddate - supordersenddate AS INTEGER) AS delivery_days
  FROM supplierorder
  WHERE supplierid IS NOT NULL AND suporderrecddate IS NOT NULL AND supordersenddate IS NOT NULL
), s AS (
  SELECT supplierid, AVG(delivery_days) AS supplier_mean, STDDEV_SAMP(delivery_days) AS supplier_stddev
  FROM d GROUP BY supplierid
)
SELECT d.suporderid, d.supplierid, d.delivery_days, s.supplier_mean, s.supplier_stddev
FROM d JOIN s USING (supplierid)
WHERE s.supplier_stddev > 0 AND ABS(d.delivery_days - s.supplier_mean) > 3 * s.supplier_stddev
"""


@folder_query
def buyer_late_delivery_share(t: Tables, late_days: int = LATE_DAYS, k: int = 3) -> DataFrame:
    """Per known buyer: delivered and late purchase orders, their ratio, and the k suppliers used most.

    Orders are counted per buyer and supplier first, so ranking and summing see one row for each
    supplier of a buyer. Suppliers with equally many orders are listed by id.
    """
    days = delivery_days()
    used = t["supplierorder"].where(F.col("empid").isNotNull()).groupBy("empid", "supplierid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(days).alias("delivered"),
        F.count_if(days > F.lit(late_days)).alias("late"),
    )
    most = Window.partitionBy("empid").orderBy(F.col("supplierid").isNull(), F.desc("n"), "supplierid")
    ranked = used.withColumn("rank", F.row_number().over(most))
    main = F.when((F.col("rank") <= k) & F.col("supplierid").isNotNull(), F.struct("rank", "supplierid"))
    buyers = ranked.groupBy("empid").agg(
        F.sum("delivered").alias("delivered_orders"),
        F.sum("late").alias("late_orders"),
        F.array_sort(F.collect_list(main)).alias("main"),
    )
    out = buyers.join(t["employee"], "empid").select(
        "empid",
        full_name("empfname", "emplname").alias("employee_name"),
        "delivered_orders",
        "late_orders",
        mean_of("late_orders", "delivered_orders").alias("late_share"),
        F.col("main.supplierid").alias("main_suppliers"),
    )
    return out.orderBy(down("late_share"), "empid")


@folder_query
def supplier_price_drift(t: Tables) -> DataFrame:
    """Per supplier and month of sending: purchase amount per ordered unit and its change.

    Uses purchase orders with a supplier, a send date, an amount and at least one line; repeated
    lines count once. The change is none where the supplier had no such order the month before.
    Line quantities are summed per order first (partial aggregation), so a large order
    moves as one row; the per-supplier window then runs over one row per month.
    """
    units = (
        t["supplierorderitem"].where(F.col("quantity").isNotNull())
        .dropDuplicates(["suporderid", "prodid"])
        .groupBy("suporderid")
        .agg(F.sum("quantity").alias("units"))
    )
    orders = t["supplierorder"].where(
        F.col("supplierid").isNotNull()
        & F.col("supordersenddate").isNotNull()
        & F.col("suporderamount").isNotNull()
    )
    monthly = (
        orders.join(units, "suporderid")
        .groupBy("supplierid", F.date_format("supordersenddate", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("suporderamount").alias("total_amount"),
            F.sum("units").alias("total_units"),
        )
        .withColumn("amount_per_unit", mean_of("total_amount", "total_units"))
    )
    by_month = Window.partitionBy("supplierid").orderBy("month")
    month_before = F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), -1), "yyyy-MM")
    previous = F.when(F.lag("month").over(by_month) == month_before, F.lag("amount_per_unit").over(by_month))
    out = monthly.select(
        "supplierid", "month", "n_orders", "total_amount", "total_units", "amount_per_unit",
        (F.col("amount_per_unit") - previous).alias("change_per_unit"),
    )
    return out.orderBy("supplierid", "month")


SUPPLIER_PRICE_DRIFT_SQL = """
WITH u AS (
  SELECT suporderid, SUM(quantity) AS units
  FROM (SELECT DISTINCT suporderid, prodid, quantity FROM supplierorderitem WHERE quantity IS NOT NULL)
  GROUP BY suporderid
), m AS (
  SELECT o.supplierid, strftime(o.supordersenddate, '%Y-%m') AS month, COUNT(*) AS n_orders,
         SUM(o.suporderamount) AS total_amount, CAST(SUM(u.units) AS BIGINT) AS total_units
  FROM supplierorder o JOIN u ON o.suporderid = u.suporderid
  WHERE o.supplierid IS NOT NULL AND o.supordersenddate IS NOT NULL AND o.suporderamount IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.supplierid, m.month, m.n_orders, m.total_amount, m.total_units,
       CAST(m.total_amount AS DOUBLE) / m.total_units AS amount_per_unit,
       CAST(m.total_amount AS DOUBLE) / m.total_units - CAST(b.total_amount AS DOUBLE) / b.total_units AS change_per_unit
FROM m LEFT JOIN m b ON b.supplierid = m.supplierid
  AND b.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
ORDER BY supplierid, month
"""


@folder_query
def employee_supplier_concentration(t: Tables) -> DataFrame:
    """Per known buyer: suppliers used, spend, the largest supplier and its share of the spend.

    Spend is first summed per buyer and supplier, then each buyer's rows are reduced by one
    more aggregation that keeps the smallest (no-spend-last, -spend, supplierid) struct, so
    the largest supplier is found without a per-buyer window or sort. Ties in spend go to
    the smaller supplierid. The share is none when the buyer's spend is none or zero.
    """
    per = employee_supplier_spend(t)
    top = F.min(
        F.struct(
            F.col("total_spent").isNull().alias("no_spend"),
            (-F.col("total_spent")).alias("neg_spent"),
            F.col("supplierid").alias("supplierid"),
        )
    )
    agg = per.groupBy("empid").agg(
        F.count(F.lit(1)).alias("n_suppliers"),
        F.sum("total_spent").alias("total_spent"),
        top.alias("top"),
    )
    top_spent = -F.col("top.neg_spent")
    out = agg.select(
        "empid",
        "n_suppliers",
        "total_spent",
        F.col("top.supplierid").alias("top_supplierid"),
        top_spent.alias("top_spent"),
        F.when(F.col("total_spent") != 0, top_spent.cast("double") / F.col("total_spent").cast("double")).alias(
            "top_share"
        ),
    )
    return out.orderBy(down("top_share"), up("empid"))


EMPLOYEE_SUPPLIER_CONCENTRATION_SQL = """
WITH per AS (
  SELECT o.empid, o.supplierid, SUM(o.suporderamount) AS total_spent
  FROM supplierorder o JOIN employee e ON o.empid = e.empid
  JOIN supplier_account s ON o.supplierid = s.supplierid
  GROUP BY o.empid, o.supplierid
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY empid ORDER BY total_spent DESC NULLS LAST, supplierid) AS rn
  FROM per
), g AS (
  SELECT empid, COUNT(*) AS n_suppliers, SUM(total_spent) AS total_spent,
         MAX(CASE WHEN rn = 1 THEN supplierid END) AS top_supplierid,
         MAX(CASE WHEN rn = 1 THEN total_spent END) AS top_spent
  FROM r GROUP BY empid
)
SELECT empid, n_suppliers, CAST(total_spent AS DECIMAL(20,2)) AS total_spent, top_supplierid,
       CAST(top_spent AS DECIMAL(20,2)) AS top_spent,
       CASE WHEN total_spent <> 0 THEN CAST(top_spent AS DOUBLE) / CAST(total_spent AS DOUBLE) END AS top_share
FROM g ORDER BY top_share DESC NULLS FIRST, empid
"""
