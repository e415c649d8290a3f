"""Sales reports: payments, days to pay and ship, months, states, customers and baskets.

Order rows are summed per customer before ``customer_account`` is joined. The per-customer
partial sums and counts are exact (integers and decimals), so per-state means recombine
them without error, and a customer with a large share of all orders is collapsed on the
map side instead of forming one skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    down,
    full_name,
    mean_of,
    money_mean,
    pay_days,
    ship_days,
    state_code,
    up,
    year_month,
)
from ledgerline.model import Tables, folder_query
from ledgerline.session import in_order, looked_up, spread, stored


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per custorderid; repeated order rows are exact copies of each other."""
    return orders.dropDuplicates(["custorderid"])


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Exact partial aggregates of every order row (repeats included) per non-null custid."""
    return (
        orders.where(F.col("custid").isNotNull())
        .groupBy("custid")
        .agg(
            F.sum(pay_days()).alias("pay_days_sum"),
            F.count(pay_days()).alias("pay_days_n"),
            F.sum("custorderpayment").alias("paid"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def _customers(t: Tables, *cols) -> DataFrame:
    return t["customer_account"].select("custid", *cols)


def _with_states(t: Tables) -> DataFrame:
    per = orders_per_customer(t["customerorder"])
    return per.join(_customers(t, state_code("custstate").alias("custstate")), "custid")


@folder_query
def customer_days_to_pay(t: Tables) -> DataFrame:
    """Mean days from receipt to payment per customer, slowest payers (and never-paid) first."""
    per = orders_per_customer(t["customerorder"])
    out = per.join(_customers(t, full_name("custfname", "custlname").alias("customer_name")), "custid")
    out = out.select(
        "custid", "customer_name", mean_of("pay_days_sum", "pay_days_n").alias("avg_days_to_pay")
    )
    return out.orderBy(down("avg_days_to_pay"), up("custid"))


CUSTOMER_DAYS_TO_PAY_SQL = """
SELECT c.custid, c.custfname || ' ' || c.custlname AS customer_name,
       AVG(o.custorderpaymentrecd - o.custorderrecddate) AS avg_days_to_pay
FROM customerorder o JOIN customer_account c ON o.custid = c.custid
GROUP BY c.custid, c.custfname, c.custlname
ORDER BY avg_days_to_pay DESC NULLS FIRST, c.custid
"""


@folder_query
def slowest_paying_customers(t: Tables) -> DataFrame:
    """Customers ranked by mean days to pay: the same computation as customer_days_to_pay."""
    return customer_days_to_pay(t)


SLOWEST_PAYING_CUSTOMERS_SQL = CUSTOMER_DAYS_TO_PAY_SQL


@folder_query
def regional_payment_delay(t: Tables) -> DataFrame:
    """Mean days to pay per customer state, each order weighted equally."""
    per_state = _with_states(t).groupBy("custstate").agg(
        mean_of(F.sum("pay_days_sum"), F.sum("pay_days_n")).alias("avg_days_to_pay")
    )
    return per_state.orderBy(down("avg_days_to_pay"), up("custstate"))


REGIONAL_PAYMENT_DELAY_SQL = """
SELECT rtrim(c.custstate) AS custstate,
       AVG(o.custorderpaymentrecd - o.custorderrecddate) AS avg_days_to_pay
FROM customerorder o JOIN customer_account c ON o.custid = c.custid
GROUP BY rtrim(c.custstate)
ORDER BY avg_days_to_pay DESC NULLS FIRST, custstate NULLS LAST
"""


@folder_query
def payment_delay_by_state(t: Tables) -> DataFrame:
    """Mean days to pay per customer state: the same computation as regional_payment_delay."""
    return regional_payment_delay(t)


PAYMENT_DELAY_BY_STATE_SQL = REGIONAL_PAYMENT_DELAY_SQL


@folder_query
def orders_by_customer_state(t: Tables) -> DataFrame:
    """Number of sales order rows per customer state, most first."""
    per_state = _with_states(t).groupBy("custstate").agg(
        F.sum("n_rows").cast("bigint").alias("num_orders")
    )
    return per_state.orderBy(F.col("num_orders").desc(), up("custstate"))


ORDERS_BY_CUSTOMER_STATE_SQL = """
SELECT rtrim(c.custstate) AS custstate, COUNT(*) AS num_orders
FROM customerorder o JOIN customer_account c ON o.custid = c.custid
GROUP BY rtrim(c.custstate)
ORDER BY num_orders DESC, custstate NULLS LAST
"""


@folder_query
def customer_revenue(t: Tables) -> DataFrame:
    """Total payments per customer, highest first."""
    per = orders_per_customer(t["customerorder"])
    out = per.join(_customers(t, full_name("custfname", "custlname").alias("customer_name")), "custid")
    out = out.select("custid", "customer_name", F.col("paid").alias("total_revenue"))
    return out.orderBy(down("total_revenue"), up("custid"))


CUSTOMER_REVENUE_SQL = """
SELECT c.custid, c.custfname || ' ' || c.custlname AS customer_name,
       CAST(SUM(o.custorderpayment) AS DECIMAL(20,2)) AS total_revenue
FROM customerorder o JOIN customer_account c ON o.custid = c.custid
GROUP BY c.custid, c.custfname, c.custlname
ORDER BY total_revenue DESC NULLS FIRST, c.custid
"""


@folder_query
def order_value_and_payment_delay(t: Tables) -> DataFrame:
    """One row: mean order payment and mean days to pay, each over its own non-null values."""
    return t["customerorder"].agg(
        money_mean("custorderpayment").alias("avg_order_value"),
        F.avg(pay_days()).alias("avg_days_to_pay"),
    )


ORDER_VALUE_AND_PAYMENT_DELAY_SQL = """
SELECT CAST(SUM(custorderpayment) AS DOUBLE) / COUNT(custorderpayment) AS avg_order_value,
       AVG(custorderpaymentrecd - custorderrecddate) AS avg_days_to_pay
FROM customerorder
"""


@folder_query
def avg_fulfillment_time(t: Tables) -> DataFrame:
    """One row: mean days from receipt to shipment over shipped orders."""
    return t["customerorder"].agg(F.avg(ship_days()).alias("avg_fulfillment_time"))


AVG_FULFILLMENT_TIME_SQL = """
SELECT AVG(custordershipdate - custorderrecddate) AS avg_fulfillment_time FROM customerorder
"""


def _monthly(orders: DataFrame) -> DataFrame:
    return orders.groupBy(year_month("custorderrecddate").alias("month")).agg(
        F.sum("custorderpayment").alias("total_revenue")
    )


@folder_query
def monthly_revenue(t: Tables) -> DataFrame:
    """Payments by month of order receipt, in calendar order, the null month last."""
    return _monthly(t["customerorder"]).orderBy(up("month"))


MONTHLY_REVENUE_SQL = """
SELECT strftime(custorderrecddate, '%Y-%m') AS month,
       CAST(SUM(custorderpayment) AS DECIMAL(20,2)) AS total_revenue
FROM customerorder GROUP BY 1 ORDER BY month NULLS LAST
"""


@folder_query
def top_revenue_months(t: Tables) -> DataFrame:
    """The monthly revenue rows ranked by revenue, highest first."""
    return _monthly(t["customerorder"]).orderBy(down("total_revenue"), up("month"))


TOP_REVENUE_MONTHS_SQL = """
SELECT strftime(custorderrecddate, '%Y-%m') AS month,
       CAST(SUM(custorderpayment) AS DECIMAL(20,2)) AS total_revenue
FROM customerorder GROUP BY 1 ORDER BY total_revenue DESC NULLS FIRST, month NULLS LAST
"""


@folder_query
def cumulative_monthly_revenue(t: Tables) -> DataFrame:
    """Monthly payments with a running total and the change from the previous present month.

    The window runs over the monthly totals, one row per calendar month present, so its
    single partition is bounded by the date range, not by the number of orders.
    """
    monthly = _monthly(t["customerorder"].where(F.col("custorderrecddate").isNotNull()))
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly.select(
        "month",
        "total_revenue",
        F.sum(F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")))
        .over(running)
        .alias("running_total"),
        (F.col("total_revenue") - F.lag("total_revenue").over(by_month)).alias("change"),
    )
    return out.orderBy("month")


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH m AS (
  SELECT strftime(custorderrecddate, '%Y-%m') AS month, SUM(custorderpayment) AS total_revenue
  FROM customerorder WHERE custorderrecddate IS NOT NULL GROUP BY 1
)
SELECT month, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(COALESCE(total_revenue, 0)) OVER (ORDER BY month) AS DECIMAL(30,2)) AS running_total,
       CAST(total_revenue - LAG(total_revenue) OVER (ORDER BY month) AS DECIMAL(21,2)) AS change
FROM m ORDER BY month
"""


@folder_query
def monthly_kpis(t: Tables) -> DataFrame:
    """Per month of receipt: distinct orders, revenue, unpaid orders, mean days to pay and ship."""
    orders = distinct_orders(t["customerorder"].where(F.col("custorderrecddate").isNotNull()))
    out = orders.groupBy(year_month("custorderrecddate").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("custorderpayment").alias("total_revenue"),
        F.count_if(F.col("custorderpaymentrecd").isNull()).alias("n_unpaid"),
        F.avg(pay_days()).alias("avg_days_to_pay"),
        F.avg(ship_days()).alias("avg_days_to_ship"),
    )
    return out.orderBy("month")


MONTHLY_KPIS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customerorder WHERE custorderrecddate IS NOT NULL)
SELECT strftime(custorderrecddate, '%Y-%m') AS month, COUNT(*) AS n_orders,
       CAST(SUM(custorderpayment) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) FILTER (WHERE custorderpaymentrecd IS NULL) AS n_unpaid,
       AVG(custorderpaymentrecd - custorderrecddate) AS avg_days_to_pay,
       AVG(custordershipdate - custorderrecddate) AS avg_days_to_ship
FROM o GROUP BY 1
"""

AGING_BUCKETS = ((0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, None, "91+"))


@folder_query
def receivables_aging(t: Tables, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Unpaid sales orders received by ``as_of``, counted and summed by age bucket."""
    as_of_col = F.lit(as_of).cast("date")
    open_orders = t["customerorder"].where(
        F.col("custorderpaymentrecd").isNull()
        & F.col("custorderrecddate").isNotNull()
        & (F.col("custorderrecddate") <= as_of_col)
    )
    age = F.datediff(as_of_col, F.col("custorderrecddate"))
    bucket = None
    for lo, hi, label in AGING_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    out = (
        distinct_orders(open_orders)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("custorderpayment").alias("amount_due"))
    )
    return out.orderBy("bucket")


RECEIVABLES_AGING_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM customerorder
  WHERE custorderpaymentrecd IS NULL AND custorderrecddate IS NOT NULL
    AND custorderrecddate <= DATE '2025-12-31'
)
SELECT CASE WHEN DATE '2025-12-31' - custorderrecddate <= 30 THEN '0-30'
            WHEN DATE '2025-12-31' - custorderrecddate <= 60 THEN '31-60'
            WHEN DATE '2025-12-31' - custorderrecddate <= 90 THEN '61-90'
            ELSE '91+' END AS bucket,
       COUNT(*) AS n_orders, CAST(SUM(custorderpayment) AS DECIMAL(20,2)) AS amount_due
FROM o GROUP BY 1
"""


@folder_query
def receivables_by_month(t: Tables) -> DataFrame:
    """Money owed at the start and end of each month, with what was billed and collected in it.

    An order is owed from its receipt to its payment. Months without either are included. The
    window runs over one row for each calendar month.
    """
    orders = distinct_orders(t["customerorder"].where(F.col("custorderrecddate").isNotNull()))
    zero = F.lit(0).cast("decimal(10,2)")
    due = F.coalesce("custorderpayment", zero)
    change = lambda date, billed, collected: F.struct(
        F.trunc(date, "month").alias("m"), billed.alias("billed"), collected.alias("collected")
    )
    changes = F.array(change("custorderrecddate", due, zero), change("custorderpaymentrecd", zero, due))
    monthly = orders.select(F.inline(changes)).where(F.col("m").isNotNull()).groupBy("m").agg(
        F.sum("billed").alias("billed"), F.sum("collected").alias("collected")
    )
    months = monthly.agg(F.min("m").alias("first"), F.max("m").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    filled = months.join(monthly, "m", "left").select(
        "m", *(F.coalesce(c, zero).cast("decimal(20,2)").alias(c) for c in ("billed", "collected"))
    )
    closing = F.sum(F.col("billed") - F.col("collected")).over(Window.orderBy("m")).cast("decimal(30,2)")
    out = filled.withColumn("closing_due", closing).select(
        F.date_format("m", "yyyy-MM").alias("month"),
        (F.col("closing_due") - F.col("billed") + F.col("collected")).cast("decimal(30,2)").alias("opening_due"),
        "billed",
        "collected",
        "closing_due",
    )
    return out.orderBy("month")


@folder_query
def customer_scorecard(t: Tables) -> DataFrame:
    """Per customer: distinct orders, payments, mean days to pay, first and last order dates."""
    orders = distinct_orders(t["customerorder"].where(F.col("custid").isNotNull()))
    per = orders.groupBy("custid").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("custorderpayment").alias("total_revenue"),
        F.avg(pay_days()).alias("avg_days_to_pay"),
        F.min("custorderrecddate").alias("first_order"),
        F.max("custorderrecddate").alias("last_order"),
    )
    out = per.join(_customers(t, state_code("custstate").alias("custstate")), "custid").select(
        "custid", "custstate", "n_orders", "total_revenue", "avg_days_to_pay", "first_order",
        "last_order",
    )
    return out.orderBy(up("custid"))


CUSTOMER_SCORECARD_SQL = """
WITH o AS (SELECT DISTINCT * FROM customerorder WHERE custid IS NOT NULL)
SELECT c.custid, rtrim(c.custstate) AS custstate, COUNT(*) AS n_orders,
       CAST(SUM(o.custorderpayment) AS DECIMAL(20,2)) AS total_revenue,
       AVG(o.custorderpaymentrecd - o.custorderrecddate) AS avg_days_to_pay,
       MIN(o.custorderrecddate) AS first_order, MAX(o.custorderrecddate) AS last_order
FROM o JOIN customer_account c ON o.custid = c.custid
GROUP BY c.custid, c.custstate
"""


@folder_query
def top_customers_per_state(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total payments in each customer state.

    The rank filter lets Spark keep only each state's top ``k`` per map partition before
    the shuffle (a partial window group limit), so a large state never sorts whole.
    """
    ranked = _with_states(t).where(F.col("paid").isNotNull())
    w = Window.partitionBy("custstate").orderBy(F.col("paid").desc(), F.col("custid").asc())
    out = (
        ranked.select("custstate", "custid", F.col("paid").alias("total_revenue"),
                      F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("custstate", F.col("rank").cast("int"), "custid", "total_revenue")
    )
    return out.orderBy(up("custstate"), "rank")


TOP_CUSTOMERS_PER_STATE_SQL = """
WITH per AS (
  SELECT rtrim(c.custstate) AS custstate, c.custid, SUM(o.custorderpayment) AS total_revenue
  FROM customerorder o JOIN customer_account c ON o.custid = c.custid
  GROUP BY rtrim(c.custstate), c.custid
), r AS (
  SELECT custstate, CAST(ROW_NUMBER() OVER (PARTITION BY custstate
                          ORDER BY total_revenue DESC, custid) AS INTEGER) AS rank,
         custid, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue
  FROM per WHERE total_revenue IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""


def _order_months(t: Tables, n_lines: int = 0) -> DataFrame:
    """The month of each dated order, spread like ``n_lines`` lines that are to join it."""
    orders = t["customerorder"].where(F.col("custorderrecddate").isNotNull())
    orders = spread(orders.select("custorderid", "custorderrecddate"), n_lines, "custorderid")
    return distinct_orders(orders).select(
        "custorderid", year_month("custorderrecddate").alias("month")
    )


@folder_query
def top_products_per_month(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units sold in each month of order receipt."""
    lines = t["customerorderitem"].select("custorderid", "prodid", "quantity")
    n = lines.count()
    sold = spread(lines, n, "custorderid").join(_order_months(t, n), "custorderid")
    monthly = (
        spread(sold, n, "month", "prodid")
        .groupBy("month", "prodid")
        .agg(F.sum("quantity").alias("units"))
        .where(F.col("units").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("prodid").asc())
    out = (
        monthly.select("month", "prodid", "units", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "prodid", "units")
    )
    return out.orderBy("month", "rank")


TOP_PRODUCTS_PER_MONTH_SQL = """
WITH o AS (SELECT DISTINCT custorderid, strftime(custorderrecddate, '%Y-%m') AS month
           FROM customerorder WHERE custorderrecddate IS NOT NULL),
m AS (SELECT o.month, i.prodid, SUM(i.quantity) AS units
      FROM customerorderitem i JOIN o ON i.custorderid = o.custorderid
      GROUP BY o.month, i.prodid),
r AS (SELECT month, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY units DESC, prodid)
             AS INTEGER) AS rank, prodid, CAST(units AS BIGINT) AS units
      FROM m WHERE units IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""


@folder_query
def customer_cohort_retention(t: Tables) -> DataFrame:
    """Customers by month of first order, counted as active in each later month.

    After collapsing to distinct (customer, month) pairs each customer has at most one row
    per calendar month, so the per-customer window below is bounded by the date range.
    """
    active = (
        t["customerorder"]
        .where(F.col("custid").isNotNull() & F.col("custorderrecddate").isNotNull())
        .select("custid", F.trunc("custorderrecddate", "month").alias("m"))
        .distinct()
    )
    first = active.withColumn("c", F.min("m").over(Window.partitionBy("custid")))
    counts = first.groupBy("c", F.months_between("m", "c").cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    sized = counts.withColumn(
        "cohort_size",
        F.max(F.when(F.col("month_offset") == 0, F.col("n_active"))).over(Window.partitionBy("c")),
    )
    out = sized.select(
        F.date_format("c", "yyyy-MM").alias("cohort"),
        "month_offset",
        "cohort_size",
        "n_active",
    )
    return out.orderBy("cohort", "month_offset")


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT custid, date_trunc('month', custorderrecddate) AS m FROM customerorder
  WHERE custid IS NOT NULL AND custorderrecddate IS NOT NULL
), f AS (SELECT custid, MIN(m) AS c FROM a GROUP BY custid),
g AS (
  SELECT f.c, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS month_offset, COUNT(*) AS n_active
  FROM a JOIN f USING (custid) GROUP BY 1, 2
)
SELECT strftime(c, '%Y-%m') AS cohort, month_offset,
       MAX(CASE WHEN month_offset = 0 THEN n_active END) OVER (PARTITION BY c) AS cohort_size,
       n_active
FROM g
"""


@folder_query
def days_to_pay_histogram(t: Tables, width: int = 7) -> DataFrame:
    """Orders by days to pay in buckets of ``width`` days; -1 falls in the bucket at -width."""
    orders = distinct_orders(
        t["customerorder"]
        .where(pay_days().isNotNull())
        .select("custorderid", "custorderpaymentrecd", "custorderrecddate")
    )
    bucket = (F.floor(pay_days() / F.lit(width)) * F.lit(width)).cast("int")
    out = orders.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("n_orders"))
    return out.orderBy("bucket_start")


DAYS_TO_PAY_HISTOGRAM_SQL = """
WITH o AS (SELECT DISTINCT custorderid, custorderpaymentrecd - custorderrecddate AS d
           FROM customerorder WHERE custorderpaymentrecd IS NOT NULL
             AND custorderrecddate IS NOT NULL)
SELECT CAST(FLOOR(d / 7.0) * 7 AS INTEGER) AS bucket_start, COUNT(*) AS n_orders
FROM o GROUP BY 1
"""


@folder_query
def order_basket_summary(t: Tables) -> DataFrame:
    """Per sales order: its lines, units and list-price value beside the payment recorded."""
    lines = t["customerorderitem"].select("custorderid", "prodid", "quantity")
    prices = t["product"].select("prodid", "prodlistprice")
    valued = lines.join(prices, "prodid", "left").select(
        "custorderid", "quantity", (F.col("quantity") * F.col("prodlistprice")).alias("value")
    )
    per_order = valued.groupBy("custorderid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum("value").cast("decimal(31,2)").alias("list_value"),
    )
    orders = distinct_orders(t["customerorder"].select("custorderid", "custorderpayment"))
    out = orders.join(per_order, "custorderid", "left").select(
        "custorderid",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        "units",
        "list_value",
        F.col("custorderpayment").alias("payment"),
    )
    return out.orderBy("custorderid")


ORDER_BASKET_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT custorderid, custorderpayment FROM customerorder),
l AS (SELECT i.custorderid, COUNT(*) AS n_lines, SUM(i.quantity) AS units,
             SUM(i.quantity * p.prodlistprice) AS list_value
      FROM customerorderitem i LEFT JOIN product p ON i.prodid = p.prodid
      GROUP BY i.custorderid)
SELECT o.custorderid, COALESCE(l.n_lines, 0) AS n_lines, CAST(l.units AS BIGINT) AS units,
       CAST(l.list_value AS DECIMAL(31,2)) AS list_value, o.custorderpayment AS payment
FROM o LEFT JOIN l ON o.custorderid = l.custorderid
"""

# Orders with more distinct products than this are paired block by block, so that no task
# pairs the lines of a whole large order.
PAIR_BLOCK = 64


def _pairs(lines: DataFrame, n: int) -> DataFrame:
    """Pairs of products in one order, with the number of such orders; ``n`` is the number of ``lines``.

    Lines are distinct (order, product) pairs. An order's products are hashed
    into ceil(k / PAIR_BLOCK) blocks; each pair of blocks is one join cell holding about
    2 * PAIR_BLOCK lines, so the pairs of a very large order are spread over many tasks
    and each pair is formed in exactly one cell.
    """
    lines = spread(lines, n, "custorderid").distinct()
    sizes = lines.groupBy("custorderid").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    n_blocks = F.ceil(F.col("k") / F.lit(PAIR_BLOCK)).cast("int")
    blocked = lines.join(sizes, "custorderid").select(
        "custorderid",
        "prodid",
        F.pmod(F.xxhash64("prodid"), n_blocks.cast("bigint")).cast("int").alias("blk"),
        n_blocks.alias("nb"),
    )
    cells = blocked.select(
        "custorderid", "prodid", "blk", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("other")
    ).select(
        "custorderid",
        "prodid",
        "blk",
        F.least("blk", "other").alias("c1"),
        F.greatest("blk", "other").alias("c2"),
    )
    cells = spread(cells, n, "custorderid", "c1", "c2")
    a = cells.select("custorderid", "c1", "c2", F.col("prodid").alias("prod_a"), F.col("blk").alias("blk_a"))
    b = cells.select("custorderid", "c1", "c2", F.col("prodid").alias("prod_b"), F.col("blk").alias("blk_b"))
    same_cell = ((F.col("blk_a") == F.col("c1")) & (F.col("blk_b") == F.col("c2"))) | (
        (F.col("blk_a") == F.col("c2")) & (F.col("blk_b") == F.col("c1"))
    )
    pairs = a.join(b, ["custorderid", "c1", "c2"]).where((F.col("prod_a") < F.col("prod_b")) & same_cell)
    pairs = spread(pairs.select("prod_a", "prod_b"), n, "prod_a", "prod_b")
    return pairs.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("n_orders"))


@folder_query
def product_pair_cooccurrence(t: Tables, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of products that occur together in at least ``min_orders`` sales orders."""
    lines = t["customerorderitem"].select("custorderid", "prodid")
    n = lines.count()
    out = _pairs(lines, n).where(F.col("n_orders") >= min_orders)
    return in_order(out, n, F.col("n_orders").desc(), "prod_a", "prod_b")


PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH l AS (SELECT DISTINCT custorderid, prodid FROM customerorderitem)
SELECT a.prodid AS prod_a, b.prodid AS prod_b, COUNT(*) AS n_orders
FROM l a JOIN l b ON a.custorderid = b.custorderid AND a.prodid < b.prodid
GROUP BY a.prodid, b.prodid HAVING COUNT(*) >= 2
"""


@folder_query
def product_affinity_lift(t: Tables) -> DataFrame:
    """Support, confidence and lift of every pair of products that share a sales order.

    A lift above 1 means that the two are bought together more often than by chance. The pairs
    are counted first, so only one row for each pair meets the counts of single products.
    """
    lines = t["customerorderitem"].select("custorderid", "prodid")
    n = lines.count()
    baskets = spread(lines, n, "custorderid").distinct()
    total = baskets.select("custorderid").distinct().count()
    held = looked_up(stored(baskets.groupBy("prodid").agg(F.count(F.lit(1)).alias("n")), "baskets-per-product"))
    side = lambda s: held.select(F.col("prodid").alias(f"prod_{s}"), F.col("n").alias(f"n_{s}"))
    pairs = _pairs(lines, n).join(side("a"), "prod_a").join(side("b"), "prod_b")
    out = pairs.select(
        "prod_a",
        "prod_b",
        "n_orders",
        (F.col("n_orders") / F.lit(total)).alias("support"),
        (F.col("n_orders") / F.col("n_a")).alias("confidence_a_to_b"),
        (F.col("n_orders") / F.col("n_b")).alias("confidence_b_to_a"),
        (F.col("n_orders") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
    return in_order(out, n, F.col("lift").desc(), "prod_a", "prod_b")


@folder_query
def customer_lifetime_value(t: Tables) -> DataFrame:
    """Payments per customer of each first-order month, added up over the months that follow.

    Payments count in the month their order was received. Orders are summed per customer and
    month before a customer's first month is found, so the window sees few rows a customer.
    Customers who never return stay in the divisor, and months without orders have a row too.
    """
    n = t["customerorder"].count()
    orders = distinct_orders(spread(t["customerorder"], n, "custorderid")).where(
        F.col("custid").isNotNull() & F.col("custorderrecddate").isNotNull()
    )
    orders = spread(orders, n, "custid")
    month = F.trunc("custorderrecddate", "month")
    monthly = orders.groupBy("custid", month.alias("month")).agg(
        F.coalesce(F.sum("custorderpayment"), F.lit(0)).alias("paid")
    )
    first = F.min("month").over(Window.partitionBy("custid"))
    cohorts = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.sum("paid").alias("paid"), F.count_if(F.col("cohort") == F.col("month")).alias("new")
    )
    last = cohorts.agg(F.max("month")).first()[0]
    months = F.explode(F.sequence("cohort", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = cohorts.groupBy("cohort").agg(F.sum("new").alias("cohort_size")).select("cohort", "cohort_size", months)
    so_far = Window.partitionBy("cohort").orderBy("month")
    out = grid.join(cohorts.drop("new"), ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("month_offset"),
        "cohort_size",
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast("decimal(30,2)").alias("total_payments"),
    )
    out = out.withColumn("payments_per_customer", mean_of("total_payments", "cohort_size"))
    return out.orderBy("cohort", "month_offset")


@folder_query
def realised_margin_by_month(t: Tables) -> DataFrame:
    """Per month of order receipt: units sold, their list-price value, cost and margin, and payments.

    Line values use the product's current list and cost prices. Value, cost and margin leave out
    lines without both prices, whose units are shown in ``unpriced_units``. Lines are first summed per
    order (a large order collapses on the map side), then placed in their order's month; an
    order row repeated in ``customerorder`` counts once. Payments are summed over the
    month's orders, with or without lines, so margin and cash can be read side by side.
    The month of a missing receipt date is its own null group.
    """
    priced = t["customerorderitem"].join(
        t["product"].select("prodid", "prodlistprice", "prodcostprice"), "prodid"
    )
    has_prices = F.col("prodlistprice").isNotNull() & F.col("prodcostprice").isNotNull()
    per_order = priced.groupBy("custorderid").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(~has_prices, F.col("quantity"))).alias("unpriced"),
        F.sum(F.when(has_prices, F.col("quantity") * F.col("prodlistprice"))).alias("list_value"),
        F.sum(F.when(has_prices, F.col("quantity") * F.col("prodcostprice"))).alias("cost"),
    )
    orders = distinct_orders(t["customerorder"]).select(
        "custorderid", year_month("custorderrecddate").alias("month"), "custorderpayment"
    )
    goods = per_order.join(orders.select("custorderid", "month"), "custorderid").groupBy("month").agg(
        F.sum("units").alias("units_sold"),
        F.sum("unpriced").alias("unpriced_units"),
        F.sum("list_value").alias("list_revenue"),
        F.sum("cost").alias("cost_of_goods"),
    )
    paid = orders.groupBy("month").agg(F.sum("custorderpayment").alias("payments"))
    out = paid.join(goods, paid["month"].eqNullSafe(goods["month"]), "left").select(
        paid["month"],
        F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce("unpriced_units", F.lit(0).cast("bigint")).alias("unpriced_units"),
        "list_revenue",
        "cost_of_goods",
        (F.col("list_revenue") - F.col("cost_of_goods")).alias("realised_margin"),
        "payments",
    )
    return out.orderBy(up("month"))


REALISED_MARGIN_BY_MONTH_SQL = """
WITH o AS (
  SELECT DISTINCT custorderid, strftime(custorderrecddate, '%Y-%m') AS month, custorderpayment
  FROM customerorder
), g AS (
  SELECT o.month, SUM(i.quantity) AS units_sold,
         SUM(i.quantity) FILTER (prodlistprice IS NULL OR prodcostprice IS NULL) AS unpriced_units,
         SUM(i.quantity * p.prodlistprice) FILTER (prodcostprice IS NOT NULL) AS list_revenue,
         SUM(i.quantity * p.prodcostprice) FILTER (prodlistprice IS NOT NULL) AS cost_of_goods
  FROM customerorderitem i JOIN product p ON i.prodid = p.prodid
  JOIN (SELECT DISTINCT custorderid, month FROM o) o ON i.custorderid = o.custorderid
  GROUP BY o.month
), m AS (SELECT month, SUM(custorderpayment) AS payments FROM o GROUP BY month)
SELECT m.month, CAST(COALESCE(g.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(g.unpriced_units, 0) AS BIGINT) AS unpriced_units, g.list_revenue, g.cost_of_goods,
       g.list_revenue - g.cost_of_goods AS realised_margin, m.payments
FROM m LEFT JOIN g ON m.month IS NOT DISTINCT FROM g.month
ORDER BY m.month NULLS LAST
"""


@folder_query
def customer_order_interval(t: Tables) -> DataFrame:
    """Per known customer: dated orders, first and last order dates, and mean days between orders.

    The gaps between consecutive orders (by receipt date, same-day orders giving a gap of
    zero) sum to the span from the first to the last order, so their mean is that span over
    the number of gaps. This needs no per-customer ordering, only one partially aggregated
    group-by, so a customer with a large share of all orders is combined on the map side.
    Customers with a single dated order have no mean.
    """
    orders = distinct_orders(
        t["customerorder"].where(F.col("custid").isNotNull() & F.col("custorderrecddate").isNotNull())
    )
    per = orders.groupBy("custid").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.min("custorderrecddate").alias("first_order"),
        F.max("custorderrecddate").alias("last_order"),
    )
    mean_gap = F.when(
        F.col("n_orders") > 1,
        F.datediff("last_order", "first_order").cast("double") / (F.col("n_orders") - 1),
    )
    out = per.join(_customers(t), "custid").select(
        "custid", "n_orders", "first_order", "last_order", mean_gap.alias("avg_days_between_orders")
    )
    return out.orderBy(down("avg_days_between_orders"), up("custid"))


CUSTOMER_ORDER_INTERVAL_SQL = """
WITH o AS (
  SELECT DISTINCT custorderid, custid, custorderrecddate FROM customerorder
  WHERE custid IS NOT NULL AND custorderrecddate IS NOT NULL
), g AS (
  SELECT custid, custorderrecddate - LAG(custorderrecddate) OVER (PARTITION BY custid ORDER BY custorderrecddate) AS gap
  FROM o
)
SELECT c.custid, s.n_orders, s.first_order, s.last_order, s.avg_gap AS avg_days_between_orders
FROM (
  SELECT o.custid, COUNT(*) AS n_orders, MIN(custorderrecddate) AS first_order, MAX(custorderrecddate) AS last_order,
         (SELECT AVG(gap) FROM g WHERE g.custid = o.custid) AS avg_gap
  FROM o GROUP BY o.custid
) s JOIN customer_account c ON s.custid = c.custid
ORDER BY avg_days_between_orders DESC NULLS FIRST, c.custid
"""
