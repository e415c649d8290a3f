"""How long orders stay unpaid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import state_code
from ledgerline.model import Tables, folder_query
from ledgerline.operators.sales import distinct_orders


@folder_query
def payment_survival_curve(t: Tables, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per customer state, the share of orders still unpaid after each number of days (Kaplan-Meier).

    An order that is open on ``as_of`` counts as not yet paid for as long as it has been open, instead of
    being left out, which would make customers look faster than they are. Orders are counted by customer
    and days before the states are joined, so each state's curve is worked out from one row a day.
    """
    day = F.lit(as_of)
    paid = F.coalesce(F.col("custorderpaymentrecd") <= day, F.lit(False))
    orders = distinct_orders(t["customerorder"]).where(F.col("custorderrecddate") <= day)
    until = F.datediff(F.when(paid, F.col("custorderpaymentrecd")).otherwise(day), "custorderrecddate")
    times = orders.groupBy("custid", until.alias("days")).agg(F.count("*").alias("n"), F.count_if(paid).alias("n_paid"))
    states = t["customer_account"].select("custid", state_code("custstate").alias("custstate"))
    times = times.join(states, "custid").groupBy("custstate", "days").agg(F.sum("n").alias("n"), F.sum("n_paid").alias("n_paid"))

    longer = Window.partitionBy("custstate").orderBy(F.desc("days"))
    shorter = Window.partitionBy("custstate").orderBy("days")
    curve = times.withColumn("at_risk", F.sum("n").over(longer)).where("n_paid > 0")
    left = F.product(1 - F.col("n_paid") / F.col("at_risk")).over(shorter)
    return curve.select("custstate", "days", "at_risk", "n_paid", left.alias("share_unpaid")).orderBy("custstate", "days")


PAYMENT_SURVIVAL_CURVE_SQL = """
WITH o AS (
  SELECT rtrim(c.custstate, ' ') AS custstate,
         COALESCE(custorderpaymentrecd <= DATE '2025-12-31', FALSE) AS paid,
         CASE WHEN custorderpaymentrecd <= DATE '2025-12-31' THEN custorderpaymentrecd ELSE DATE '2025-12-31' END
           - custorderrecddate AS days
  FROM (SELECT DISTINCT * FROM customerorder) o JOIN customer_account c ON o.custid = c.custid
  WHERE custorderrecddate <= DATE '2025-12-31'
), d AS (
  SELECT custstate, days, COUNT(*) AS n, COUNT(*) FILTER (paid) AS n_paid FROM o GROUP BY custstate, days
), r AS (
  SELECT custstate, days, n_paid, SUM(n) OVER (PARTITION BY custstate ORDER BY days DESC) AS at_risk FROM d
)
SELECT custstate, days, at_risk, n_paid,
       product(1 - n_paid / at_risk) OVER (PARTITION BY custstate ORDER BY days) AS share_unpaid
FROM r WHERE n_paid > 0
"""
