"""Approximate analyses with bounded per-group state: distinct counts, quantiles, heavy hitters.

Each runs as one aggregation whose partial state can be merged, so hot groups are
combined on the map side. Heavy hitters are counted exactly; the others are sketches of fixed size.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import delivery_days, pay_days, state_code, up, year_month
from ledgerline.model import Tables, folder_query

# HyperLogLog with 2^14 registers: about 0.8% standard error, and exact (coupon mode) for
# small groups, so months with few customers are counted exactly.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


@folder_query
def approx_distinct_customers_per_month(t: Tables) -> DataFrame:
    """Estimated distinct ordering customers per month of order receipt."""
    orders = t["customerorder"].where(
        F.col("custid").isNotNull() & F.col("custorderrecddate").isNotNull()
    )
    out = orders.groupBy(year_month("custorderrecddate").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("custid", HLL_LG_K)).alias("n_customers")
    )
    return out.orderBy("month")


def _quantiles(values: F.Column) -> F.Column:
    return F.percentile_approx(values, [0.5, 0.9], QUANTILE_ACCURACY)


@folder_query
def approx_days_to_pay_quantiles_by_state(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of days to pay per customer state."""
    orders = t["customerorder"].where(F.col("custid").isNotNull() & pay_days().isNotNull())
    joined = orders.select("custid", pay_days().alias("days")).join(
        t["customer_account"].select("custid", state_code("custstate").alias("custstate")), "custid"
    )
    out = joined.groupBy("custstate").agg(
        F.count(F.lit(1)).alias("n_orders"), _quantiles(F.col("days")).alias("q")
    )
    out = out.select(
        "custstate",
        "n_orders",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )
    return out.orderBy(up("custstate"))


@folder_query
def approx_delivery_quantiles_per_supplier(t: Tables) -> DataFrame:
    """Approximate median and 90th percentile of delivery days for every supplierid."""
    orders = t["supplierorder"].where(
        F.col("supplierid").isNotNull() & delivery_days().isNotNull()
    )
    out = orders.groupBy("supplierid").agg(
        F.count(F.lit(1)).alias("n_delivered"), _quantiles(delivery_days()).alias("q")
    )
    out = out.select(
        "supplierid",
        "n_delivered",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )
    return out.orderBy("supplierid")


@folder_query
def approx_heavy_hitter_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all sales lines, with their line counts.

    Line counts per product come from one partially aggregated group-by, so they are exact
    (well inside the allowed error) and no product's lines meet in one task. The total line
    count is a single scalar aggregate.
    """
    lines = t["customerorderitem"].select("prodid")
    total = lines.count()
    counts = lines.groupBy("prodid").agg(F.count(F.lit(1)).alias("est_lines"))
    out = counts.where(F.col("est_lines") >= ceil(Decimal(str(share)) * total))
    return out.orderBy(F.col("est_lines").desc(), up("prodid"))
