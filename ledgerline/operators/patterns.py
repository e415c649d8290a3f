"""Products bought together and one after another.

Both searches first drop products that too few baskets or customers hold. What is left of one basket or
customer is small, however many orders and lines it has.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.model import Tables, folder_query
from ledgerline.operators.sales import distinct_orders
from ledgerline.session import stored


def _needed(share: float, total: int) -> int:
    """The smallest count that is at least ``share`` of ``total``, without rounding errors."""
    return max(1, ceil(Decimal(str(share)) * total))


@folder_query
def frequent_product_sets(t: Tables, min_share: float = 0.001) -> DataFrame:
    """Sets of three or more products that at least ``min_share`` of all baskets hold, of any size.

    A basket is the set of products on an order's lines; their quantities do not matter.
    """
    lines = stored(t["customerorderitem"].select("custorderid", "prodid").distinct(), "baskets")
    need = _needed(min_share, lines.select("custorderid").distinct().count())
    common = lines.groupBy("prodid").agg(F.count("*").alias("n")).where(F.col("n") >= need)
    baskets = lines.join(common, "prodid", "left_semi").groupBy("custorderid").agg(F.collect_list("prodid").alias("items"))
    baskets = stored(baskets.where(F.size("items") >= 3).select("items"), "large-baskets")
    left = baskets.count()
    if left < need:
        return lines.select(F.array("prodid").alias("products"), F.lit(0).cast("bigint").alias("n_orders")).limit(0)
    found = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / left).fit(baskets).freqItemsets
    found = found.where(F.size("items") >= 3).select(F.array_sort("items").alias("products"), F.col("freq").alias("n_orders"))
    return found.orderBy(F.desc("n_orders"), "products")


@folder_query
def next_purchase_sequences(t: Tables, min_share: float = 0.05) -> DataFrame:
    """Products that at least ``min_share`` of all customers buy one after another, each on a later day.

    Sequences grow by one purchase at a time. For each customer only the earliest day on which a sequence
    can be complete is kept, since whatever may follow a later day may follow that one too.
    ``next_share`` is the share of those who follow the sequence among those who come to its last purchase.
    """
    orders = distinct_orders(t["customerorder"].where("custid IS NOT NULL AND custorderrecddate IS NOT NULL"))
    orders = orders.select("custorderid", "custid", F.col("custorderrecddate").alias("day"))
    lines = t["customerorderitem"].select("custorderid", "prodid").distinct()
    bought = lines.join(orders, "custorderid").groupBy("custid", "prodid").agg(F.array_sort(F.collect_set("day")).alias("days"))
    bought = stored(bought, "purchase-days")
    need = _needed(min_share, bought.select("custid").distinct().count())

    reached = bought.select("custid", F.array("prodid").alias("products"), F.get("days", F.lit(0)).alias("day"))
    result = None
    followed = _followed(reached, need)
    bought = stored(bought.join(followed.select(F.col("products")[0].alias("prodid")), "prodid", "left_semi"), "common-purchases")
    while not followed.isEmpty():
        reached = reached.join(followed, "products", "left_semi").withColumnRenamed("day", "last")
        later = F.get(F.filter("days", lambda d: d > F.col("last")), F.lit(0))
        reached = reached.join(bought, "custid").select("custid", F.concat("products", F.array("prodid")).alias("products"), later.alias("day"))
        reached = stored(reached.where(F.col("day").isNotNull()), "sequences")
        before = followed.select(F.col("products").alias("start"), F.col("n_customers").alias("n_start"))
        followed = _followed(reached, need)
        start = F.slice("products", 1, F.size("products") - 1)
        share = (F.col("n_customers") / F.col("n_start")).alias("next_share")
        rows = followed.join(before, start == F.col("start")).select("products", "n_customers", share)
        result = rows if result is None else result.unionAll(rows)
    if result is None:
        return followed.withColumn("next_share", F.lit(0.0))
    return result.orderBy(F.size("products"), F.desc("n_customers"), "products")


def _followed(reached: DataFrame, need: int) -> DataFrame:
    counts = reached.groupBy("products").agg(F.count("*").alias("n_customers"))
    return stored(counts.where(F.col("n_customers") >= need), "followed")
