"""A dated history of product prices, kept up to date from one product export after another.

Each export adds the periods that it ends and a list of those that go on, and then one small file that names
them as the state of that day. Nothing stored is changed, and earlier exports are not read again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import exists

PERIODS = """prodid bigint, valid_from date, valid_to date, prodlistprice decimal(10,2), prodcostprice decimal(10,2),
version string"""
STATES = "exported date, version string"


def _read(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    path = f"{folder}/{part}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _latest(spark: SparkSession, folder: str) -> tuple[dt.date | None, str | None]:
    return _read(spark, folder, "states", STATES).agg(F.max("exported"), F.max_by("version", "exported")).first()


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each product and unbroken period with the same prices; ``valid_to`` is null while they hold."""
    _, current = _latest(spark, folder)
    known = F.broadcast(_read(spark, folder, "states", STATES).select("version"))
    periods = _read(spark, folder, "periods", PERIODS).join(known, "version", "left_semi")
    return periods.where(F.col("valid_to").isNotNull() | (F.col("version") == F.lit(current))).drop("version")


def apply_prices(products: DataFrame, exported: dt.date, folder: str) -> None:
    """Bring the history in ``folder`` up to date with the product export of a later day.

    A product that is missing from it ends its period. Null prices equal each other and differ from any
    number. Applying the latest export again changes nothing; an earlier one is refused.
    """
    spark = products.sparkSession
    last, version = _latest(spark, folder)
    if last is not None and exported <= last:
        if exported == last:
            return
        raise ValueError(f"prices of {exported} come too late: the history has those of {last}")
    prices = ["prodlistprice", "prodcostprice"]
    before = _read(spark, folder, "periods", PERIODS).where((F.col("version") == F.lit(version)) & F.col("valid_to").isNull())
    before = before.select("prodid", F.struct("valid_from", *prices).alias("old"))
    both = before.join(products.select("prodid", F.struct(*prices).alias("new")), "prodid", "full")
    same = F.col("old").isNotNull() & F.col("new").isNotNull()
    for price in prices:
        same &= F.col(f"old.{price}").eqNullSafe(F.col(f"new.{price}"))
    day, never = F.lit(exported), F.lit(None).cast("date")
    period = lambda side, start, end: F.struct(start.alias("valid_from"), end.alias("valid_to"), *(F.col(f"{side}.{p}") for p in prices))
    kept = F.when(F.col("old").isNotNull(), period("old", F.col("old.valid_from"), F.when(~same, day).otherwise(never)))
    begun = F.when(F.col("new").isNotNull() & ~same, period("new", day, never))
    rows = both.select("prodid", F.explode(F.array_compact(F.array(kept, begun))).alias("p")).select("prodid", "p.*")
    version = uuid.uuid4().hex
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{folder}/periods")
    spark.createDataFrame([(exported, version)], STATES).write.mode("append").parquet(f"{folder}/states")
