"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later stages then start from files that outlive any executor, and joins on the
    result shuffle both of their sides, so that adaptive execution can split a hot key.

    Texts go to Python in batches of about four megabytes unless the session sets another size. By number
    of rows alone, a task would hold ten thousand texts several times over, however long they are.
    """
    path = new_work_folder(spark, label)
    usual = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, usual or "4m")
    try:
        df.write.parquet(path)
    finally:
        if usual is None:
            spark.conf.unset(BATCH_BYTES)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def light(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few numbers a row for broadcast if it has at most ``most`` rows.

    Joining it to texts then moves no text; a larger table takes part in an ordinary join.
    """
    return F.broadcast(df) if df.count() <= most else df
