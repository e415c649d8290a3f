"""Run caller-supplied Spark SQL over the model's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.model import Tables, read_tables

# A sample question answered in SQL: paid order value and count per customer state.
STATE_REVENUE_SQL = """
SELECT rtrim(c.custstate) AS custstate, COUNT(*) AS n_orders, SUM(o.custorderpayment) AS revenue
FROM customerorder o JOIN customer_account c ON o.custid = c.custid
GROUP BY rtrim(c.custstate)
ORDER BY revenue DESC NULLS FIRST, custstate
"""


def run_sql(tables: Tables, sql: str) -> DataFrame:
    """Register every table as a temporary view under its name and run ``sql`` lazily."""
    spark = None
    for name in tables:
        df = tables[name]
        df.createOrReplaceTempView(name)
        spark = df.sparkSession
    return spark.sql(sql)


def run_sql_job(spark: SparkSession, folder: str, sql: str = STATE_REVENUE_SQL) -> DataFrame:
    return run_sql(read_tables(spark, folder), sql)
