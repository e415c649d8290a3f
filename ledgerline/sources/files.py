"""Load the eight tables from a folder as the declared typed model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import SPECS, Tables, read_tables


def load_tables(
    spark: SparkSession, folder: str, fmt: str = "parquet", key_type: str = "bigint"
) -> tuple[Tables, DataFrame]:
    """Read and check every table, register each as a temporary view, and report what was read.

    Raises SchemaMismatch naming the table and column when a declared column is missing or
    has another type. Rows are not dropped, merged or altered. Returns the typed tables and
    a lazy frame of (table_name, n_rows, n_columns).
    """
    tables = read_tables(spark, folder, fmt, key_type)
    reports = []
    for spec in SPECS:
        df = tables[spec.name]  # checks the schema now
        df.createOrReplaceTempView(spec.name)
        reports.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(spec.name).alias("table_name"),
                "n_rows",
                F.lit(len(spec.columns)).cast("int").alias("n_columns"),
            )
        )
    return tables, reduce(DataFrame.unionByName, reports)


def load_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """The load report for the tables stored in ``folder``."""
    return load_tables(spark, folder)[1]
