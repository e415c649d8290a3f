"""Schema evolution for plain Parquet tables: a nullable column added without rewriting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.model import TABLES, TableSpec, conform


def read_widened(
    spark: SparkSession, path: str, spec: TableSpec, added: tuple[str, ...], key_type: str = "bigint"
) -> DataFrame:
    """Read a table whose older files lack the ``added`` columns; those rows read as null.

    Any other declared column that no file has is an error, since it is likelier misnamed.

    The declared (widened) schema is given to the reader, so files written before a column
    existed are left as they are and yield null for it.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).columns
    missing = [c.name for c in spec.columns if c.name not in (*stored, *added)]
    if missing:
        raise ValueError(f"{spec.name} has no column {', '.join(missing)} under {path}")
    return conform(spark.read.schema(spec.schema(key_type)).parquet(path), spec, key_type)


def add_column(spark: SparkSession, table: str, column: str, ddl_type: str) -> None:
    """Add a nullable column to a catalog table; existing files are not rewritten."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {ddl_type})")


def read_supplier_accounts(spark: SparkSession, path: str) -> DataFrame:
    """supplier_account files of any age under ``path``, with region null where it was absent."""
    return read_widened(spark, path, TABLES["supplier_account"], added=("region",))
