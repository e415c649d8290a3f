"""Generate a complete stand-in dataset, audit it, and write one table per folder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import TABLE_NAMES, Tables, read_tables, table_path
from ledgerline.operators import generate, quality
from ledgerline.session import new_work_folder


class InvalidDataset(ValueError):
    """Generated tables broke a declared rule; nothing was written."""


def audit(tables: Tables) -> None:
    """Raise InvalidDataset naming the first audit that finds a violation."""
    for check in (
        quality.audit_primary_keys,
        quality.audit_foreign_keys,
        quality.audit_not_null,
        quality.audit_column_types,
    ):
        if not check(tables).isEmpty():
            raise InvalidDataset(f"generated tables fail {check.__name__}")


def generate_dataset(
    spark: SparkSession,
    out_dir: str,
    sizes: generate.Sizes = generate.Sizes(),
    seed: int = 42,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Generate all eight tables, audit them, write ``<out_dir>/<table>.parquet``; return row counts.

    Generation is deterministic, so the audited plans and the written rows are the same rows.
    """
    tables = Tables(generate.generate_tables(spark, sizes, seed, as_of))
    audit(tables)
    for name in TABLE_NAMES:
        tables[name].write.mode("errorifexists").parquet(table_path(out_dir, name))
    written = read_tables(spark, out_dir, key_type="string")
    counts = [
        written[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
        for n in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def generate_dataset_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Generate a stand-in the size of the model stored in ``folder`` into a new shared folder."""
    out = new_work_folder(spark, "generated")
    return generate_dataset(spark, out, generate.sizes_like(spark, folder), seed, "2025-12-31")
