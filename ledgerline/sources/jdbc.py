"""Parallel ingest of one table from a relational database over JDBC, by key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.model import TABLES, conform


def key_range_predicates(column: str, lo: int, hi: int, n_ranges: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``n_ranges`` contiguous ranges over [lo, hi].

    The first range is open below and the last open above, and each boundary belongs to
    exactly one range, so every row with a non-null key is read exactly once; a last
    clause picks up null keys.
    """
    n_ranges = max(1, n_ranges)
    step = max(1, -(-(hi - lo + 1) // n_ranges))
    bounds = [lo + i * step for i in range(1, n_ranges) if lo + i * step <= hi]
    clauses = []
    prev = None
    for b in bounds:
        clauses.append(f"{column} < {b}" if prev is None else f"{column} >= {prev} AND {column} < {b}")
        prev = b
    clauses.append(f"{column} IS NOT NULL" if prev is None else f"{column} >= {prev}")
    clauses.append(f"{column} IS NULL")
    return clauses


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lo: int,
    hi: int,
    n_ranges: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` with one task per key range and check it against the declared model."""
    predicates = key_range_predicates(key, lo, hi, n_ranges)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return conform(df.toDF(*[c.lower() for c in df.columns]), TABLES[table])
