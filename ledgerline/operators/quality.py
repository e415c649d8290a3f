"""Data-quality jobs: key, reference, required-value and length audits, profiles, de-duplication.

Stored Parquet tables cannot enforce the declared constraints, so each one is checked by a
whole-table job that returns the violations; an empty result means the tables are valid.
Every audit reads each table once per rule in a single lazily built plan.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.model import SPECS, Tables, TableSpec, folder_query, read_tables
from ledgerline.session import new_work_folder, stored


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_cols(spec: TableSpec, df: DataFrame) -> list[F.Column]:
    key_type = df.schema[spec.key[0]].dataType
    key1 = F.col(spec.key[0]).alias("key1")
    key2 = (F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None).cast(key_type)).alias("key2")
    return [key1, key2]


def duplicate_keys(t: Tables, spec: TableSpec) -> DataFrame:
    df = t[spec.name]
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    dup = df.where(not_null).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n_rows"))
    return dup.where(F.col("n_rows") > 1).select(
        F.lit(spec.name).alias("table_name"), *_key_cols(spec, dup), "n_rows"
    )


@folder_query
def audit_primary_keys(t: Tables) -> DataFrame:
    """Key values held by two or more rows in any table (key parts all non-null)."""
    return _union([duplicate_keys(t, s) for s in SPECS])


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {s.key[0]} AS key1, "
    f"{s.key[1] if len(s.key) > 1 else 'CAST(NULL AS BIGINT)'} AS key2, COUNT(*) AS n_rows "
    f"FROM {s.name} WHERE {' AND '.join(k + ' IS NOT NULL' for k in s.key)} "
    f"GROUP BY ALL HAVING COUNT(*) > 1"
    for s in SPECS
)


def orphans(t: Tables, spec: TableSpec) -> list[DataFrame]:
    out = []
    child = t[spec.name]
    for ref in spec.references:
        parent = t[ref.parent].select(F.col(ref.parent_column).alias(ref.column))
        missing = child.where(F.col(ref.column).isNotNull()).join(parent, ref.column, "left_anti")
        out.append(
            missing.select(
                F.lit(spec.name).alias("child_table"),
                F.lit(ref.column).alias("fk_column"),
                *_key_cols(spec, child),
                F.col(ref.column).alias("ref_value"),
            )
        )
    return out


@folder_query
def audit_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose non-null reference matches no row of the referenced table, once per copy."""
    return _union([o for s in SPECS for o in orphans(t, s)])


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS child_table, '{r.column}' AS fk_column, c.{s.key[0]} AS key1, "
    f"{'c.' + s.key[1] if len(s.key) > 1 else 'CAST(NULL AS BIGINT)'} AS key2, "
    f"c.{r.column} AS ref_value FROM {s.name} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    for s in SPECS
    for r in s.references
)


def null_counts(t: Tables, spec: TableSpec) -> DataFrame:
    cols = spec.required_columns()
    counts = t[spec.name].agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    long = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_nulls")) for c in cols])
        )
    )
    return long.select(F.lit(spec.name).alias("table_name"), "column_name", "n_nulls")


@folder_query
def audit_not_null(t: Tables) -> DataFrame:
    """Null counts of key columns and line quantities, for columns holding any null."""
    return _union([null_counts(t, s) for s in SPECS]).where(F.col("n_nulls") > 0)


AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_nulls "
    f"FROM {s.name} WHERE {c} IS NULL HAVING COUNT(*) > 0"
    for s in SPECS
    for c in s.required_columns()
)


def too_long(t: Tables, spec: TableSpec) -> DataFrame | None:
    limits = spec.text_limits()
    if not limits:
        return None
    df = t[spec.name]

    def measured(c):
        v = F.rtrim(F.col(c.name)) if c.trim_before_length else F.col(c.name)
        return F.char_length(v)

    failures = F.filter(
        F.array(
            *[
                F.when(
                    measured(c) > F.lit(c.max_length),
                    F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("value")),
                )
                for c in limits
            ]
        ),
        lambda x: x.isNotNull(),
    )
    exploded = df.select(F.col(spec.key[0]).alias("key1"), F.explode(failures).alias("f"))
    return exploded.select(
        F.lit(spec.name).alias("table_name"),
        "key1",
        F.col("f.column_name").alias("column_name"),
        F.lit("length").alias("rule"),
        F.col("f.value").alias("value"),
    )


@folder_query
def audit_column_types(t: Tables) -> DataFrame:
    """Text values longer than their declared length, one row per offending cell."""
    return _union([f for f in (too_long(t, s) for s in SPECS) if f is not None])


AUDIT_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {s.key[0]} AS key1, '{c.name}' AS column_name, "
    f"'length' AS rule, {c.name} AS value FROM {s.name} "
    f"WHERE length({'rtrim(' + c.name + ')' if c.trim_before_length else c.name}) > {c.max_length}"
    for s in SPECS
    for c in s.text_limits()
)

CHECKS = ("duplicate_key", "orphan_reference", "null_required", "too_long")


def _scan_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows, null required cells and overlong text cells of one table, from a single scan."""
    nulls = [F.count_if(F.col(c).isNull()) for c in spec.required_columns()]
    longs = []
    for c in spec.text_limits():
        v = F.rtrim(F.col(c.name)) if c.trim_before_length else F.col(c.name)
        longs.append(F.count_if(F.char_length(v) > F.lit(c.max_length)))
    zero = F.lit(0).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (sum(nulls[1:], nulls[0]) if nulls else zero).cast("bigint").alias("null_required"),
        (sum(longs[1:], longs[0]) if longs else zero).cast("bigint").alias("too_long"),
    )


@folder_query
def data_quality_summary(t: Tables) -> DataFrame:
    """One row per table and check with the table's row count and its violation count.

    Row, null and length counts come from one aggregate scan per table; only the key check
    (a partially aggregated group-by) and the reference checks (anti joins) read it again.
    The few single-row counts are then combined by one small group-by, with no join.
    """
    rows = []
    null_n = F.lit(None).cast("bigint")
    for spec in SPECS:
        name = F.lit(spec.name).alias("table_name")
        scanned = F.array(
            *[
                F.struct(
                    F.lit(c).alias("check"),
                    (F.col(c) if c in ("null_required", "too_long") else F.lit(0).cast("bigint")).alias("n"),
                )
                for c in CHECKS
            ]
        )
        rows.append(_scan_counts(t[spec.name], spec).select(name, "n_rows", F.inline(scanned)))
        rows.append(
            duplicate_keys(t, spec).agg(F.sum("n_rows").alias("n")).select(
                name, null_n.alias("n_rows"), F.lit("duplicate_key").alias("check"), "n"
            )
        )
        orphan_frames = orphans(t, spec)
        if orphan_frames:
            rows.append(
                _union(orphan_frames).agg(F.count(F.lit(1)).alias("n")).select(
                    name, null_n.alias("n_rows"), F.lit("orphan_reference").alias("check"), "n"
                )
            )
    combined = _union([r.select("table_name", "check", "n_rows", "n") for r in rows])
    return combined.groupBy("table_name", "check").agg(
        F.max("n_rows").alias("n_rows"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_violations")
    )


def _summary_sql(spec: TableSpec) -> str:
    t = spec.name
    keys = list(spec.key)
    dup = (
        f"SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {t} "
        f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1)"
    )
    orphan = " + ".join(
        f"(SELECT COUNT(*) FROM {t} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}))"
        for r in spec.references
    ) or "0"
    nulls = " + ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in spec.required_columns()) or "0"
    longs = " + ".join(
        f"COUNT(*) FILTER (WHERE length({'rtrim(' + c.name + ')' if c.trim_before_length else c.name}) > {c.max_length})"
        for c in spec.text_limits()
    ) or "0"
    checks = {
        "duplicate_key": dup,
        "orphan_reference": orphan,
        "null_required": f"SELECT {nulls} FROM {t}" if nulls != "0" else "0",
        "too_long": f"SELECT {longs} FROM {t}" if longs != "0" else "0",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS \"check\", (SELECT COUNT(*) FROM {t}) AS n_rows, "
        f"CAST(({q}) AS BIGINT) AS n_violations"
        for c, q in checks.items()
    )


DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_sql(s) for s in SPECS)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, exact distinct values, minimum and maximum (as text) of every column.

    Counts, minima and maxima come from one plain aggregate. Distinct values are counted
    from an unpivot to (column index, value as text): every model type (integers, dates,
    fixed-scale decimals, text) has exactly one text form per value, so text equality is
    value equality. The (column, value) pairs are de-duplicated on the map side before the
    shuffle, which moves two narrow fields per cell, and a frequent value costs one row
    per map task.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__nn"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
    basic = df.agg(*aggs).select(
        F.col("__n").alias("n_rows"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col("__n") - F.col(f"{c}__nn")).alias("n_nulls"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    cells = df.select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("ci"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)]))
    )
    names = F.array(*[F.lit(c) for c in cols])
    distinct = (
        cells.where(F.col("v").isNotNull())
        .select("ci", "v")
        .distinct()
        .groupBy("ci")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
        .select(F.element_at(names, F.col("ci") + 1).alias("column_name"), "n_distinct")
    )
    return basic.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        "n_nulls",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value",
        "max_value",
    )


@folder_query
def column_profile(t: Tables) -> DataFrame:
    """Profile of every column of every table."""
    return _union([profile_table(t[s.name], s.name) for s in SPECS])


def _profile_sql(spec: TableSpec) -> str:
    parts = []
    for c in spec.columns:
        mn = f"CAST(MIN({c.name}) AS VARCHAR)" if c.type != "string" else f"MIN({c.name})"
        mx = f"CAST(MAX({c.name}) AS VARCHAR)" if c.type != "string" else f"MAX({c.name})"
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, COUNT(*) AS n_rows, "
            f"COUNT(*) - COUNT({c.name}) AS n_nulls, COUNT(DISTINCT {c.name}) AS n_distinct, "
            f"{mn} AS min_value, {mx} AS max_value FROM {spec.name}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(s) for s in SPECS)


TASK_LINES = 1_000_000  # sales lines that a task brings together at most, or little more


def dedupe_lines(lines: DataFrame, products: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split sales lines into one row per consistent (order, product) and all rows of conflicts.

    A key is consistent when all its rows carry the same quantity, null equal to null.
    Returns (deduplicated lines, conflicting rows); the second is joined back only for the
    keys that conflict. Lines are brought together by order, so that joining the orders to the
    result does not move them again, in as many tasks as the number of lines asks for.

    Columns of ``products`` (one row for each prodid) are added to the deduplicated lines, null for unknown
    ones. They are looked up before lines are brought together, so they cost no further move.
    """
    keys = ["custorderid", "prodid"]
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = lines.count() // TASK_LINES
    known = lines if products is None else lines.join(products, "prodid", "left")
    together = known.repartition(tasks, "custorderid") if tasks > usual else known.repartition("custorderid")
    about = [c for c in known.columns if c not in lines.columns]
    per_key = together.groupBy(*keys, *about).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("quantity").alias("nn"),
        F.min("quantity").alias("lo"),
        F.max("quantity").alias("hi"),
    )
    consistent = (F.col("nn") == 0) | ((F.col("nn") == F.col("n")) & (F.col("lo") == F.col("hi")))
    clean = per_key.where(consistent).select(*keys, F.col("lo").alias("quantity"), *about)
    conflict_keys = per_key.where(~consistent).select(*keys)
    conflicts = lines.join(conflict_keys, keys, "left_semi")
    return clean, conflicts


def dedupe_order_lines(t: Tables, conflicts_path: str) -> DataFrame:
    """Collapse repeated sales lines; write conflicting keys with all their rows to a table."""
    clean, conflicts = dedupe_lines(t["customerorderitem"])
    conflicts.write.mode("errorifexists").parquet(conflicts_path)
    return clean


def dedupe_order_lines_job(spark, folder: str) -> DataFrame:
    """Run ``dedupe_order_lines`` over a folder; conflicts go to a new shared work folder."""
    out = new_work_folder(spark, "dedupe_order_lines")
    return dedupe_order_lines(read_tables(spark, folder), f"{out}/conflicts.parquet")


DEDUPE_ORDER_LINES_SQL = """
SELECT custorderid, prodid, MIN(quantity) AS quantity FROM customerorderitem
GROUP BY custorderid, prodid
HAVING COUNT(quantity) = 0 OR (COUNT(quantity) = COUNT(*) AND MIN(quantity) = MAX(quantity))
"""


@F.pandas_udf(T.StringType())
def normal_text(s: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case; null stays null."""
    out = s.str.normalize("NFC").str.strip().str.lower()
    return out.where(s.notna(), None)


@folder_query
def duplicate_customer_candidates(t: Tables) -> DataFrame:
    """Customers sharing a normalised first name, last name and e-mail with another customer.

    Groups are sized with a partial aggregation (skew-safe), and only keys of groups of two
    or more are joined back to the customers.
    """
    keyed = (
        t["customer_account"]
        .where(
            F.col("custfname").isNotNull()
            & F.col("custlname").isNotNull()
            & F.col("custemail").isNotNull()
        )
        .select(
            "custid",
            normal_text("custfname").alias("f"),
            normal_text("custlname").alias("l"),
            normal_text("custemail").alias("e"),
        )
    )
    keyed = stored(keyed, "normal-names")
    groups = (
        keyed.groupBy("f", "l", "e")
        .agg(F.min("custid").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    out = keyed.join(groups, ["f", "l", "e"]).select("custid", "group_id", "group_size")
    return out.orderBy("group_id", "custid")


DUPLICATE_CUSTOMER_CANDIDATES_SQL = """
WITH k AS (
  SELECT custid, lower(trim(nfc_normalize(custfname))) AS f, lower(trim(nfc_normalize(custlname))) AS l,
         lower(trim(nfc_normalize(custemail))) AS e
  FROM customer_account
  WHERE custfname IS NOT NULL AND custlname IS NOT NULL AND custemail IS NOT NULL
)
SELECT custid, MIN(custid) OVER (PARTITION BY f, l, e) AS group_id,
       COUNT(*) OVER (PARTITION BY f, l, e) AS group_size
FROM k QUALIFY group_size >= 2
"""
