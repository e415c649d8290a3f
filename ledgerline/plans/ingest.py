"""Validated loading: checked appends and the clean/quarantine split of raw tables.

Plain Parquet has no transactions, so a batch is validated in full before anything is
written, and a refused batch leaves the stored table exactly as it was. The batch is
materialised with a reliable checkpoint first, so the rows checked are the rows written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import SPECS, TABLES, Tables, conform, read_tables, table_path
from ledgerline.session import new_work_folder, shared_folder, spread


class ConstraintViolation(ValueError):
    """A batch breaks a declared rule; the message names the first rule broken."""


def append_checked(
    spark: SparkSession, batch: DataFrame, stored_path: str, customers: DataFrame
) -> DataFrame:
    """Append a batch of sales orders to the table at ``stored_path`` only if all of it is valid.

    Rules, checked in order: no null custorderid; no custorderid twice in the batch (exact
    repeats included); no custorderid already stored; every non-null custid is a known
    customer. Columns are matched by name. Returns the stored table read back.
    """
    spec = TABLES["customerorder"]
    raw = spark.read.parquet(stored_path)
    key_type = raw.schema["custorderid"].dataType.simpleString()
    stored = conform(raw, spec, key_type)
    shared_folder(spark)  # the folder that reliable checkpoints go to
    b = conform(batch, spec, key_type).checkpoint(eager=True)
    checks = [
        ("custorderid is null in the batch", b.where(F.col("custorderid").isNull())),
        (
            "custorderid repeats within the batch",
            b.groupBy("custorderid").count().where(F.col("count") > 1),
        ),
        (
            "custorderid is already stored",
            b.select("custorderid").join(stored.select("custorderid"), "custorderid", "left_semi"),
        ),
        (
            "custid matches no customer_account row",
            b.where(F.col("custid").isNotNull())
            .select("custid")
            .join(customers.select("custid"), "custid", "left_anti"),
        ),
    ]
    for rule, violations in checks:
        if not violations.isEmpty():
            raise ConstraintViolation(rule)
    b.write.mode("append").parquet(stored_path)
    return conform(spark.read.parquet(stored_path), spec, key_type)


def _reasons(df: DataFrame, spec, clean_parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``, the list of broken rules, to the collapsed rows of one table."""
    flags = []
    for k in spec.key:
        flags.append(F.when(F.col(k).isNull(), F.lit(f"null key {k}")))
    dup_keys = (
        df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*spec.key, F.lit(True).alias("_dup"))
    )
    out = df.join(dup_keys, list(spec.key), "left")
    flags.append(F.when(F.col("_dup"), F.lit("duplicate key")))
    for c in spec.columns:
        if c.required and c.name not in spec.key:
            flags.append(F.when(F.col(c.name).isNull(), F.lit(f"null {c.name}")))
    for c in spec.text_limits():
        v = F.rtrim(F.col(c.name)) if c.trim_before_length else F.col(c.name)
        flags.append(F.when(F.char_length(v) > c.max_length, F.lit(f"too long {c.name}")))
    for i, ref in enumerate(spec.references):
        parent = clean_parents[ref.parent].select(
            F.col(ref.parent_column).alias(ref.column), F.lit(True).alias(f"_ok{i}")
        )
        if ref.parent == spec.name:  # the table itself may still hold repeated keys
            parent = parent.dropDuplicates([ref.column])
        out = out.join(parent, ref.column, "left")
        flags.append(
            F.when(F.col(ref.column).isNotNull() & F.col(f"_ok{i}").isNull(), F.lit(f"orphan {ref.column}"))
        )
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return out.withColumn("reasons", reasons).select(*spec.column_names, "reasons")


def _settle_self_references(df: DataFrame, spec) -> DataFrame:
    """Quarantine rows whose self-reference points at a quarantined or absent row, to a fixpoint."""
    refs = [r for r in spec.references if r.parent == spec.name]
    if refs:
        shared_folder(df.sparkSession)  # the folder that reliable checkpoints go to
    current = df
    for ref in refs:
        n_flagged = current.where(F.size("reasons") > 0).count()
        while True:
            clean_keys = current.where(F.size("reasons") == 0).select(
                F.col(ref.parent_column).alias(ref.column), F.lit(True).alias("_ok")
            ).dropDuplicates([ref.column])
            marked = current.join(clean_keys, ref.column, "left").withColumn(
                "reasons",
                F.when(
                    (F.size("reasons") == 0) & F.col(ref.column).isNotNull() & F.col("_ok").isNull(),
                    F.array(F.lit(f"orphan {ref.column}")),
                ).otherwise(F.col("reasons")),
            ).drop("_ok").checkpoint(eager=True)
            n_marked = marked.where(F.size("reasons") > 0).count()
            current = marked
            if n_marked == n_flagged:
                break
            n_flagged = n_marked
    return current


def ingest_and_validate(tables: Tables, out_dir: str) -> DataFrame:
    """Split each table into clean rows and quarantined rows (with reasons) and write both.

    Exact repeats collapse first. Tables are settled parents first; a child's references
    are checked against its parents' clean tables as written, so lines of a quarantined
    order are quarantined too. Clean tables go to ``<out_dir>/clean/<table>.parquet``,
    quarantined rows to ``<out_dir>/quarantine/<table>.parquet``.
    """
    spark = None
    clean: dict[str, DataFrame] = {}
    report = []
    for spec in SPECS:
        raw = tables[spec.name]
        spark = raw.sparkSession
        collapsed = spread(raw, raw.count(), *spec.key).distinct()
        self_refs = [r for r in spec.references if r.parent == spec.name]
        parents = dict(clean)
        if self_refs:
            # Self-references are first checked against all rows, then settled to a fixpoint.
            parents[spec.name] = collapsed
        flagged = _reasons(collapsed, spec, parents)
        if self_refs:
            flagged = _settle_self_references(flagged, spec)
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        clean_path = table_path(f"{out_dir}/clean", spec.name)
        flagged.where(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(clean_path)
        flagged.where(F.size("reasons") > 0).withColumn(
            "reason", F.array_join("reasons", "; ")
        ).drop("reasons").write.mode("errorifexists").parquet(table_path(f"{out_dir}/quarantine", spec.name))
        flagged.unpersist()
        clean[spec.name] = spark.read.parquet(clean_path)
        quarantined = spark.read.parquet(table_path(f"{out_dir}/quarantine", spec.name))
        for measure, df in (("n_read", raw), ("n_clean", clean[spec.name]), ("n_quarantined", quarantined)):
            report.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(spec.name).alias("table_name"), F.lit(measure).alias("measure"), "n"
                )
            )
    counts = reduce(DataFrame.unionByName, report).groupBy("table_name").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in ("n_read", "n_clean", "n_quarantined")]
    )
    return counts


def ingest_and_validate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the tables stored in ``folder`` into a new shared output folder."""
    return ingest_and_validate(read_tables(spark, folder), new_work_folder(spark, "ingest"))
