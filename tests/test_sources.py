"""Sources and table operations: key ranges that read every row once, widened reads after an
added column, typed loading, free-form SQL, and a generated dataset written and read back."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.model import TABLES, read_tables, table_path
from ledgerline.operators import products
from ledgerline.plans import dataset, sql
from ledgerline.sources import evolve, files, jdbc


@pytest.mark.parametrize("lo,hi,n_ranges", [(1, 100, 1), (1, 100, 3), (1, 100, 7), (5, 9, 50), (0, 0, 4)])
def test_key_ranges_cover_every_key_once(spark, lo, hi, n_ranges):
    # Keys below, inside and above [lo, hi], repeated keys and a null key.
    keys = [(k,) for k in list(range(lo - 3, hi + 4)) + [lo, hi, -1000, 10**12, None]]
    df = spark.createDataFrame(keys, "k bigint")
    predicates = jdbc.key_range_predicates("k", lo, hi, n_ranges)
    assert len(predicates) <= n_ranges + 1
    hits = df.select(
        "k", sum(F.expr(f"CASE WHEN {p} THEN 1 ELSE 0 END") for p in predicates).alias("n")
    )
    assert hits.where("n != 1").count() == 0
    pieces = [df.where(p) for p in predicates]
    union = pieces[0]
    for piece in pieces[1:]:
        union = union.unionByName(piece)
    assert sorted(map(tuple, union.collect()), key=repr) == sorted(keys, key=repr)


def test_older_files_read_null_in_an_added_column(spark, scratch, sf001):
    path = table_path(scratch, "supplier_account")
    suppliers = read_tables(spark, sf001)["supplier_account"]
    old = suppliers.where(F.col("supplierid") <= 40)
    old.drop("region").write.parquet(path)
    suppliers.where(F.col("supplierid") > 40).write.mode("append").parquet(path)
    got = evolve.read_supplier_accounts(spark, path)
    assert got.columns == TABLES["supplier_account"].column_names
    assert got.count() == suppliers.count()
    assert got.where((F.col("supplierid") <= 40) & F.col("region").isNotNull()).count() == 0
    newer = got.where(F.col("supplierid") > 40).select("supplierid", "region")
    assert sorted(map(tuple, newer.collect())) == sorted(
        map(tuple, suppliers.where(F.col("supplierid") > 40).select("supplierid", "region").collect())
    )


def test_loading_reports_every_table(spark, sf001):
    tables, report = files.load_tables(spark, sf001)
    counts = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in report.collect()}
    assert set(counts) == set(TABLES)
    for name, spec in TABLES.items():
        assert counts[name] == (tables[name].count(), len(spec.columns))
    assert spark.table("product").count() == counts["product"][0]


def test_sql_runs_over_the_loaded_tables(spark, sf001):
    tables = read_tables(spark, sf001)
    got = sql.run_sql(tables, "SELECT prodid, prodname FROM product WHERE prodonhand < prodreorder")
    want = products.products_below_reorder(tables).select("prodid", "prodname")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_added_catalog_column_reads_null_for_older_rows(spark, scratch):
    location = os.path.join(scratch, "suppliers")
    spark.createDataFrame([(1, "Acme")], "supplierid bigint, suppliername string").write.parquet(location)
    spark.sql(f"CREATE TABLE suppliers_evolving (supplierid bigint, suppliername string) USING parquet LOCATION '{location}'")
    try:
        evolve.add_column(spark, "suppliers_evolving", "region", "string")
        spark.sql("INSERT INTO suppliers_evolving VALUES (2, 'Bolt', 'Asia')")
        rows = sorted(map(tuple, spark.table("suppliers_evolving").collect()))
        assert rows == [(1, "Acme", None), (2, "Bolt", "Asia")]
    finally:
        spark.sql("DROP TABLE IF EXISTS suppliers_evolving")
