"""Each audit finds a planted fault, a refused append writes nothing, a failing report does not
stop the batch, and validated loading quarantines exactly the broken rows."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.model import SchemaMismatch, TABLES, read_tables, table_path
from ledgerline.operators import quality
from ledgerline.plans import ingest, reports
from tests.edge import edge_tables

AUDITS = (
    quality.audit_primary_keys,
    quality.audit_foreign_keys,
    quality.audit_not_null,
    quality.audit_column_types,
)


@pytest.mark.parametrize("audit", AUDITS, ids=lambda a: a.__name__)
def test_clean_fixture_passes_every_audit(spark, audit):
    assert audit(edge_tables(spark)).collect() == []


def test_repeated_line_key_is_found(spark):
    t = edge_tables(spark, {"customerorderitem": [{"custorderid": "00001", "prodid": "00001", "quantity": 9}]})
    rows = [tuple(r) for r in quality.audit_primary_keys(t).collect()]
    assert rows == [("customerorderitem", "00001", "00001", 2)]


def test_orphan_references_are_found_and_null_references_are_not(spark):
    t = edge_tables(
        spark,
        {
            "customerorder": [{"custorderid": "00007", "custid": "00099"}],
            "employee": [{"empid": "00004", "empfname": "Eve", "supervisorid": "00099"}],
        },
    )
    rows = sorted(tuple(r) for r in quality.audit_foreign_keys(t).collect())
    assert rows == [
        ("customerorder", "custid", "00007", None, "00099"),
        ("employee", "supervisorid", "00004", None, "00099"),
    ]


def test_null_quantity_is_counted(spark):
    t = edge_tables(spark, {"customerorderitem": [{"custorderid": "00002", "prodid": "00002", "quantity": None}]})
    rows = [tuple(r) for r in quality.audit_not_null(t).collect()]
    assert rows == [("customerorderitem", "quantity", 1)]


def test_overlong_state_is_found_and_trailing_blanks_are_not(spark):
    t = edge_tables(
        spark,
        {
            "customer_account": [
                {"custid": "00006", "custstate": "NYC"},
                {"custid": "00007", "custstate": "TX  "},
            ]
        },
    )
    rows = [tuple(r) for r in quality.audit_column_types(t).collect()]
    assert rows == [("customer_account", "00006", "custstate", "length", "NYC")]


def test_quality_summary_counts_each_planted_fault(spark):
    t = edge_tables(
        spark,
        {
            "customerorderitem": [
                {"custorderid": "00001", "prodid": "00001", "quantity": 9},
                {"custorderid": "00002", "prodid": "00002", "quantity": None},
            ],
            "customer_account": [{"custid": "00006", "custstate": "NYC"}],
        },
    )
    found = {
        (r["table_name"], r["check"]): r["n_violations"]
        for r in quality.data_quality_summary(t).collect()
        if r["n_violations"]
    }
    assert found == {
        # Both rows holding the repeated key count.
        ("customerorderitem", "duplicate_key"): 2,
        ("customerorderitem", "null_required"): 1,
        ("customer_account", "too_long"): 1,
    }


def _stored_orders(spark, folder):
    path = os.path.join(folder, "customerorder")
    edge_tables(spark)["customerorder"].write.parquet(path)
    return path


def test_refused_append_leaves_the_table_unchanged(spark, scratch):
    t = edge_tables(spark)
    path = _stored_orders(spark, scratch)
    before = sorted(map(tuple, spark.read.parquet(path).collect()))
    batch = spark.createDataFrame(
        [("00001", "00002")], "custorderid string, custid string"
    ).select("custorderid", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["customerorder"].schema("string").fields[1:5]], "custid")
    with pytest.raises(ingest.ConstraintViolation, match="already stored"):
        ingest.append_checked(spark, batch, path, t["customer_account"])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == before


@pytest.mark.parametrize(
    "rows,rule",
    [
        ([("00009", "00001"), ("00009", "00002")], "repeats within the batch"),
        ([("00009", "00099")], "matches no customer"),
        ([(None, "00001")], "is null"),
    ],
)
def test_each_append_rule_refuses(spark, scratch, rows, rule):
    t = edge_tables(spark)
    path = _stored_orders(spark, scratch)
    batch = spark.createDataFrame(rows, "custorderid string, custid string")
    for f in TABLES["customerorder"].schema("string").fields[1:5]:
        batch = batch.withColumn(f.name, F.lit(None).cast(f.dataType))
    with pytest.raises(ingest.ConstraintViolation, match=rule):
        ingest.append_checked(spark, batch, path, t["customer_account"])
    assert spark.read.parquet(path).count() == 6


def test_valid_append_adds_rows_by_column_name(spark, scratch):
    t = edge_tables(spark)
    path = _stored_orders(spark, scratch)
    batch = spark.createDataFrame([("00002", "00009")], "custid string, custorderid string")
    for f in TABLES["customerorder"].schema("string").fields[1:5]:
        batch = batch.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = ingest.append_checked(spark, batch, path, t["customer_account"])
    assert out.count() == 7
    assert out.where("custorderid = '00009'").select("custid").first()[0] == "00002"


def test_failing_report_does_not_stop_the_batch(spark, scratch):
    t = edge_tables(spark).without("employee")
    status = {r["key"]: r for r in reports.run_reports(t, scratch).collect()}
    assert len(status) == 21
    failed = {k for k, r in status.items() if r["status"] == "error"}
    assert failed == {"employee_orders_placed", "employee_avg_order_amount"}
    assert all(r["status"] == "ok" and r["n_rows"] > 0 for k, r in status.items() if k not in failed)
    assert "employee" in status["employee_orders_placed"]["error"]


def test_batch_reuses_finished_results(spark, scratch):
    t = edge_tables(spark)
    reports.run_reports(t, scratch)
    marker = os.path.join(scratch, "product_margin", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    again = {r["key"]: r["status"] for r in reports.run_reports(t, scratch).collect()}
    assert os.path.getmtime(marker) == stamp
    assert set(again.values()) == {"ok"}


def test_validated_loading_quarantines_broken_rows(spark, scratch):
    t = edge_tables(
        spark,
        {
            "customerorder": [{"custorderid": "00007", "custid": "00099"}],
            "customerorderitem": [
                {"custorderid": "00007", "prodid": "00001", "quantity": 1},
                {"custorderid": "00002", "prodid": "00002", "quantity": None},
            ],
            "employee": [
                {"empid": "00004", "supervisorid": "00099"},
                {"empid": "00005", "supervisorid": "00004"},
            ],
        },
    )
    counts = {r["table_name"]: (r["n_read"], r["n_clean"], r["n_quarantined"]) for r in ingest.ingest_and_validate(t, scratch).collect()}
    assert counts["customerorder"] == (7, 6, 1)
    # The line of the quarantined order and the line without a quantity are both held back.
    assert counts["customerorderitem"] == (6, 4, 2)
    # An employee whose supervisor is quarantined is quarantined as well.
    assert counts["employee"] == (5, 3, 2)
    reasons = {
        r["custorderid"]: r["reason"]
        for r in spark.read.parquet(table_path(f"{scratch}/quarantine", "customerorderitem")).collect()
    }
    assert reasons == {"00007": "orphan custorderid", "00002": "null quantity"}


def test_loading_refuses_a_differently_typed_column(spark, scratch):
    for name, df in edge_tables(spark).items():
        if name == "product":
            df = df.withColumn("prodonhand", F.col("prodonhand").cast("string"))
        df.write.parquet(table_path(scratch, name))
    tables = read_tables(spark, scratch, key_type="string")
    assert tables["customerorder"].count() == 6
    with pytest.raises(SchemaMismatch, match="prodonhand"):
        tables["product"]


def test_batch_refresh_recomputes_finished_results(spark, scratch):
    t = edge_tables(spark)
    reports.run_reports(t, scratch)
    marker = os.path.join(scratch, "product_margin", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    status = {r["key"]: r["status"] for r in reports.run_reports(t, scratch, refresh=True).collect()}
    assert os.path.getmtime(marker) > stamp
    assert set(status.values()) == {"ok"}


def test_duplicate_customers_match_on_normalised_name_and_email(spark):
    import unicodedata

    # Made-up customers: composed and decomposed accents, padding, case, inner spacing, nulls.
    rows = [
        ("00101", "Jos\u00e9", "N\u00fa\u00f1ez", "jose@example.com"),
        ("00102", "Jose\u0301", " NU\u0301N\u0303EZ ", " JOSE@EXAMPLE.COM"),
        ("00103", "Jos\u00e9", "N\u00fa\u00f1ez", "jose@example.org"),
        ("00104", "Ann", "Lee", "ann@example.com"),
        ("00105", "ann ", "lee", "Ann@Example.com"),
        ("00106", "An n", "Lee", "ann@example.com"),
        ("00107", None, "Lee", "ann@example.com"),
        ("00108", "Zoe", "Ray", "zoe@example.com"),
    ]
    t = edge_tables(
        spark,
        {"customer_account": [{"custid": c, "custfname": f, "custlname": l, "custemail": e} for c, f, l, e in rows]},
    )
    got = sorted(tuple(r) for r in quality.duplicate_customer_candidates(t).collect())

    def norm(s):
        return unicodedata.normalize("NFC", s).strip().lower()

    groups = {}
    for c, f, l, e in rows:
        if f is not None and l is not None and e is not None:
            groups.setdefault((norm(f), norm(l), norm(e)), []).append(c)
    want = sorted((c, min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g)
    assert want == [("00101", "00101", 2), ("00102", "00101", 2), ("00104", "00104", 2), ("00105", "00104", 2)]
    assert got == want
