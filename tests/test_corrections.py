"""Hand-worked cases for thresholds, price changes, finished reports and widened reads."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.model import TABLES
from ledgerline.operators import learn, procurement, sketches
from ledgerline.plans import reports
from ledgerline.sources import evolve
from tests.edge import edge_tables


def test_a_product_exactly_at_the_share_counts(spark):
    rows = [(i, 1 if i < 7 else 2) for i in range(100)]
    tables = {"customerorderitem": spark.createDataFrame(rows, "custorderid long, prodid long")}
    found = sketches.approx_heavy_hitter_products(tables, share=0.07).collect()
    assert {(r["prodid"], r["est_lines"]) for r in found} == {(1, 7), (2, 93)}


def test_price_changes_need_amounts_and_neighbouring_months(spark):
    day = dt.date
    orders = [
        (1, day(2025, 1, 5), Decimal(100), 1),
        (2, day(2025, 1, 9), None, 1),
        (3, day(2025, 2, 5), Decimal(120), 1),
        (4, day(2025, 6, 5), Decimal(150), 1),
    ]
    lines = [(1, 7, 10), (1, 7, 10), (2, 7, 10), (3, 7, 10), (4, 7, 10)]
    tables = {
        "supplierorder": spark.createDataFrame(
            orders, "suporderid long, supordersenddate date, suporderamount decimal(10,2), supplierid long"
        ),
        "supplierorderitem": spark.createDataFrame(lines, "suporderid long, prodid long, quantity int"),
    }
    found = procurement.supplier_price_drift(tables).collect()
    assert [(r["month"], r["amount_per_unit"], r["change_per_unit"]) for r in found] == [
        ("2025-01", 10.0, None),
        ("2025-02", 12.0, 2.0),
        ("2025-06", 15.0, None),
    ]


def test_outlying_deliveries_of_one_large_supplier(spark):
    # Supplier 1: eighteen orders of 2 days and two of 40; supplier 2 never varies.
    sent = dt.date(2025, 1, 1)
    days = [2] * 18 + [40] * 2
    orders = [(i, 1, sent, sent + dt.timedelta(d)) for i, d in enumerate(days)]
    orders += [(100 + i, 2, sent, sent + dt.timedelta(40)) for i in range(3)] + [(200, 1, sent, None)]
    schema = "suporderid long, supplierid long, supordersenddate date, suporderrecddate date"
    found = procurement.supplier_delivery_outliers({"supplierorder": spark.createDataFrame(orders, schema)}, z=2.0)
    assert [(r["suporderid"], r["delivery_days"], round(r["supplier_mean"], 6)) for r in found.collect()] == [
        (18, 40, 5.8),
        (19, 40, 5.8),
    ]


def test_finished_reports_outlive_their_tables_and_errors_stay_whole(spark, scratch, monkeypatch):
    tables = dict(edge_tables(spark).items())
    first = {r["key"]: r for r in reports.run_reports(tables, scratch).collect()}
    del tables["employee"]
    again = {r["key"]: r for r in reports.run_reports(tables, scratch).collect()}
    assert again == first and all(r["error"] is None for r in again.values())

    def failing(t):
        raise ValueError("x" * 5000)

    monkeypatch.setattr(reports, "REPORTS", (("failing", failing),))
    assert reports.run_reports(tables, scratch).first()["error"] == "ValueError: " + "x" * 5000


def test_a_misnamed_column_fails_by_name(spark, scratch):
    names = [c.name for c in TABLES["supplier_account"].columns if c.name not in ("region", "suppliername")]
    spark.range(1).selectExpr("id AS supplierid", *(f"'x' AS {n}" for n in names[1:]), "'x' AS name").write.parquet(
        f"{scratch}/suppliers"
    )
    with pytest.raises(ValueError, match="suppliername"):
        evolve.read_supplier_accounts(spark, f"{scratch}/suppliers")


def test_orders_after_the_day_do_not_count(spark):
    found = {r["custid"]: r for r in learn.rfm(edge_tables(spark), "2025-01-10").collect()}
    assert found["00001"]["recency_days"] == 11 and found["00001"]["frequency"] == 1
    assert found["00001"]["monetary"] == 100 and found["00003"]["monetary"] == 0
    assert "00002" not in found


def test_buyers_with_their_late_share_and_main_suppliers(spark):
    found = [tuple(r) for r in procurement.buyer_late_delivery_share(edge_tables(spark)).collect()]
    assert found == [
        ("00001", "Ida Fox", 3, 2, 2 / 3, ["00001"]),
        ("00002", None, 3, 1, 1 / 3, ["00003", "00002"]),
    ]
