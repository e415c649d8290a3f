"""The 21 standard reports and three further analyses on the hand-made edge fixture, compared
row by row in order.

Order matters here: nulls sort as the largest value, ties fall back to the first column, and
the two monthly reports differ only in their ordering.
"""

import datetime as dt
import decimal

import pytest

from ledgerline.operators import procurement, products, sales
from tests.edge import edge_tables

N = None
GOLDEN = {
    products.product_units_sold: [("00001", "Prod1", 7), ("00002", "Prod2", 3), ("00003", "Prod3", 1)],
    products.product_revenue: [("00003", "Prod3", N), ("00001", "Prod1", 140.00), ("00002", "Prod2", 74.97)],
    sales.customer_days_to_pay: [
        ("00004", "Lee Park", N),
        ("00003", N, 30),
        ("00001", "Ana Ruiz", 15),
        ("00002", "Ana Ruiz", -2),
    ],
    procurement.supplier_delivery_time: [("00002", "Bolt", 20), ("00001", "Acme", 8), ("00003", "Crate", 3)],
    procurement.delivery_time_by_state: [("NY", 11), ("TX", 3)],
    products.product_margin: [
        ("00003", "Prod3", N),
        ("00001", "Prod1", 10.00),
        ("00002", "Prod2", 5.00),
        ("00010", "Prod10", -0.50),
    ],
    products.products_below_reorder: [("00010", "Prod10", 0, 29), ("00002", "Prod2", 9, 10)],
    sales.order_value_and_payment_delay: [(88.1, 14.5)],
    sales.regional_payment_delay: [("CA", N), (N, 30), ("NY", 15), ("TX", -2)],
    sales.monthly_revenue: [("2024-12", 100.00), ("2025-01", 330.50), ("2025-02", N), (N, 10.00)],
    sales.top_revenue_months: [("2025-02", N), ("2025-01", 330.50), ("2024-12", 100.00), (N, 10.00)],
    procurement.supplier_late_orders: [("00001", "Acme", 2), ("00002", "Bolt", 1)],
    procurement.supplier_spend: [("00002", "Bolt", 540.00), ("00001", "Acme", 300.01), ("00003", "Crate", 10.00)],
    procurement.supplier_reliability: [("00003", "Crate", 0), ("00001", "Acme", 1), ("00002", "Bolt", N)],
    procurement.employee_orders_placed: [("00001", "Ida Fox", 3), ("00002", N, 3)],
    procurement.employee_avg_order_amount: [("00002", N, 255), ("00001", "Ida Fox", 100.003333)],
    sales.avg_fulfillment_time: [(4,)],
    sales.orders_by_customer_state: [("NY", 2), ("CA", 1), ("TX", 1), (N, 1)],
    sales.customer_revenue: [
        ("00004", "Lee Park", N),
        ("00001", "Ana Ruiz", 300.50),
        ("00003", N, 80.00),
        ("00002", "Ana Ruiz", 50.00),
    ],
}
# Two further analyses, worked out by hand on the same fixture.
GOLDEN[sales.realised_margin_by_month] = [
    ("2024-12", 5, 0, 114.97, 79.97, 35.00, 100.00),
    # The line of product 00003 has no list price, so neither its value nor its cost counts.
    ("2025-01", 6, 1, 100.00, 50.00, 50.00, 330.50),
    ("2025-02", 0, 0, N, N, N, N),
    (N, 0, 0, N, N, N, 10.00),
]
GOLDEN[sales.customer_order_interval] = [
    ("00002", 1, "2025-01-31", "2025-01-31", N),
    ("00003", 1, "2025-01-10", "2025-01-10", N),
    ("00004", 1, "2025-02-01", "2025-02-01", N),
    ("00001", 2, "2024-12-30", "2025-01-15", 16.0),
]
# Dated orders span 2024-12-30 to 2025-02-01, 34 days; unknown stock or no sales give no cover.
GOLDEN[products.inventory_cover] = [
    ("00001", "Prod1", 10, 7, 7 / 34, 340 / 7, 0.7),
    ("00002", "Prod2", 9, 3, 3 / 34, 102.0, 1 / 3),
    ("00003", "Prod3", N, 1, 1 / 34, N, N),
    ("00010", "Prod10", 0, 0, 0.0, N, N),
]
# Two reports answer a second question with the same statement as an earlier one.
GOLDEN[sales.product_affinity_lift] = [("00001", "00002", 1, 1 / 3, 0.5, 1.0, 1.5)]
GOLDEN[sales.customer_lifetime_value] = [
    ("2024-12", 0, 1, 100.00, 100.0),
    ("2024-12", 1, 1, 300.50, 300.5),
    ("2024-12", 2, 1, 300.50, 300.5),
    ("2025-01", 0, 2, 130.00, 65.0),
    ("2025-01", 1, 2, 130.00, 65.0),
    ("2025-02", 0, 1, 0.00, 0.0),
]
GOLDEN[sales.slowest_paying_customers] = GOLDEN[sales.customer_days_to_pay]
GOLDEN[sales.payment_delay_by_state] = GOLDEN[sales.regional_payment_delay]

ONE_ROW_ON_EMPTY = {sales.order_value_and_payment_delay, sales.avg_fulfillment_time}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return edge_tables(spark, empty=True)


@pytest.mark.parametrize("report", list(GOLDEN), ids=lambda r: r.__name__)
def test_report_rows_in_order(edge, report):
    got = [tuple(_norm(v) for v in row) for row in report(edge).collect()]
    want = [tuple(_norm(v) for v in row) for row in GOLDEN[report]]
    assert got == want


@pytest.mark.parametrize("report", list(GOLDEN), ids=lambda r: r.__name__)
def test_report_on_empty_tables(empty, report):
    rows = report(empty).collect()
    if report in ONE_ROW_ON_EMPTY:
        assert len(rows) == 1 and all(v is None for v in rows[0])
    else:
        assert rows == []


def test_monthly_reports_differ_only_in_order(edge):
    by_month = sales.monthly_revenue(edge).collect()
    by_revenue = sales.top_revenue_months(edge).collect()
    assert sorted(map(tuple, by_month), key=str) == sorted(map(tuple, by_revenue), key=str)
    assert by_month != by_revenue
