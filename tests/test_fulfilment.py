"""Hand-worked cases for the sales fact table, backlog allocation, stock history and receivables.

All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.model import frames_from_rows
from ledgerline.operators import fulfilment, quality, sales


def day(month, d):
    return dt.date(2025, month, d)


@pytest.fixture(scope="module")
def tables(spark):
    def order(i, received, shipped, paid, amount, customer):
        return {
            "custorderid": i,
            "custorderrecddate": received,
            "custordershipdate": shipped,
            "custorderpaymentrecd": paid,
            "custorderpayment": amount and Decimal(amount),
            "custid": customer,
        }

    orders = [
        order(1, day(1, 5), None, day(2, 1), "10.00", 1),
        order(1, day(1, 5), None, day(2, 1), "10.00", 1),
        order(2, day(1, 5), None, None, "20.00", 9),
        order(3, None, None, day(1, 1), "99.00", None),
        order(4, day(4, 1), day(4, 3), day(3, 30), "5.00", 1),
        order(5, day(4, 2), None, None, None, 1),
    ]
    lines = [(1, 1, 4), (1, 1, 4), (2, 1, 5), (3, 1, 2), (5, 1, 3), (4, 1, 7), (4, 2, None), (2, 2, 1), (2, 2, 2), (5, 8, 6), (5, 2, 0), (7, 2, 3)]
    return frames_from_rows(
        spark,
        {
            "customer_account": [{"custid": 1, "custstate": "ny "}],
            "customerorder": orders,
            "customerorderitem": [dict(zip(("custorderid", "prodid", "quantity"), x)) for x in lines],
            "product": [
                {"prodid": 1, "prodonhand": 10, "prodlistprice": Decimal(3), "prodcostprice": Decimal(1), "supplierid": 1},
                {"prodid": 2, "prodonhand": None, "prodlistprice": Decimal(2), "supplierid": 5},
            ],
            "supplier_account": [{"supplierid": 1, "region": "Asia"}],
            "supplierorder": [{"suporderid": 1, "suporderrecddate": day(4, 3)}, {"suporderid": 2, "suporderrecddate": day(5, 1)}, {"suporderid": 3}],
            "supplierorderitem": [
                {"suporderid": 1, "prodid": 1, "quantity": 2},
                {"suporderid": 1, "prodid": 1, "quantity": 2},
                {"suporderid": 2, "prodid": 1, "quantity": 6},
                {"suporderid": 3, "prodid": 1, "quantity": 50},
            ],
        },
    )


def test_stock_goes_to_the_oldest_orders(spark, tables, scratch):
    found = fulfilment.allocate_stock_to_backlog(tables, f"{scratch}/conflicts")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 4, 4, 0),
        (2, 1, 5, 5, 0),
        (3, 1, 2, 0, 2),
        (5, 1, 3, 1, 2),
        (5, 8, 6, 0, 6),
    ]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/conflicts").collect()) == [(2, 2, 1), (2, 2, 2)]


def test_past_stock_follows_from_current_stock(tables):
    assert [tuple(r) for r in fulfilment.stock_history(tables).collect()] == [
        (1, day(4, 3), 2, 7, 4),
        (1, day(5, 1), 6, 0, 10),
        (2, day(4, 3), 0, 0, None),
    ]


def test_facts_keep_lines_of_unknown_orders_and_products(spark, tables, scratch):
    found = {(r["custorderid"], r["prodid"]): tuple(r)[2:] for r in fulfilment.build_sales_fact(tables, scratch).collect()}
    assert len(found) == 9 and (2, 2) not in found
    assert found[1, 1] == (4, "2025-01", 1, "ny", 1, "Asia", Decimal("12.00"), Decimal("8.00"))
    assert found[2, 1] == (5, "2025-01", 9, None, 1, "Asia", Decimal("15.00"), Decimal("10.00"))
    assert found[5, 8] == (6, "2025-04", 1, "ny", None, None, None, None)
    assert found[7, 2] == (3, None, None, None, 5, None, Decimal("6.00"), None)
    assert spark.read.parquet(f"{scratch}/conflicts").count() == 2


def test_receivables_roll_forward_over_quiet_months(tables):
    assert [(r["month"], *(float(x) for x in tuple(r)[1:])) for r in sales.receivables_by_month(tables).collect()] == [
        ("2025-01", 0, 30, 0, 30),
        ("2025-02", 30, 0, 10, 20),
        ("2025-03", 20, 0, 5, 15),
        ("2025-04", 15, 5, 0, 20),
    ]
    assert sales.receivables_by_month({"customerorder": tables["customerorder"].limit(0)}).collect() == []


def test_orders_join_clean_lines_without_moving_them_again(tables, monkeypatch):
    def plan():
        clean, _ = quality.dedupe_lines(tables["customerorderitem"])
        orders = sales.distinct_orders(tables["customerorder"]).hint("merge")
        return clean.join(orders, "custorderid")._jdf.queryExecution().executedPlan().toString()

    assert plan().count("Exchange hashpartitioning") == 2  # one for each table
    monkeypatch.setattr(quality, "TASK_LINES", 1)
    assert ", 12), REPARTITION_BY_NUM" in plan()  # twelve lines, twelve tasks
