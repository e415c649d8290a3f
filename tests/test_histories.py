"""Hand-worked cases for unpaid shares, names, contacts, origin of goods, subtotals, restocking and stored histories.

All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.model import frames_from_rows
from ledgerline.operators import contacts, fulfilment, matching, payments, restock
from ledgerline.plans import prices, refresh


def day(month, d):
    return dt.date(2025, month, d)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_open_orders_count_as_unpaid_so_far(spark):
    order = lambda i, c, received, paid: {"custorderid": i, "custid": c, "custorderrecddate": received, "custorderpaymentrecd": paid}
    orders = [
        order(1, 1, day(1, 1), day(1, 3)),
        order(1, 1, day(1, 1), day(1, 3)),
        order(2, 2, day(1, 1), day(1, 3)),
        order(3, 1, day(1, 10), day(1, 15)),
        order(4, 1, day(1, 27), None),  # open for four days
        order(5, 1, day(1, 1), day(2, 9)),  # paid after the date: open for thirty days
        order(6, 3, day(1, 5), day(1, 4)),
        order(7, 9, day(1, 5), day(1, 6)),
        order(8, 1, None, day(1, 6)),
        order(9, 1, day(2, 1), day(2, 1)),
    ]
    customers = [{"custid": 1, "custstate": "NY "}, {"custid": 2, "custstate": "NY"}, {"custid": 3}]
    t = frames_from_rows(spark, {"customerorder": orders, "customer_account": customers})
    assert [tuple(r) for r in payments.payment_survival_curve(t, as_of=day(1, 31)).collect()] == [
        (None, -1, 1, 1, 0.0),
        ("NY", 2, 5, 2, pytest.approx(0.6)),
        ("NY", 5, 2, 1, pytest.approx(0.3)),
    ]


def one_slip(a, b):
    """Whether b is a, or a with one character added, missing, replaced or swapped with the next."""
    letters = set(b)
    near = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    near |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return b in near | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_names_one_slip_apart_are_paired(spark):
    accounts = [
        (1, "José", "Núñez", " 12345-6789"),
        (2, "JOSE", " Nunez ", "12345"),
        (3, "Jose", "Nunze", "12345"),
        (4, "Jose", "Nunez", "54321"),
        (5, "Jo", "se Nunez", "12345"),
        (6, " ", "Nunez", "12345"),
        (7, "Jose", None, "12345"),
        (8, "José", "Nu\tnez", "12345"),
    ]
    make = lambda found: frames_from_rows(
        spark, {"customer_account": [dict(zip(("custid", "custfname", "custlname", "custzip"), a, strict=True)) for a in found]}
    )
    assert rows(matching.similar_customer_accounts(make(accounts))) == [
        (1, 2, True), (1, 3, False), (1, 5, False), (1, 8, False), (2, 3, False), (2, 5, False), (2, 8, False),
    ]

    r = random.Random(4)
    accounts = [(i, "".join(r.choices("ab", k=r.randint(1, 4))), "".join(r.choices("abc", k=2)), "1") for i in range(250)]
    names = {i: f"{first} {last}" for i, first, last, _ in accounts}
    want = [(a, b, names[a] == names[b]) for a in names for b in names if a < b and one_slip(names[a], names[b])]
    assert rows(matching.similar_customer_accounts(make(accounts))) == sorted(want, key=repr)


def test_goods_come_from_the_last_earlier_delivery(spark):
    t = frames_from_rows(
        spark,
        {
            "customerorder": [{"custorderid": i, "custordershipdate": d} for i, d in ((1, day(3, 2)), (2, day(3, 3)), (2, day(3, 3)), (3, None), (4, day(3, 1)))],
            "customerorderitem": [{"custorderid": o, "prodid": p} for o, p in ((1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (2, 2))],
            "supplierorder": [
                {"suporderid": i, "supplierid": s, "suporderrecddate": d}
                for i, s, d in ((1, 7, day(3, 1)), (2, 8, day(3, 2)), (3, None, day(3, 2)), (4, 9, None))
            ],
            "supplierorderitem": [{"suporderid": o, "prodid": 1, "quantity": 0} for o in (1, 2, 3, 3, 4)],
        },
    )
    assert rows(fulfilment.last_purchase_before_sale(t)) == [
        (1, 1, day(3, 2), 1, 7, day(3, 1), 1),
        (2, 1, day(3, 3), 3, None, day(3, 2), 1),
        (2, 2, day(3, 3), None, None, None, None),
        (3, 1, None, None, None, None, None),
        (4, 1, day(3, 1), None, None, None, None),
        (5, 1, None, None, None, None, None),
    ]


def sales(spark, orders, lines):
    return frames_from_rows(
        spark,
        {
            "customer_account": [{"custid": 1, "custstate": "NY "}],
            "customerorder": [{"custorderid": i, "custorderrecddate": d, "custid": 1} for i, d in orders for _ in (1, 2)],
            "customerorderitem": [{"custorderid": o, "prodid": p, "quantity": q} for o, p, q in lines],
            "product": [{"prodid": p, "prodlistprice": Decimal(p), "prodcostprice": Decimal(1), "supplierid": p} for p in (1, 2)],
            "supplier_account": [{"supplierid": 1, "region": "Asia"}, {"supplierid": 2, "region": "Europe"}],
        },
    )


def test_subtotals_count_an_order_once(spark):
    t = sales(spark, [(1, day(1, 1)), (2, day(2, 1))], [(1, 1, 2), (1, 2, 3), (1, 2, 3), (2, 1, None), (8, 5, 4), (8, 1, 1), (8, 1, 2)])
    found = {tuple(r)[:6]: (r["n_orders"], r["units"], r["list_value"]) for r in fulfilment.sales_cube(t).collect()}
    assert found[None, None, None, True, True, True] == (3, 9, Decimal(8))
    assert found[None, None, None, True, True, False] == (1, 4, None)
    assert found["2025-01", "NY", None, False, False, True] == (1, 5, Decimal(8))
    assert found["2025-01", None, "Europe", False, True, False] == (1, 3, Decimal(6))
    assert found[None, None, "Asia", True, True, False] == (2, 2, Decimal(2))
    assert found["2025-02", "NY", "Asia", False, False, False] == (1, None, None)
    assert found[None, None, None, False, False, False] == (1, 4, None)
    assert len(found) == 4 + 3 + 4 + 3 + 3 + 2 + 3 + 1
    assert fulfilment.sales_cube(sales(spark, [], [])).count() == 0


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_cube_brings_lines_and_orders_together_once(spark):
    t = sales(spark, [(1, day(1, 1))], [(1, 1, 2), (1, 2, 3)])
    assert plan(fulfilment.sales_cube(t)).count("Exchange hashpartitioning(custorderid") == 2  # one for each table


def test_changed_orders_are_found_in_one_comparison_of_each_table(spark):
    t = sales(spark, [(1, day(1, 1))], [(1, 1, 2), (1, 1, 2), (2, 1, None)])
    more = sales(spark, [(1, day(1, 1))], [(1, 1, 2), (2, 1, None), (2, 1, 1), (3, 1, 1)])
    changed = refresh.changed_orders(t, more)
    assert plan(changed).count("Exchange hashpartitioning") <= 3  # one for each table, one for the ids
    assert rows(changed) == rows(refresh.changed_orders(more, t)) == [(2,), (3,)]


def test_a_refresh_rewrites_only_the_months_that_changed(spark, scratch):
    lines = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (9, 1, 9)]
    before = sales(spark, [(1, day(1, 1)), (2, day(2, 1)), (3, day(3, 1))], lines)
    refresh.store_sales_fact(before, scratch)
    files = lambda: set(Path(scratch, "facts").rglob("*.parquet"))
    old = files()

    # The only order of February moves to March, and the unknown order arrives.
    now = sales(spark, [(1, day(1, 1)), (2, day(3, 2)), (3, day(3, 1)), (9, day(4, 1))], lines)
    changed = refresh.changed_orders(before, now)
    assert rows(changed) == [(2,), (9,)]
    found = refresh.refresh_sales_fact(now, changed, scratch)
    assert rows(found) == rows(fulfilment.build_sales_fact(now, f"{scratch}/whole"))
    assert [r["order_month"] for r in found.orderBy("custorderid").collect()] == ["2025-01", "2025-03", "2025-03", "2025-04"]
    assert old < files() and {f.parts[-3] for f in files() - old} == {"order_month=2025-03", "order_month=2025-04"}

    # A refresh that broke off before its versions were recorded changes nothing, and neither does an empty one.
    stray = spark.read.parquet(f"{scratch}/facts").withColumn("version", F.lit("broken-off"))
    stray.write.mode("append").partitionBy("order_month", "version").parquet(f"{scratch}/facts")
    assert rows(refresh.refresh_sales_fact(now, changed.limit(0), scratch)) == rows(found)
    assert rows(refresh.refresh_sales_fact(before, changed, scratch)) == rows(fulfilment.build_sales_fact(before, f"{scratch}/first"))


def test_facts_are_stored_by_the_tasks_that_joined_them(spark, scratch):
    t = sales(spark, [(i, day(1, 1)) for i in range(40)], [(i, 1, i) for i in range(40)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh.store_sales_fact(t, scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(Path(scratch, "facts", "order_month=2025-01").rglob("*.parquet"))) > 1  # moved by month, they would share a file
    assert refresh.read_sales_fact(spark, scratch).count() == 40


def test_prices_have_a_period_for_each_unbroken_spell(spark, scratch):
    def export(month, found):
        items = [{"prodid": p, "prodlistprice": a and Decimal(a), "prodcostprice": b and Decimal(b)} for p, a, b in found]
        prices.apply_prices(frames_from_rows(spark, {"product": items})["product"], day(month, 1), scratch)
        return rows(prices.price_history(spark, scratch))

    assert prices.price_history(spark, scratch).count() == 0
    export(1, [(1, 5, 3), (2, None, 3), (3, 7, 7), (4, 1, 1)])
    export(2, [(1, 6, 3), (2, None, 3), (4, 1, None), (5, 2, 2)])
    found = export(3, [(1, 5, 3), (2, None, 3), (3, 7, 7), (4, 1, None), (5, 2, 2)])
    assert found == [
        (1, day(1, 1), day(2, 1), 5, 3),
        (1, day(2, 1), day(3, 1), 6, 3),
        (1, day(3, 1), None, 5, 3),
        (2, day(1, 1), None, None, 3),
        (3, day(1, 1), day(2, 1), 7, 7),
        (3, day(3, 1), None, 7, 7),
        (4, day(1, 1), day(2, 1), 1, 1),
        (4, day(2, 1), None, 1, None),
        (5, day(2, 1), None, 2, 2),
    ]
    assert export(3, [(1, 9, 9)]) == found
    with pytest.raises(ValueError, match="too late"):
        export(2, [(1, 9, 9)])


def test_contacts_get_one_form_and_keep_it(spark, scratch):
    raw = [("n.y.", " 12345-6789 ", "+1 (212) 555-0100", " Ana@X.ORG"), ("Calif.", "1234", "555-0100", "  "), (None, None, "11234567890", None), ("tx ", "12345-", "21234567890", "e\u0301@x")]
    names = ("custstate", "custzip", "custphone", "custemail")
    customers = [{"custid": i, **dict(zip(names, r, strict=True))} for i, r in enumerate(raw)]
    make = lambda found: frames_from_rows(spark, {"customer_account": found, "supplier_account": [{"supplierid": 7, "supplierstate": "ca"}], "employee": []})
    found = rows(contacts.standardise_contacts(make(customers), f"{scratch}/invalid"))
    assert found == [
        ("customer", 0, "NY", "12345", "(212)555-0100", "ana@x.org"),
        ("customer", 1, None, None, None, None),
        ("customer", 2, None, None, "(123)456-7890", None),
        ("customer", 3, "TX", None, None, "\u00e9@x"),
        ("supplier", 7, "CA", None, None, None),
    ]
    invalid = spark.read.parquet(f"{scratch}/invalid").where("party_id = 1").select("column", "value")
    assert rows(invalid) == [("email", "  "), ("phone", "555-0100"), ("state", "Calif."), ("zip", "1234")]
    again = [{"custid": r[1], **dict(zip(names, r[2:], strict=True))} for r in found if r[0] == "customer"]
    assert rows(contacts.standardise_contacts(make(again), f"{scratch}/again")) == found


def test_drafts_cover_what_is_short_after_deliveries_and_debts(spark, scratch):
    product = lambda i, stock, level, cost, supplier: {"prodid": i, "prodonhand": stock, "prodreorder": level, "prodcostprice": cost and Decimal(cost), "supplierid": supplier}
    t = frames_from_rows(
        spark,
        {
            "product": [product(1, 5, 10, "2.50", 1), product(2, 9, 10, None, 1), product(3, 10, 10, 1, 2), product(4, None, 5, 1, 2), product(5, 0, 4, 1, None)],
            "supplierorder": [{"suporderid": 1}, {"suporderid": 2, "suporderrecddate": day(1, 1)}],
            "supplierorderitem": [{"suporderid": o, "prodid": p, "quantity": q} for o, p, q in ((1, 1, 4), (1, 1, 4), (2, 1, 50), (8, 1, 50), (1, 5, 9))],
            "customerorder": [{"custorderid": 1}, {"custorderid": 1}, {"custorderid": 2, "custordershipdate": day(1, 1)}],
            "customerorderitem": [{"custorderid": o, "prodid": p, "quantity": q} for o, p, q in ((1, 1, 3), (1, 1, 3), (2, 1, 9), (9, 1, 9), (1, 3, -2), (1, 2, 1), (1, 2, 2))],
        },
    )
    assert rows(restock.draft_purchase_orders(t, scratch)) == [(1, 1, 4, 3, 6, 4, Decimal(10)), (1, 2, 0, 0, 9, 1, None)]
    assert rows(spark.read.parquet(f"{scratch}/orders")) == [(1, 2, Decimal(10))]
