"""Product sets, purchase sequences and recommendations against brute force. All purchases are made up."""

import datetime as dt
import random
from itertools import combinations

import pytest

from ledgerline.model import frames_from_rows
from ledgerline.operators import patterns

START = dt.date(2025, 1, 1)


def sales(spark, orders, customers=()):
    """Tables from (custorderid, custid, day or None, products) rows."""
    when = lambda d: None if d is None else START + dt.timedelta(d)
    lines = [{"custorderid": o, "prodid": p, "quantity": q} for o, *_, products in orders for p in products for q in (1, None)]
    known = sorted({p for *_, products in orders for p in products})
    return frames_from_rows(
        spark,
        {
            "customer_account": [{"custid": c} for c in customers],
            "product": [{"prodid": p} for p in known],
            "customerorder": [{"custorderid": o, "custid": c, "custorderrecddate": when(d)} for o, c, d, _ in orders for _ in (1, 2)],
            "customerorderitem": lines,
        },
    )


def test_product_sets_match_counting_every_subset(spark):
    r = random.Random(5)
    baskets = [set(r.choices(range(1, 9), k=r.choice([1, 2, 4, 6]))) | {1} for _ in range(120)]
    t = sales(spark, [(i, None, None, b) for i, b in enumerate(baskets)])
    counts = {s: sum(b >= set(s) for b in baskets) for n in range(3, 9) for s in combinations(range(1, 9), n)}
    for share in (0.05, 0.2, 1.0):
        found = {tuple(x["products"]): x["n_orders"] for x in patterns.frequent_product_sets(t, min_share=share).collect()}
        assert found == {s: n for s, n in counts.items() if n and n >= share * len(baskets)}


def follows(days, products):
    """Whether products were bought in this order on later and later days."""
    last = -1
    for p in products:
        last = next((d for d in sorted(days) if d > last and p in days[d]), None)
        if last is None:
            return False
    return True


def test_sequences_match_trying_every_one(spark):
    r = random.Random(6)
    orders = [(i, r.randint(2, 25), r.randint(0, 9), r.choices(range(1, 6), k=r.randint(1, 3))) for i in range(140)]
    orders += [(1000 + i, 1, i % 300, [1, 1 + i % 5]) for i in range(600)]  # one customer with most of the orders
    orders += [(5000, None, 1, [1]), (5001, 3, None, [2])]
    customers = {}
    for _, c, d, products in orders:
        if c is not None and d is not None:
            customers.setdefault(c, {}).setdefault(d, set()).update(products)
    counts = lambda s: sum(follows(days, s) for days in customers.values())
    need, want, level = 0.2 * len(customers), {}, [(p,) for p in range(1, 6)]
    while level := [s for s in level if counts(s) >= need]:
        want |= {s: (counts(s), counts(s) / counts(s[:-1])) for s in level if len(s) > 1}
        level = [(*s, p) for s in level for p in range(1, 6)]
    found = patterns.next_purchase_sequences(sales(spark, orders), min_share=0.2).collect()
    assert {tuple(x["products"]): (x["n_customers"], pytest.approx(x["next_share"])) for x in found} == want
    assert len(found) == len(want) > 20 and max(map(len, want)) >= 3
