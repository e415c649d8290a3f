"""Sketch-based answers checked against exact ones computed the slow way, within the stated
bounds: 5% relative for distinct counts (exact for small groups), 1% of n in rank for
quantiles, and 0.001 of all lines for heavy-hitter counts."""

import bisect
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import delivery_days, pay_days, state_code
from ledgerline.model import read_tables
from ledgerline.operators import sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return read_tables(spark, folder)


def test_distinct_customers_per_month(tables):
    exact = {
        r["month"]: r["n"]
        for r in tables["customerorder"]
        .where("custid is not null and custorderrecddate is not null")
        .groupBy(F.date_format("custorderrecddate", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("custid").alias("n"))
        .collect()
    }
    got = {r["month"]: r["n_customers"] for r in sketches.approx_distinct_customers_per_month(tables).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n, month
        else:
            assert abs(got[month] - n) <= 0.05 * n, month


def _rank_ok(values, picked, q):
    """``picked`` is present and some rank it holds is within 1% of n of rank q*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, picked), bisect.bisect_right(values, picked) - 1
    if lo > hi:
        return False
    target, slack = q * n, 0.01 * n
    return lo - slack <= target <= hi + 1 + slack


def test_days_to_pay_quantiles_by_state(tables):
    rows = (
        tables["customerorder"]
        .where(pay_days().isNotNull())
        .join(tables["customer_account"].select("custid", state_code("custstate").alias("st")), "custid")
        .select("st", pay_days().alias("d"))
        .collect()
    )
    by_state = defaultdict(list)
    for r in rows:
        by_state[r["st"]].append(r["d"])
    got = sketches.approx_days_to_pay_quantiles_by_state(tables).collect()
    assert {r["custstate"] for r in got} == set(by_state)
    for r in got:
        values = by_state[r["custstate"]]
        assert r["n_orders"] == len(values)
        assert _rank_ok(values, r["median_days"], 0.5)
        assert _rank_ok(values, r["p90_days"], 0.9)


def test_delivery_quantiles_per_supplier(tables):
    rows = (
        tables["supplierorder"]
        .where(F.col("supplierid").isNotNull() & delivery_days().isNotNull())
        .select("supplierid", delivery_days().alias("d"))
        .collect()
    )
    by_supplier = defaultdict(list)
    for r in rows:
        by_supplier[r["supplierid"]].append(r["d"])
    got = sketches.approx_delivery_quantiles_per_supplier(tables).collect()
    assert {r["supplierid"] for r in got} == set(by_supplier)
    for r in got:
        values = by_supplier[r["supplierid"]]
        assert r["n_delivered"] == len(values)
        assert _rank_ok(values, r["median_days"], 0.5)
        assert _rank_ok(values, r["p90_days"], 0.9)


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_hitter_products(tables, share):
    counts = Counter(r["prodid"] for r in tables["customerorderitem"].select("prodid").collect())
    total = sum(counts.values())
    got = {r["prodid"]: r["est_lines"] for r in sketches.approx_heavy_hitter_products(tables, share).collect()}
    for p, f in counts.items():
        if f >= share * total:
            assert p in got, p
        if f < (share - 0.001) * total:
            assert p not in got, p
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total, p
