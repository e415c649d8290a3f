"""Learned jobs: held-out quality on inputs with a planted signal, segment numbering, and the
demand forecast against a brute-force least-squares fit. All rows are made up for the tests."""

import datetime as dt
import decimal

import numpy as np
import pytest

from ledgerline.model import frames_from_rows
from ledgerline.operators import learn
from ledgerline.session import stored

START = dt.date(2025, 1, 1)


def _metric(df, model, metric):
    return next(r["value"] for r in df.collect() if r["model"] == model and r["metric"] == metric)


@pytest.fixture(scope="module")
def habit_tables(spark):
    """Each customer pays after a fixed delay of its own, plus a little noise."""
    rng = np.random.default_rng(3)
    customers = [{"custid": c, "custstate": ["NY", "TX", "CA"][c % 3]} for c in range(1, 41)]
    orders = []
    for i in range(1, 2001):
        c = 1 + (i * 7) % 40
        recd = START + dt.timedelta(days=int(rng.integers(0, 300)))
        paid = recd + dt.timedelta(days=int(2 * c + rng.integers(-2, 3)))
        orders.append(
            {
                "custorderid": i,
                "custorderrecddate": recd,
                "custordershipdate": recd + dt.timedelta(days=3),
                "custorderpayment": decimal.Decimal("100.00"),
                "custorderpaymentrecd": paid,
                "custid": c,
            }
        )
    return frames_from_rows(spark, {"customer_account": customers, "customerorder": orders})


def test_payment_model_learns_customer_habits(habit_tables):
    m = learn.payment_delay_model(habit_tables)
    model_rmse = _metric(m, "linear_regression", "rmse")
    base_rmse = _metric(m, "training_mean", "rmse")
    assert model_rmse < 0.25 * base_rmse
    assert _metric(m, "linear_regression", "r2") > 0.9
    assert abs(_metric(m, "training_mean", "r2")) < 0.05


def test_regression_metrics_match_their_definitions(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (6.0, 3.0)], "label double, p double")
    got = learn.regression_metrics(df, {"m": "p"})["m"]
    err = np.array([1.0, 0.0, -3.0])
    y = np.array([1.0, 2.0, 6.0])
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(err**2)))
    assert got["mae"] == pytest.approx(np.mean(np.abs(err)))
    assert got["r2"] == pytest.approx(1 - np.sum(err**2) / np.sum((y - y.mean()) ** 2))


def test_late_delivery_classifier_learns_supplier_lateness(spark):
    """Even-numbered suppliers always deliver in ten days, odd ones in three."""
    suppliers = [{"supplierid": s, "region": ["Asia", "Europe"][s % 2]} for s in range(1, 21)]
    orders, lines = [], []
    for i in range(1, 1601):
        s = 1 + i % 20
        sent = START + dt.timedelta(days=i % 200)
        orders.append(
            {
                "suporderid": i,
                "supordersenddate": sent,
                "suporderrecddate": sent + dt.timedelta(days=10 if s % 2 == 0 else 3),
                "suporderamount": decimal.Decimal("500.00"),
                "empid": 1,
                "supplierid": s,
            }
        )
        lines.append({"suporderid": i, "prodid": 1 + i % 7, "quantity": 1 + i % 5})
    t = frames_from_rows(spark, {"supplier_account": suppliers, "supplierorder": orders, "supplierorderitem": lines})
    m = learn.late_delivery_classifier(t)
    assert _metric(m, "logistic_regression", "auc") > 0.95
    assert _metric(m, "logistic_regression", "accuracy") > 0.95
    assert _metric(m, "majority_class", "accuracy") < 0.7


def test_unpaid_orders_follow_the_habits_of_their_customers(spark, habit_tables, scratch):
    found = learn.score_unpaid_orders(habit_tables, scratch, as_of="2025-09-01").collect()
    orders = {r["custorderid"]: r for r in habit_tables["customerorder"].collect()}
    day = dt.date(2025, 9, 1)
    assert {r["custorderid"] for r in found} == {
        i for i, o in orders.items() if o["custorderrecddate"] <= day < o["custorderpaymentrecd"]
    }
    gaps = [abs((r["expected_payment_date"] - orders[r["custorderid"]]["custorderpaymentrecd"]).days) for r in found]
    assert np.mean(gaps) < 5 and min(r["expected_payment_date"] for r in found) > day
    error = spark.read.parquet(f"{scratch}/held_out_error").first()
    assert error["mean_absolute_error"] < 0.25 * error["guess_absolute_error"]


def test_open_purchase_orders_grow_likelier_to_be_late(spark, scratch):
    """Supplier 1 takes 2 days or 12 in turn, supplier 2 always 2; all orders are made up."""
    orders = [
        {"suporderid": i, "supplierid": 1 + i % 2, "supordersenddate": START,
         "suporderrecddate": START + dt.timedelta(days=12 if i % 4 == 0 else 2)}
        for i in range(400)
    ]
    sent = [(900, 1, 0), (901, 1, 3), (902, 2, 0), (903, 1, 7), (904, None, 0), (905, 77, 0)]
    as_of = dt.date(2025, 3, 1)
    orders += [{"suporderid": i, "supplierid": s, "supordersenddate": as_of - dt.timedelta(days=d)} for i, s, d in sent]
    t = frames_from_rows(spark, {"supplierorder": orders, "supplierorderitem": []})
    found = {r["suporderid"]: r["late_probability"] for r in learn.score_open_purchase_orders(t, scratch, as_of).collect()}
    assert set(found) == {i for i, _, _ in sent} and all(0 <= p <= 1 for p in found.values())
    assert found[902] < 0.15 < 0.35 < found[900] < 0.65
    assert found[901] > 0.99 and found[903] == 1.0


def test_a_join_with_a_stored_aggregate_can_split_a_hot_key(spark, capsys):
    rows = spark.range(1000).selectExpr("id % 7 AS k", "id AS v")
    sums = stored(rows.groupBy("k").sum("v"), "sums")
    rows.join(sums.hint("merge"), "k").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(k") == 2


def test_segments_are_numbered_from_the_highest_mean_payment(habit_tables):
    seg = learn.customer_segments(habit_tables, k=3)
    rows = seg.collect()
    assert len(rows) == 40
    by_segment = {}
    for r in rows:
        by_segment.setdefault(r["segment"], []).append(float(r["monetary"]))
    means = [np.mean(by_segment[s]) for s in sorted(by_segment)]
    assert sorted(by_segment) == list(range(len(by_segment)))
    assert means == sorted(means, reverse=True)


def test_forecast_matches_a_brute_force_trend(spark):
    # Product 1 sells 10, 20, 30 units in three months in a row; product 2 sells 5 once, then
    # nothing for two months (the zero months count); product 3 repeats one order row.
    months = [dt.date(2025, 1, 15), dt.date(2025, 2, 15), dt.date(2025, 3, 15)]
    orders = [{"custorderid": i + 1, "custorderrecddate": d} for i, d in enumerate(months)]
    orders.append({"custorderid": 3, "custorderrecddate": months[2]})
    lines = [
        {"custorderid": 1, "prodid": 1, "quantity": 10},
        {"custorderid": 2, "prodid": 1, "quantity": 20},
        {"custorderid": 3, "prodid": 1, "quantity": 30},
        {"custorderid": 1, "prodid": 2, "quantity": 5},
        {"custorderid": 2, "prodid": 3, "quantity": 4},
        {"custorderid": 3, "prodid": 3, "quantity": 4},
    ]
    products = [{"prodid": p} for p in (1, 2, 3)]
    t = frames_from_rows(spark, {"customerorder": orders, "customerorderitem": lines, "product": products})
    got = {(r["prodid"], r["month"]): r["forecast_units"] for r in learn.monthly_demand_forecast(t, horizon=2).collect()}

    def brute(ys, first):
        xs = np.arange(first, 3)
        slope, intercept = np.polyfit(xs, ys, 1) if len(xs) > 1 else (0.0, ys[0])
        return [max(0.0, intercept + slope * x) for x in (3, 4)]

    want = {}
    for p, ys, first in ((1, [10, 20, 30], 0), (2, [5, 0, 0], 0), (3, [4, 4], 1)):
        for month, v in zip(("2025-04", "2025-05"), brute(np.array(ys, float), first)):
            want[(p, month)] = v
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9), k


def test_nothing_to_learn_from_gives_no_rows_or_a_plain_guess(spark, scratch):
    names = ("customer_account", "customerorder", "supplier_account", "supplierorder", "supplierorderitem")
    none = frames_from_rows(spark, {n: [] for n in names})
    for query in (learn.payment_delay_model, learn.late_delivery_classifier, learn.customer_segments):
        assert query(none).count() == 0
    assert learn.score_unpaid_orders(none, f"{scratch}/a").count() == 0
    assert learn.score_open_purchase_orders(none, f"{scratch}/b").count() == 0

    day = dt.date(2025, 12, 20)
    t = none.replace(**dict(frames_from_rows(spark, {
        "customerorder": [{"custorderid": 1, "custid": 1, "custorderrecddate": day}],
        "supplierorder": [{"suporderid": 1, "supplierid": 1, "supordersenddate": dt.date(2025, 12, 30)}],
    })))
    (order,) = learn.score_unpaid_orders(t, f"{scratch}/c").collect()
    assert order["expected_payment_date"] == day + dt.timedelta(learn.UNKNOWN_DAYS)
    (order,) = learn.score_open_purchase_orders(t, f"{scratch}/d").collect()
    assert order["late_probability"] == 0.5
