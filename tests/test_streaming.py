"""Streaming jobs: a table delivered as files in two waves, with a restart between them, gives
the same answer as the batch report over the whole table; re-running without new files
changes nothing; re-sent copies are dropped."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.model import frames_from_rows, read_tables
from ledgerline.operators import procurement, products, sales
from ledgerline.streaming import jobs


def _land(df, landing, wave_col):
    for wave in (0, 1):
        df.where(F.col(wave_col) % 2 == wave).repartition(3).write.mode("append").parquet(landing)
        yield


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_tables(spark, sf001)


def _two_waves(spark, scratch, df, wave_col, update):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    for _ in _land(df, landing, wave_col):
        update(spark, landing, out, ckpt)
    return landing, out, ckpt


def test_monthly_revenue_stream_equals_batch(spark, tables, scratch):
    landing, out, ckpt = _two_waves(spark, scratch, tables["customerorder"], "custorderid", jobs.update_monthly_revenue)
    streamed = _rows(jobs.monthly_revenue_now(spark, out))
    assert streamed == _rows(sales.monthly_revenue(tables))
    jobs.update_monthly_revenue(spark, landing, out, ckpt)
    assert _rows(jobs.monthly_revenue_now(spark, out)) == streamed


def test_totals_are_read_from_the_last_finished_run_only(spark, tables, scratch):
    orders = tables["customerorder"]
    landing, out, ckpt = _two_waves(spark, scratch, orders, "custorderid", jobs.update_monthly_revenue)
    assert sorted(os.listdir(out)) == ["changes-1", "changes-2", "totals-1", "totals-2"]
    assert all("/totals-2/" in f for f in jobs.current_totals(spark, out).inputFiles())

    # A run that broke off while it stored its totals: the next one stores them again.
    want = _rows(jobs.monthly_revenue_now(spark, out))
    os.remove(os.path.join(out, "totals-2", "_SUCCESS"))
    jobs.update_monthly_revenue(spark, landing, out, ckpt)
    assert _rows(jobs.monthly_revenue_now(spark, out)) == want


def test_units_sold_stream_equals_batch(spark, tables, scratch):
    _, out, _ = _two_waves(spark, scratch, tables["customerorderitem"], "custorderid", jobs.update_product_units_sold)
    got = jobs.product_units_sold_now(spark, out, tables["product"])
    assert _rows(got) == _rows(products.product_units_sold(tables))


def test_delivery_time_stream_equals_batch(spark, tables, scratch):
    _, out, _ = _two_waves(spark, scratch, tables["supplierorder"], "suporderid", jobs.update_supplier_delivery_time)
    got = jobs.supplier_delivery_time_now(spark, out, tables["supplier_account"])
    want = procurement.supplier_delivery_time(tables)
    assert [(a, b, round(c, 9) if c is not None else None) for a, b, c in _rows(got)] == [
        (a, b, round(c, 9) if c is not None else None) for a, b, c in _rows(want)
    ]


def test_late_alerts_are_emitted_once(spark, tables, scratch):
    landing, out, ckpt = _two_waves(spark, scratch, tables["supplierorder"], "suporderid", jobs.alert_late_supplier_orders)
    jobs.alert_late_supplier_orders(spark, landing, out, ckpt)
    got = jobs.read_appended(spark, out)
    so = tables["supplierorder"]
    days = F.datediff("suporderrecddate", "supordersenddate")
    want = so.where(days > 7).select("suporderid", "supplierid", "empid", days.alias("delivery_days"))
    assert _rows(got) == _rows(want)


def test_resent_orders_are_dropped_across_a_restart(spark, tables, scratch):
    orders = tables["customerorder"]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))
    orders.write.parquet(landing)
    jobs.pass_first_order_copies(spark, landing, out, ckpt)
    # A second delivery re-sends a slice of orders already seen.
    orders.where(F.col("custorderid") % 5 == 0).write.mode("append").parquet(landing)
    jobs.pass_first_order_copies(spark, landing, out, ckpt)
    got = jobs.read_appended(spark, out, "customerorder")
    assert got.count() == orders.select("custorderid").distinct().count()
    assert got.groupBy("custorderid").count().where("count > 1").count() == 0


def test_state_is_kept_on_disk_and_the_session_unchanged(spark, tables, scratch):
    before = spark.conf.get(jobs.STATE_STORE, None)
    _, _, ckpt = _two_waves(spark, scratch, tables["customerorder"], "custorderid", jobs.pass_first_order_copies)
    with open(os.path.join(ckpt, "offsets", "0")) as log:
        assert jobs.ON_DISK in log.read()
    assert spark.conf.get(jobs.STATE_STORE, None) == before


def test_units_by_month_match_orders_and_lines_that_arrive_in_different_waves(spark, tables, scratch):
    orders, lines, out, ckpt = (os.path.join(scratch, p) for p in ("orders", "lines", "out", "checkpoint"))
    run = lambda: jobs.update_product_units_by_month(spark, orders, lines, out, ckpt)
    waves = zip(
        _land(tables["customerorder"], orders, "custorderid"),
        _land(tables["customerorderitem"], lines, "prodid"),
        strict=True,
    )
    for _ in waves:
        run()
    tables["customerorder"].limit(50).write.mode("append").parquet(orders)  # sent again
    run()
    month = F.date_format("custorderrecddate", "yyyy-MM").alias("month")
    dated = tables["customerorder"].dropDuplicates(["custorderid"]).where("custorderrecddate IS NOT NULL").select("custorderid", month)
    want = tables["customerorderitem"].join(dated, "custorderid").groupBy("month", "prodid").agg(F.sum("quantity"))
    assert _rows(jobs.current_totals(spark, out)) == _rows(want)


def test_late_orders_lengthen_and_join_spells(spark, scratch):
    day = dt.date(2025, 1, 1)
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "checkpoint"))

    def arrive(*orders):
        found = [{"custorderid": i, "custid": c, "custorderrecddate": d if d is None else day + dt.timedelta(d), "custorderpayment": p and Decimal(p)} for i, c, d, p in orders]
        frames_from_rows(spark, {"customerorder": found})["customerorder"].write.mode("append").parquet(landing)
        jobs.update_customer_order_spells(spark, landing, out, ckpt, gap_days=10)
        spells = jobs.current_totals(spark, out).collect()
        return sorted((r["custid"], (r["spell_start"] - day).days, (r["spell_end"] - day).days, r["n_orders"], r["total_payments"]) for r in spells)

    assert arrive((1, 1, 0, 5), (2, 1, 20, None), (3, 1, 31, 1), (4, None, 1, 1), (5, 1, None, 1)) == [(1, 0, 0, 1, 5), (1, 20, 20, 1, None), (1, 31, 31, 1, 1)]
    # The first order again, one that joins the first two spells, and one of another customer.
    assert arrive((1, 1, 0, 5), (6, 1, 10, 2), (7, 2, 3, 4)) == [(1, 0, 20, 3, 7), (1, 31, 31, 1, 1), (2, 3, 3, 1, 4)]
    assert arrive((8, 1, 25, 1), (9, 1, 5, 1)) == [(1, 0, 31, 6, 10), (2, 3, 3, 1, 4)]


def test_lines_wait_for_their_orders_in_a_stored_table(spark, scratch):
    orders, lines, out, ckpt = (os.path.join(scratch, p) for p in ("orders", "lines", "out", "checkpoint"))
    land = lambda name, rows, to: frames_from_rows(spark, {name: rows})[name].write.mode("append").parquet(to)
    run = lambda: jobs.update_product_units_by_month(spark, orders, lines, out, ckpt)
    found = lambda: sorted(tuple(r) for r in jobs.current_totals(spark, out).collect())
    land("customerorder", [{"custorderid": 1, "custorderrecddate": dt.date(2025, 1, 1)}, {"custorderid": 3}], orders)
    land("customerorderitem", [{"custorderid": o, "prodid": 1, "quantity": q} for o, q in ((1, 5), (2, 7), (2, 7), (2, None), (3, 9))], lines)
    run()
    assert found() == [("2025-01", 1, 5)]
    run()
    assert found() == [("2025-01", 1, 5)]
    land("customerorder", [{"custorderid": i, "custorderrecddate": dt.date(2025, i, 1)} for i in (1, 2)], orders)
    land("customerorderitem", [{"custorderid": 1, "prodid": 1, "quantity": 1}, {"custorderid": 1, "prodid": 2}], lines)
    run()
    assert found() == [("2025-01", 1, 6), ("2025-01", 2, None), ("2025-02", 1, 14)]
    assert not [folder for folder, _, _ in os.walk(ckpt) if os.path.basename(folder) == "state"]
