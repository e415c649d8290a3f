"""Tables with more rows than the session's usual tasks should hold go to more tasks, with the same results."""

import pytest

from ledgerline import session
from ledgerline.model import read_tables
from ledgerline.operators import learn, sales
from ledgerline.plans import ingest


def customers(t):
    return learn.rfm(t, "2025-12-31").orderBy("custid")


@pytest.mark.parametrize(
    "query, spread",
    [
        (sales.top_products_per_month, 3),
        (sales.product_pair_cooccurrence, 3),
        (sales.product_affinity_lift, 3),
        (sales.customer_lifetime_value, 2),
        (customers, 2),
        (learn.monthly_demand_forecast, 0),  # its plan starts from a checkpoint
    ],
)
def test_tasks_grow_in_number_with_the_rows(spark, sf001, monkeypatch, query, spread):
    want = query(read_tables(spark, sf001)).collect()
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    found = query(read_tables(spark, sf001))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= spread
    assert want and found.collect() == want


@pytest.mark.parametrize("query", [sales.product_pair_cooccurrence, sales.product_affinity_lift])
def test_pairs_are_put_in_order_in_more_tasks(spark, sf001, monkeypatch, query):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    plan = query(read_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert any("rangepartitioning" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines())


def test_ingest_keeps_its_counts_in_more_tasks(spark, sf001, monkeypatch, scratch):
    run = lambda name: sorted(ingest.ingest_and_validate(read_tables(spark, sf001), f"{scratch}/{name}").collect())
    want = run("few")
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    assert run("many") == want
