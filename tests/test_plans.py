"""Physical plans: no per-row Python, no cartesian or nested-loop joins, partial aggregation
before every grouping exchange, and scans that read only the columns a query uses."""

import importlib
import re

import pytest

MODULES = [
    "ledgerline.operators.products",
    "ledgerline.operators.sales",
    "ledgerline.operators.procurement",
    "ledgerline.operators.quality",
    "ledgerline.operators.hierarchy",
    "ledgerline.operators.sketches",
]
# Unicode normalisation has no built-in; this one query runs a vectorised pandas helper.
PYTHON_ALLOWED = {"duplicate_customer_candidates"}


def _folder_queries():
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for attr in sorted(dir(mod)):
            fn = getattr(mod, attr)
            if callable(fn) and hasattr(fn, "job") and getattr(fn, "__module__", None) == modname:
                yield pytest.param(fn, id=attr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf01):
    from ledgerline.model import read_tables

    return read_tables(spark, sf01)


@pytest.mark.parametrize("query", list(_folder_queries()))
def test_no_cartesian_product_and_no_row_python(tables, query):
    plan = _plan(query(tables))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if query.__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_grouping_aggregates_partially_before_the_exchange(tables):
    from ledgerline.operators import sales

    plan = _plan(sales.customer_revenue(tables))
    # A partial hash aggregate sits below the first exchange on the orders side.
    assert re.search(r"Exchange hashpartitioning\(custid[\s\S]*HashAggregate\(keys=\[custid", plan)


@pytest.mark.parametrize(
    "query,table,columns",
    [
        ("products.product_units_sold", "customerorderitem", {"prodid", "quantity"}),
        ("sales.monthly_revenue", "customerorder", {"custorderrecddate", "custorderpayment"}),
        ("procurement.employee_orders_placed", "employee", {"empid", "empfname", "emplname"}),
        ("procurement.supplier_late_orders", "supplierorder", {"supplierid", "supordersenddate", "suporderrecddate"}),
    ],
)
def test_scans_read_only_used_columns(spark, sf01, query, table, columns):
    from ledgerline.model import read_tables

    modname, fn = query.split(".")
    report = getattr(importlib.import_module(f"ledgerline.operators.{modname}"), fn)
    df = report(read_tables(spark, sf01))
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\][\s\S]*?ReadSchema: struct<([^>]*)>", formatted)
    assert schemas, formatted
    for schema in schemas:
        read = set(re.findall(r"(\w+):", schema))
        assert read == columns
