"""Every query that has a reference SQL statement beside it matches DuckDB on the same files,
both on the regular tables and on a small copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.oracle import compare, duck

MODULES = [
    "ledgerline.operators.products",
    "ledgerline.operators.sales",
    "ledgerline.operators.procurement",
    "ledgerline.operators.quality",
    "ledgerline.operators.hierarchy",
    "ledgerline.operators.fulfilment",
    "ledgerline.operators.payments",
    "ledgerline.operators.matching",
    "ledgerline.operators.contacts",
    "ledgerline.operators.restock",
]


def _job(mod, name):
    return getattr(mod, f"{name}_job", None) or getattr(mod, name).job


def _pairs():
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                name = attr[:-4].lower()
                yield pytest.param(_job(mod, name), getattr(mod, attr), id=name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_matches_reference_sql(spark, folder, con, query, sql):
    compare(query(spark, folder), con, sql)
