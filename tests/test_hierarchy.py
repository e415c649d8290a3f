"""Reporting-line walks against a brute-force walk in Python, on a made-up hierarchy with a deep
chain, a dangling supervisor, a two-person loop, a self-loop and a chain leading into a loop."""

import decimal

import pytest

from ledgerline.model import frames_from_rows
from ledgerline.operators import hierarchy

SUPERVISOR = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 7, 9: 9, 10: 7, 11: None, 12: 4}
SPEND = [(1, "10.00"), (3, "5.50"), (4, "1.25"), (4, None), (8, "7.00"), (9, "2.00"), (12, "3.00"), (77, "9.00"), (None, "4.00")]


def walk(e):
    """Ancestors with depths, and whether the walk ended dangling or in a loop."""
    path, ancestors = [e], []
    cur = SUPERVISOR[e]
    dangling = in_loop = False
    while cur is not None:
        if cur in path:
            in_loop = True
            break
        ancestors.append((cur, len(ancestors) + 1))
        path.append(cur)
        if cur not in SUPERVISOR:
            dangling = True
            break
        cur = SUPERVISOR[cur]
    return ancestors, dangling, in_loop, path[-1]


@pytest.fixture(scope="module")
def tables(spark):
    employees = [{"empid": e, "supervisorid": s} for e, s in SUPERVISOR.items()]
    orders = [
        {"suporderid": i, "empid": e, "suporderamount": None if a is None else decimal.Decimal(a)}
        for i, (e, a) in enumerate(SPEND, start=1)
    ]
    return frames_from_rows(spark, {"employee": employees, "supplierorder": orders})


def test_reporting_chain(tables):
    got = sorted(tuple(r) for r in hierarchy.employee_reporting_chain(tables).collect())
    want = sorted((e, a, d) for e in SUPERVISOR for a, d in walk(e)[0])
    assert got == want


def test_org_levels(tables):
    got = {r["empid"]: (r["root_id"], r["level"], r["dangling"], r["in_loop"]) for r in hierarchy.org_levels(tables).collect()}
    want = {}
    for e in SUPERVISOR:
        ancestors, dangling, in_loop, last = walk(e)
        broken = dangling or in_loop
        want[e] = (None if broken else last, None if broken else len(ancestors), dangling, in_loop)
    assert got == want


def test_team_purchase_rollup(tables):
    own = {e: decimal.Decimal("0") for e in SUPERVISOR}
    for e, a in SPEND:
        if e in own and a is not None:
            own[e] += decimal.Decimal(a)
    team = {e: {e} for e in SUPERVISOR}
    for e in SUPERVISOR:
        for a, _ in walk(e)[0]:
            if a in team:
                team[a].add(e)
    got = {r["empid"]: (r["own_spent"], r["team_spent"], r["team_size"]) for r in hierarchy.team_purchase_rollup(tables).collect()}
    want = {e: (own[e], sum(own[m] for m in team[e]), len(team[e])) for e in SUPERVISOR}
    assert got == want


@pytest.mark.parametrize(
    "query,sql",
    [
        (hierarchy.employee_reporting_chain, hierarchy.EMPLOYEE_REPORTING_CHAIN_SQL),
        (hierarchy.org_levels, hierarchy.ORG_LEVELS_SQL),
        (hierarchy.team_purchase_rollup, hierarchy.TEAM_PURCHASE_ROLLUP_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_reference_sql_agrees_on_the_same_hierarchy(spark, tables, scratch, query, sql):
    from ledgerline.model import TABLE_NAMES, TABLES, table_path
    from tests.oracle import compare, duck

    for name in TABLE_NAMES:
        df = tables[name] if name in tables else spark.createDataFrame([], TABLES[name].schema())
        df.write.parquet(table_path(scratch, name))
    compare(query(tables), duck(scratch), sql, ordered=False)
