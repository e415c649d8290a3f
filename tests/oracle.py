"""Compare a Spark result with DuckDB running a reference SQL statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerline.model import TABLE_NAMES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x) for x in row)


def normalised(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, con, sql: str, ordered: bool | None = None):
    got = normalised(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    want = normalised(res.fetchall())
    cols = [d[0] for d in res.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered is None:
        ordered = sql.strip().splitlines()[-1].lstrip().upper().startswith("ORDER BY")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, (i, g, w)
