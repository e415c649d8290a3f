"""A small hand-made fixture valid under every constraint, with namesakes, null names, dates
and amounts, idle parents, a negative gap, a year boundary, both strict thresholds, ties and
a group of one value. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

from ledgerline.model import TABLES, frames_from_rows

EDGE = {
    "customer_account": """custid,custfname,custlname,custstate
00001,Ana,Ruiz,NY
00002,Ana,Ruiz,TX
00003,Kim,,
00004,Lee,Park,CA
00005,Max,Holt,NY
""",
    "customerorder": """custorderid,custorderrecddate,custordershipdate,custorderpayment,custorderpaymentrecd,custid
00001,2024-12-30,2025-01-02,100.00,2025-01-09,00001
00002,2025-01-15,2025-01-20,200.50,2025-02-04,00001
00003,2025-01-31,2025-02-01,50.00,2025-01-29,00002
00004,2025-02-01,,,,00004
00005,2025-01-10,2025-01-17,80.00,2025-02-09,00003
00006,,,10.00,,
""",
    "supplier_account": """supplierid,suppliername,supplierstate
00001,Acme,NY
00002,Bolt,NY
00003,Crate,TX
00004,Dune,CA
""",
    "employee": """empid,empfname,emplname,supervisorid
00001,Ida,Fox,
00002,Jo,,00001
00003,Sam,Roe,00001
""",
    "supplierorder": """suporderid,supordersenddate,suporderrecddate,suporderamount,empid,supplierid
00001,2025-01-01,2025-01-08,100.00,00001,00001
00002,2025-01-01,2025-01-09,100.00,00001,00001
00003,2025-01-01,2025-01-10,100.01,00001,00001
00004,2025-01-01,2025-01-21,500.00,00002,00002
00005,2025-01-01,,40.00,,00002
00006,2025-01-01,2025-01-04,10.00,00002,00003
00007,2025-01-05,2025-01-08,,00002,00003
""",
    "product": """prodid,prodname,prodlistprice,prodcostprice,prodonhand,prodreorder,supplierid
00001,Prod1,20.00,10.00,10,10,00001
00002,Prod2,24.99,19.99,9,10,00001
00003,Prod3,,12.00,,10,
00010,Prod10,21.50,22.00,0,29,00002
""",
    "customerorderitem": """custorderid,prodid,quantity
00001,00001,2
00001,00002,3
00002,00001,5
00003,00003,1
""",
    "supplierorderitem": """suporderid,prodid,quantity
00001,00001,20
""",
}


def _value(text: str, ddl: str):
    if text == "":
        return None
    if ddl == "date":
        return dt.date.fromisoformat(text)
    if ddl.startswith("decimal"):
        return decimal.Decimal(text)
    if ddl == "int":
        return int(text)
    return text


def rows_of(name: str, text: str) -> list[dict]:
    spec = TABLES[name]
    types = {c.name: ("string" if c.type == "key" else c.type) for c in spec.columns}
    return [
        {k: _value(v, types[k]) for k, v in row.items()}
        for row in csv.DictReader(io.StringIO(text))
    ]


def edge_tables(spark, extra: dict[str, list[dict]] | None = None, empty: bool = False):
    rows = {name: ([] if empty else rows_of(name, text)) for name, text in EDGE.items()}
    for name, more in (extra or {}).items():
        rows[name] = rows[name] + more
    return frames_from_rows(spark, rows, key_type="string")
