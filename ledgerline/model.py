"""The declared eight-table order-to-cash and procurement model.

Every table, column, type, key, reference and text length limit is stated here
once, as data, so that loading, auditing, validation and generation all share
one definition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = "decimal(10,2)"
KEY = "key"  # placeholder resolved to the key type in use (bigint or zero-padded string)


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None  # declared text length in characters
    required: bool = False  # NOT NULL beyond the key columns
    trim_before_length: bool = False  # fixed-width codes are measured without trailing blanks


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def required_columns(self) -> list[str]:
        names = list(self.key)
        names += [c.name for c in self.columns if c.required and c.name not in names]
        return names

    def text_limits(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]

    def schema(self, key_type: str = "bigint") -> T.StructType:
        fields = []
        for c in self.columns:
            ddl = key_type if c.type == KEY else c.type
            nullable = c.name not in self.key and not c.required
            fields.append(T.StructField(c.name, spark_type(ddl), nullable))
        return T.StructType(fields)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def spark_type(ddl: str) -> T.DataType:
    """The Spark type for one of the model's type names, e.g. ``decimal(10,2)``."""
    if ddl in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[ddl]
    precision, scale = ddl.removeprefix("decimal(").removesuffix(")").split(",")
    return T.DecimalType(int(precision), int(scale))


def _text(name: str, n: int, trim: bool = False) -> Column:
    return Column(name, "string", max_length=n, trim_before_length=trim)


def _person(prefix: str) -> tuple[Column, ...]:
    return (
        _text(f"{prefix}streetno", 10),
        _text(f"{prefix}streetname", 100),
        _text(f"{prefix}city", 50),
        _text(f"{prefix}state", 2, trim=True),
        _text(f"{prefix}zip", 10),
        _text(f"{prefix}phone", 15),
        _text(f"{prefix}email", 100),
    )


EMPLOYEE = TableSpec(
    "employee",
    (
        Column("empid", KEY),
        _text("empfname", 50),
        _text("emplname", 50),
        _text("emptype", 20),
        *_person("emp"),
        Column("empdob", "date"),
        Column("supervisorid", KEY),
    ),
    key=("empid",),
    references=(Reference("supervisorid", "employee", "empid"),),
)

SUPPLIER = TableSpec(
    "supplier_account",
    (
        Column("supplierid", KEY),
        _text("suppliername", 100),
        *_person("supplier"),
        _text("region", 20),
    ),
    key=("supplierid",),
)

PRODUCT = TableSpec(
    "product",
    (
        Column("prodid", KEY),
        _text("prodname", 100),
        Column("prodlistprice", MONEY),
        Column("prodcostprice", MONEY),
        Column("prodonhand", "int"),
        Column("prodreorder", "int"),
        Column("supplierid", KEY),
    ),
    key=("prodid",),
    references=(Reference("supplierid", "supplier_account", "supplierid"),),
)

CUSTOMER = TableSpec(
    "customer_account",
    (
        Column("custid", KEY),
        _text("custfname", 50),
        _text("custlname", 50),
        *_person("cust"),
    ),
    key=("custid",),
)

CUSTOMER_ORDER = TableSpec(
    "customerorder",
    (
        Column("custorderid", KEY),
        Column("custorderrecddate", "date"),
        Column("custordershipdate", "date"),
        Column("custorderpayment", MONEY),
        Column("custorderpaymentrecd", "date"),
        Column("custid", KEY),
    ),
    key=("custorderid",),
    references=(Reference("custid", "customer_account", "custid"),),
)

CUSTOMER_ORDER_ITEM = TableSpec(
    "customerorderitem",
    (
        Column("custorderid", KEY),
        Column("prodid", KEY),
        Column("quantity", "int", required=True),
    ),
    key=("custorderid", "prodid"),
    references=(
        Reference("custorderid", "customerorder", "custorderid"),
        Reference("prodid", "product", "prodid"),
    ),
)

SUPPLIER_ORDER = TableSpec(
    "supplierorder",
    (
        Column("suporderid", KEY),
        Column("supordersenddate", "date"),
        Column("suporderrecddate", "date"),
        Column("suporderamount", MONEY),
        Column("empid", KEY),
        Column("supplierid", KEY),
    ),
    key=("suporderid",),
    references=(
        Reference("empid", "employee", "empid"),
        Reference("supplierid", "supplier_account", "supplierid"),
    ),
)

SUPPLIER_ORDER_ITEM = TableSpec(
    "supplierorderitem",
    (
        Column("suporderid", KEY),
        Column("prodid", KEY),
        Column("quantity", "int", required=True),
    ),
    key=("suporderid", "prodid"),
    references=(
        Reference("suporderid", "supplierorder", "suporderid"),
        Reference("prodid", "product", "prodid"),
    ),
)

# Listed parents before children, the order in which loading and validation proceed.
SPECS: tuple[TableSpec, ...] = (
    EMPLOYEE,
    SUPPLIER,
    PRODUCT,
    CUSTOMER,
    CUSTOMER_ORDER,
    CUSTOMER_ORDER_ITEM,
    SUPPLIER_ORDER,
    SUPPLIER_ORDER_ITEM,
)
TABLES: dict[str, TableSpec] = {s.name: s for s in SPECS}
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""

    def __init__(self, table: str, column: str, expected: str, found: str | None):
        self.table, self.column, self.expected, self.found = table, column, expected, found
        what = "is missing" if found is None else f"has type {found}"
        super().__init__(f"table {table}: column {column} {what}, declared {expected}")


class MissingTable(KeyError):
    """A job asked for a table that the input does not provide."""

    def __str__(self) -> str:
        return f"table {self.args[0]} is not available"


def conform(df: DataFrame, spec: TableSpec, key_type: str = "bigint") -> DataFrame:
    """Check a frame against the declared schema and return the declared columns in order.

    Raises SchemaMismatch naming the first missing or differently typed column; no value is
    cast or dropped, so nothing is silently turned into null.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    declared = spec.schema(key_type)
    for f in declared.fields:
        have = found.get(f.name)
        if have is None:
            raise SchemaMismatch(spec.name, f.name, f.dataType.simpleString(), None)
        if have.dataType != f.dataType:
            raise SchemaMismatch(
                spec.name, f.name, f.dataType.simpleString(), have.dataType.simpleString()
            )
    return df.select(*[found[f.name].name for f in declared.fields]).toDF(*declared.names)


class Tables(Mapping[str, DataFrame]):
    """The model's tables by name, read lazily from a folder or given as frames."""

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in TABLES:
                raise MissingTable(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        if self._loader is not None:
            return iter(TABLE_NAMES)
        return iter(self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def without(self, *names: str) -> Tables:
        """A copy that lacks the given tables (used to exercise failure handling)."""
        keep = {n: self[n] for n in self if n not in names}
        return Tables(keep)

    def replace(self, **frames: DataFrame) -> Tables:
        merged = {n: self[n] for n in self}
        merged.update(frames)
        return Tables(merged)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_tables(
    spark: SparkSession, folder: str, fmt: str = "parquet", key_type: str = "bigint"
) -> Tables:
    """Tables of the model stored under ``folder`` as ``<table>.parquet`` files or folders.

    Each table is read on first use, checked against its declared schema and projected to
    the declared columns, so later column pruning and filter pushdown reach the scan.
    """

    def load(name: str) -> DataFrame:
        raw = spark.read.format(fmt).load(table_path(folder, name))
        return conform(raw, TABLES[name], key_type)

    return Tables(loader=load)


def frames_from_rows(
    spark: SparkSession, rows: Mapping[str, list[dict]], key_type: str = "bigint"
) -> Tables:
    """Typed tables built from Python rows, for small fixtures; missing columns are null.

    Every column is nullable, as in tables read from files, so fixtures can hold the
    violations that the audits look for.
    """
    out = {}
    for name, items in rows.items():
        spec = TABLES[name]
        schema = T.StructType(
            [T.StructField(f.name, f.dataType, True) for f in spec.schema(key_type).fields]
        )
        data = [tuple(item.get(c) for c in schema.names) for item in items]
        out[name] = spark.createDataFrame(data, schema)
    return Tables(out)


def folder_query(fn):
    """Give a query over ``Tables`` a ``job(spark, folder, **params)`` form reading a folder."""

    def job(spark: SparkSession, folder: str, **params) -> DataFrame:
        return fn(read_tables(spark, folder), **params)

    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Run ``{fn.__name__}`` over the tables stored in ``folder``."
    fn.job = job
    return fn
