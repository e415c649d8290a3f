"""Column expressions shared by the reports: day gaps, names, months, states, means, order.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_between(later: str, earlier: str) -> Column:
    """Whole calendar days from ``earlier`` to ``later``; negative kept; null if either is null."""
    return F.datediff(F.col(later), F.col(earlier))


def pay_days() -> Column:
    return days_between("custorderpaymentrecd", "custorderrecddate")


def ship_days() -> Column:
    return days_between("custordershipdate", "custorderrecddate")


def delivery_days() -> Column:
    return days_between("suporderrecddate", "supordersenddate")


def full_name(first: str, last: str) -> Column:
    """First name, one space, last name exactly as stored; null if either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def year_month(date_col: str) -> Column:
    """Calendar year and month of a date as ``YYYY-MM``; null for a null date."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def state_code(col: str) -> Column:
    """A state code with trailing blanks removed; case and other spelling are kept."""
    return F.rtrim(F.col(col))


def mean_of(total: str | Column, n: str | Column) -> Column:
    """A double mean from a partial sum and count; null when the count is zero."""
    total = F.col(total) if isinstance(total, str) else total
    n = F.col(n) if isinstance(n, str) else n
    return F.try_divide(total.cast("double"), n.cast("double"))


def money_mean(col: str) -> Column:
    """Mean of a decimal column as a double: exact decimal sum over the count of non-nulls."""
    return mean_of(F.sum(col), F.count(col))


def down(col: str) -> Column:
    """Descending, with nulls treated as the largest value (first)."""
    return F.col(col).desc_nulls_first()


def up(col: str) -> Column:
    """Ascending, with nulls treated as the largest value (last)."""
    return F.col(col).asc_nulls_last()


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """A report's final global order."""
    return df.orderBy(*order)
