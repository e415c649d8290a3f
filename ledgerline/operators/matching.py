"""Customer accounts that may belong to one person because their names hardly differ."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.model import Tables, folder_query
from ledgerline.session import stored


@F.pandas_udf(T.StringType())
def plain_name(s: pd.Series) -> pd.Series:
    """Lower case without accents, single spaces between words; null stays null."""

    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        name = name.lower()
        if not name.isascii():
            name = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return re.sub(r"\s+", " ", name).strip()

    return s.map(plain, na_action="ignore")


def one_slip_apart(a: str, b: str) -> Column:
    """Whether one character added, missing or replaced, or two neighbours swapped, turns one text into the other."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a) - 1),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
        == F.col(b),
    )
    edits = F.levenshtein(a, b)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


@folder_query
def similar_customer_accounts(t: Tables) -> DataFrame:
    """Pairs of accounts in one ZIP area whose names are equal or one slip apart.

    Names one slip apart have a form in common if each is also written with any one character left out.
    So only names that share such a form are compared, not all those of an area. Each different name of an
    area is compared once, and the accounts that bear it are joined afterwards.
    """
    area = F.substring(F.regexp_replace("custzip", r"(?U)^\s+|\s+$", ""), 1, 5)
    filled = [F.col(c).rlike(r"(?U)\S") for c in ("custfname", "custlname", "custzip")]
    accounts = t["customer_account"].where(filled[0] & filled[1] & filled[2]).select(
        "custid", area.alias("area"), plain_name(F.concat_ws(" ", "custfname", "custlname")).alias("name")
    )
    accounts = stored(accounts, "plain-names")
    names = accounts.groupBy("area", "name").agg(F.count("*").alias("n"))

    places = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(places, lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    forms = names.select("area", "name", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))).alias("form"))
    forms = stored(forms.select(F.xxhash64("area", "form").alias("form"), "area", "name"), "name-forms")
    close = forms.withColumnRenamed("name", "name_a").join(forms.withColumnRenamed("name", "name_b"), ["form", "area"])
    close = close.where((F.col("name_a") < F.col("name_b")) & one_slip_apart("name_a", "name_b"))
    pairs = close.select("area", "name_a", "name_b").distinct()
    pairs = stored(pairs.unionAll(names.where("n > 1").select("area", "name", "name")), "name-pairs")

    side = lambda s: accounts.select(F.col("custid").alias(s), "area", F.col("name").alias(f"name_{s}"))
    same = F.col("name_a") == F.col("name_b")
    found = pairs.join(side("a"), ["area", "name_a"]).join(side("b"), ["area", "name_b"]).where(~same | (F.col("a") < F.col("b")))
    return found.select(F.least("a", "b").alias("custid_a"), F.greatest("a", "b").alias("custid_b"), same.alias("same_name"))


SIMILAR_CUSTOMER_ACCOUNTS_SQL = r"""
WITH k AS (
  SELECT custid, trim(custzip)[:5] AS area,
         trim(regexp_replace(strip_accents(lower(custfname || ' ' || custlname)), '\s+', ' ', 'g')) AS name
  FROM customer_account WHERE trim(custfname) <> '' AND trim(custlname) <> '' AND trim(custzip) <> ''
)
SELECT a.custid AS custid_a, b.custid AS custid_b, a.name = b.name AS same_name
FROM k a JOIN k b ON a.area = b.area AND a.custid < b.custid AND damerau_levenshtein(a.name, b.name) <= 1
"""
