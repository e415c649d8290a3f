"""States, ZIPs, phones and e-mails of all parties in one written form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.model import Tables, read_tables
from ledgerline.operators.quality import normal_text
from ledgerline.session import new_work_folder, stored

PARTIES = {  # party: table, key, prefix of its contact columns
    "customer": ("customer_account", "custid", "cust"),
    "supplier": ("supplier_account", "supplierid", "supplier"),
    "employee": ("employee", "empid", "emp"),
}
CONTACTS = ["state", "zip", "phone", "email"]
BLANKS = r"(?U)^\s+|\s+$"


def standardise_contacts(t: Tables, invalid_path: str) -> DataFrame:
    """Two capitals for a state, five digits for a ZIP, ``(AAA)BBB-CCCC`` for a phone, lower case for an e-mail.

    What cannot be brought into this form becomes null and is written, as stored, to ``invalid_path``.
    Standardising the result again changes nothing.
    """
    rows = []
    for party, (table, key, prefix) in PARTIES.items():
        raw = [F.col(f"{prefix}{c}").alias(f"raw_{c}") for c in CONTACTS]
        rows.append(t[table].select(F.lit(party).alias("party"), F.col(key).alias("party_id"), *raw))
    state = F.upper(F.regexp_replace("raw_state", "[^A-Za-z]", ""))
    area = F.regexp_extract(F.regexp_replace("raw_zip", BLANKS, ""), r"^([0-9]{5})(-[0-9]{4})?$", 1)
    digits = F.regexp_replace(F.regexp_replace("raw_phone", "[^0-9]", ""), "^1(?=[0-9]{10}$)", "")
    phone = F.regexp_replace(digits, "^(...)(...)(....)$", "($1)$2-$3")
    email = normal_text(F.lower("raw_email"))
    contacts = reduce(DataFrame.unionAll, rows).select(
        "*",
        F.when(F.length(state) == 2, state).alias("state"),
        F.when(area != "", area).alias("zip"),
        F.when(F.length(digits) == 10, phone).alias("phone"),
        email.alias("email"),
    )
    contacts = stored(contacts.withColumn("email", F.when(F.col("email") != "", F.col("email"))), "contacts")
    values = F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"raw_{c}").alias("value"), F.col(c).alias("valid")) for c in CONTACTS))
    invalid = contacts.select("party", "party_id", F.inline(values)).where("value IS NOT NULL AND valid IS NULL")
    invalid.drop("valid").write.parquet(invalid_path)
    return contacts.select("party", "party_id", *CONTACTS)


def standardise_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``standardise_contacts`` over a folder; invalid values go to a new shared work folder."""
    return standardise_contacts(read_tables(spark, folder), f"{new_work_folder(spark, 'contacts')}/invalid")


def _contacts_sql(party: str) -> str:
    table, key, p = PARTIES[party]
    digits = f"regexp_replace({p}phone, '[^0-9]', '', 'g')"
    return f"""
SELECT '{party}' AS party, {key} AS party_id,
       CASE WHEN length(regexp_replace({p}state, '[^A-Za-z]', '', 'g')) = 2
            THEN upper(regexp_replace({p}state, '[^A-Za-z]', '', 'g')) END AS state,
       CASE WHEN regexp_full_match(trim({p}zip), '[0-9]{{5}}(-[0-9]{{4}})?') THEN trim({p}zip)[:5] END AS zip,
       CASE WHEN length({digits}) = 10 OR ({digits} LIKE '1%' AND length({digits}) = 11)
            THEN '(' || right({digits}, 10)[:3] || ')' || right({digits}, 7)[:3] || '-' || right({digits}, 4) END AS phone,
       nullif(nfc_normalize(lower(trim({p}email))), '') AS email
FROM {table}"""


STANDARDISE_CONTACTS_SQL = "\nUNION ALL".join(_contacts_sql(p) for p in PARTIES)
