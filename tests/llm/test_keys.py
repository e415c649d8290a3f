"""Keys of letters of one case. All of them are made up for the test."""

import random
import string

from ledgerline.llm import secrets


def test_keys_of_one_letter_case_are_found(spark):
    r = random.Random(4)
    keys = ["".join(r.choices(letters + string.digits, k=40)) for letters in (string.ascii_lowercase, string.ascii_uppercase) for _ in range(10)]
    texts = [*keys, "this-is-the-address-of-an-ordinary-page-2024", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaz1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_random"] for r in secrets.find_secrets(spark, docs).collect()}
    assert sum(found[i] for i in range(20)) >= 18 and found[20] == found[21] == 0
