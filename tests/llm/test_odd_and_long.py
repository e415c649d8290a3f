"""Brute force for secrets, the mix and archives; texts with very many matches. All credentials are made up."""

import hashlib
import random
import re
import time

import pytest

from ledgerline.llm import mixing, secrets, warc

FORMS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def known_spans(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text):
            if len(m[group]) >= least:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(found))


def test_known_forms_match_brute_force(spark):
    r = random.Random(6)
    bits = ["Password = ", "api_key:'", "TOKEN=", "secret", "AKIA", "é", "\U0001f600", "\n", " ", "0af3" * 4, "9b" * 3, "B7Q" * 5, "x.y-z/" * 2]
    texts = ["".join(r.choices(bits, k=r.randint(0, 60))) for _ in range(300)] + ["0123456789abcdef \U0001f600" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x["doc_id"]: x["base_sha256"] for x in secrets.find_secrets(spark, docs).collect()}
    assert got == {i: hashlib.sha256(known_spans(t).encode()).hexdigest() for i, t in enumerate(texts)}


def test_a_text_with_very_many_matches_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "0123456789abcdef " * 200_000)], "doc_id long, text string")
    begun = time.monotonic()
    [row] = secrets.find_secrets(spark, docs).collect()
    assert row["n_hex"] == 200_000 and row["spans"].endswith("hex:3399983:3399999")
    assert time.monotonic() - begun < 90


def test_longer_documents_are_drawn_more_often_as_their_chances_say(spark):
    rows = [(i, "a", "w " * 10) for i in range(1000)]
    rows += [(i, "b", "w") for i in range(1000, 3000)] + [(i, "b", "w " * 8) for i in range(3000, 4000)]
    got = mixing.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    drawn = lambda size: [x["taken"] > 0 for x in got if x["source"] == "b" and x["size"] == size]
    # Of b's 10,000 words the mix wants two sevenths of 20,000. Sizes 1 and 8 have one and four binary digits.
    chance = 20_000 * 2 / 7 / (2000 * 1 + 8000 * 4)
    assert sum(drawn(1)) / 2000 == pytest.approx(chance, abs=0.04)
    assert sum(drawn(8)) / 1000 == pytest.approx(4 * chance, abs=0.06)
    assert sum(x["taken"] for x in got if x["source"] == "b") == round(20_000 * 2 / 7)


def test_pages_without_an_id_are_archived(spark, tmp_path):
    text = "p" * 200
    pages = [(None, "u", text), (4, "u", text), (None, "u", "q" * 200), (None, "u", "q" * 200), (5, None, None)]
    warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = warc.read_archives(spark, str(tmp_path / "w")).where("status = 'record'").collect()
    got = sorted((str(x["page_id"]), x["record_type"], str(x["refers_to"]), x["payload_bytes"]) for x in found)
    assert got == [
        ("4", "response", "None", 200),
        ("5", "response", "None", 0),
        ("None", "response", "None", 200),
        ("None", "response", "None", 200),
        ("None", "revisit", "4", 200),
    ]
