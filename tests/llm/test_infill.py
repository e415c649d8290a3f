"""Fill-in-middle examples against a plain count of units, character by character. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import infill
from ledgerline.llm.grams import pieces

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def mixed_text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(["word", "A", " ", "\n", "é", "漢", "😀", "<", "P", ">", "zx", "9"]) for _ in range(n))


TEXTS = [None, "", " ", "one", "é", "漢字かな", "a b", "<P> in a text", "x<S>", "<M>", "<<P", *(mixed_text(i, i * 7) for i in range(1, 60)), mixed_text(99, 90_000)]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_a_plain_count_and_give_the_text_back(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "a null id", "x", 1), (3, "one", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long").repartition(3)
    found = infill.fill_in_middle(docs).withColumn("back", infill.original("output", "form")).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in found:
        assert tuple(r)[1:6] == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == texts[r["doc_id"]]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("reordered, suffix_first, form", [(0, 0, "plain"), (100, 0, "psm"), (100, 100, "spm")])
def test_shares_of_the_forms_are_parameters(spark, reordered, suffix_first, form):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words, here").alias("text"))
    made = infill.fill_in_middle(docs, reordered=reordered, suffix_first=suffix_first)
    assert [r["form"] for r in made.select("form").distinct().collect()] == [form]


def test_lanes_lead_to_every_unit():
    import pyarrow as pa

    texts = ["", mixed_text(5, 3000), "", "a", mixed_text(6, 300)]
    (_, offsets, data), = pieces(pa.array(texts))
    lanes = infill.skip_list(offsets, data)
    assert len(lanes) == 4 and len(lanes[1].units) < len(lanes[0].units) / 8
    units = [UNIT.findall(t) for t in texts]
    for rank in [*range(0, 2700, 53), 10**6]:
        ranks = np.array([min(rank, len(u)) for u in units])
        want = [len("".join(u[:k])) for u, k in zip(units, ranks, strict=True)]
        assert infill.places(lanes, ranks).tolist() == want
