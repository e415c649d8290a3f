"""Exact duplicates against a dictionary of texts. All texts are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import exact

SCHEMA = "doc_id long, text string, keep string, h string, owner string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def check(spark, texts, parts):
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lowered(t)].append(i)
    found = exact.exact_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = lowered(texts[r["doc_id"]])
        group = groups[text]
        want = (max(group), len(group), r["doc_id"] == max(group), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(r)[1:] == want


def test_equal_texts_match_a_dictionary(spark):
    r = random.Random(3)
    few = ["".join(r.choices("aAbBéÉ ", k=r.randint(0, 4))) for _ in range(2000)]
    check(spark, [None, "", "É", "é", "Ab", "aB", "x" * 300_000, "X" * 300_000, *few], parts=5)


def test_one_group_may_hold_most_rows(spark):
    check(spark, ["the same Text"] * 3000 + [f"text {i}" for i in range(1500)], parts=7)


def test_copies_are_counted_without_moving_their_texts(spark, monkeypatch):
    plans, stored = {}, exact.stored

    def noted(spark, df, label):
        plans[label] = df._jdf.queryExecution().toString()
        return stored(spark, df, label)

    monkeypatch.setattr(exact, "stored", noted)
    check(spark, ["the same Text"] * 50 + ["another"], parts=3)
    assert "text_sha256" in plans["copies"] and "normal" not in plans["copies"]


def test_texts_in_a_crowded_place_are_still_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact, "SPARE", 0)
    monkeypatch.setattr(exact, "MOST", 12)
    check(spark, [f"text {i // 2 if i % 3 else i}" for i in range(9000)], parts=4)


def test_empty_tables_and_null_ids(spark):
    assert exact.exact_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (1, "b"), (1, "b"), (None, "b")], "doc_id long, text string")
    found = sorted((tuple(r)[:4] for r in exact.exact_duplicates(spark, docs).collect()), key=str)
    assert found == [(1, 1, 3, True)] * 2 + [(None, 1, 3, False)] + [(None, None, 2, True)] * 2


@pytest.mark.parametrize("values", [[0], [5], [0, 0, 1], [3, 3, 900, 901, 2**40], [*range(0, 10**6, 997)]])
def test_golomb_code_round_trip(values):
    assert exact.decode(len(values), *exact.encode(np.array(values))).tolist() == values


def test_golomb_code_takes_few_bits():
    values = np.sort(np.random.default_rng(1).integers(0, 2**24, 2**17))
    _, high, low = exact.encode(values)
    assert 8 * (len(high) + len(low)) < 9.5 * len(values)
