"""Small groups beside large ones, and columns that share a name with an operator's own. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, lines, mixing, quality, topk


def prose(seed: int, n: int, letters: str) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(n))


def test_rare_languages_of_one_script_are_told_apart(spark):
    # Two made-up languages have the same letters, each in an order of its own, and one text in a thousand.
    first, second = "αβγδεζ", "ζεδγβα"
    rare = lambda order, seed: " ".join(order[i % 6 :] + order[: i % 6] for i in random.Random(seed).choices(range(6), k=40))
    large = spark.range(4000).select(F.concat_ws(" ", *(F.sha2(F.concat("id", F.lit(f"/{i}")), 256) for i in range(12))).alias("text"), F.lit("en").alias("lang"))
    known = [(rare(o, s), lang) for s in range(2) for o, lang in ((first, "xa"), (second, "xb"))]
    asked = spark.createDataFrame([(i, rare((first, second)[i % 2], 50 + i)) for i in range(20)], "doc_id long, text string")
    found = language.identify_languages(spark, large.unionAll(spark.createDataFrame(known, "text string, lang string")), asked)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {i: ("xa", "xb")[i % 2] for i in range(20)}
    assert all(r["score"] > 0.99 for r in found.collect())


def test_vectors_of_every_length_are_searched(spark):
    r = random.Random(2)
    vectors = {i: [r.choice([-1.0, 0.0, 0.5, 3.0]) for _ in range(3 if i % 5 else 7)] for i in range(80)} | {90: [1.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    want = []
    for q in vectors:
        same = [i for i in vectors if i != q and len(vectors[i]) == len(vectors[q])]
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], vectors[i], strict=True)), i) for i in same)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, topk.nearest_vectors(spark, table, F.lit(True)).collect())) == want


@pytest.mark.parametrize("text, kept", [("la la\nla la\nla la", "la la\nla la"), ("la la\n" * 6 + "so", "la la\nla la\nso"), ("a\nb\nc\na\nb", "a\nb\nc")])
def test_the_first_copy_of_overlapping_runs_stays_whole(spark, text, kept):
    docs = spark.createDataFrame([(1, text), (2, "x\n" + kept)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark, docs).collect()}
    assert found == {1: kept, 2: "x"}


def test_extra_columns_with_the_names_of_inner_ones_pass_through(spark):
    extra = ["id", "spans", "cut_id", "share", "whole", "missing", "cut", "from_source", "row", "name", "bits", "model", "plan"]
    rows = [(i, prose(i, 30, "abcdefg") + "\none\ntwo", "en", f"s{i % 2}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select("*", *(F.lit(7).alias(c) for c in extra))
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "taken"] and mixed.count() == 12
    cut = lines.drop_repeated_lines(spark, docs)
    assert cut.columns == docs.columns and cut.where("text LIKE '%two'").count() == 1
    assert cut.select(*extra).distinct().count() == 1
    assert quality.rate_quality(spark, docs, spark.range(9), toxic=spark.range(9, 10)).count() == 12


def test_runs_of_bytes_count_however_rare_they_are(spark):
    # The made-up word stands once in each of 20 long texts, so its letters are far below one part in 4,096.
    rows = [(i, prose(i, 2000, "abcdefg") + " qjzv", "en") for i in range(20)] + [(100, "qjzv", "en"), (101, "vjqz", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rated = {r["doc_id"]: r["perplexity"] for r in quality.rate_quality(spark, docs, spark.range(20)).collect()}
    assert rated[100] < 0.9 * rated[101]
