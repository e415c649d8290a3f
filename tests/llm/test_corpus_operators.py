"""Corpus operators against brute force on small made-up texts, odd rows included."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language, lines, mixing, neardup, quality, secrets, substrings, topk, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string"


def prose(seed: int, n: int, letters: str = "aeinorstlu") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 8))) for _ in range(n))


BASE = prose(1, 120)
TEXTS = [
    None,
    "",
    "  \n \n",
    BASE,
    BASE,
    BASE.replace(" ", "  ", 3) + " end",
    prose(2, 60) + " " + BASE[100:420],
    "é" * 450,
    prose(3, 3),
    "one two\nthree four\nfive six\n" + prose(4, 10),
    prose(5, 10) + "\none two\n\nthree four\nfive six",
    prose(6, 4000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_secrets_are_found_by_form_and_by_randomness(spark, empty):
    # All credentials here are made up for the test.
    key = "Zx8Qp2Lm9Vt4Rk7Wy1Bn6Hc3Jd5Fg0SaUe"
    texts = [f"é password = '{'a' * 12}' x", "token: short", "AKIA" + "B2" * 8, "f" * 15 + " " + "0f" * 8, f"see {key}.", None]
    rows = {r["doc_id"]: r for r in secrets.find_secrets(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0]["spans"] == "assign:2:26"
    assert rows[0]["base_sha256"] == hashlib.sha256(b"assign:2:26").hexdigest()
    assert [rows[i]["spans"] for i in (1, 5)] == ["", ""]
    assert rows[2]["n_access"] == 1 and rows[3]["spans"] == "hex:16:32"
    assert rows[4]["spans"] == f"random:4:{4 + len(key)}"
    assert secrets.find_secrets(spark, empty).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    rows = mixing.mix_sources(spark, docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    sizes = {s: sum(r["size"] for r in rows if r["source"] == s) for s in ("s1", "s2", None)}
    assert sum(sizes.values()) == sum(len((t or "").split()) for t in TEXTS)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 1
    assert sorted(rows, key=lambda r: r["doc_id"]) == sorted(mixing.mix_sources(spark, docs).collect(), key=lambda r: r["doc_id"])
    assert mixing.mix_sources(spark, empty).count() == 0


def edited(seed: int, n: int) -> list[str]:
    """Copies of one text, or of earlier copies, with a few words changed in each."""
    r = random.Random(seed)
    found = [[f"w{i}" for i in range(150)]]
    for k in range(1, n):
        words = list(found[0] if k % 5 else r.choice(found))
        for _ in range(r.choice([1, 3, 5, 8])):
            words[r.randrange(len(words))] = f"e{r.randrange(10**6)}"
        found.append(words)
    return [" ".join(words) for words in found[1:]]


def test_near_duplicates_match_brute_force(spark, docs, empty):
    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    texts = TEXTS + edited(3, 150)
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts))[len(TEXTS) :], "doc_id long, text string"))
    sets = [runs(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                joined = {group[i], group[j]}
                group = [min(joined) if g in joined else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in neardup.near_duplicates(spark, docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in got} and len(got) == len(texts)
    assert neardup.near_duplicates(spark, empty).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    letters = {"aa": "abcdefgh", "bb": "mnopqrst"}
    known = [(prose(s, 40, x), lang) for s in range(5) for lang, x in letters.items()] + [("ab", None)]
    known = spark.createDataFrame(known, "text string, lang string")
    asked = [prose(9, 5, letters["aa"]), prose(9, 5, letters["bb"]), None, "12 34", ""]
    asked = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify_languages(spark, known, asked).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_languages(spark, empty, asked).collect()} == {"und"}


def test_archives_round_trip_and_damage_is_skipped(spark, tmp_path):
    long = "WARC/1.1\r\n" + "ü" * 100
    pages = [(3, "http://a/\r\nb", long), (1, None, long), (2, "u", ""), (4, "u", None), (5, "u", "short")]
    warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).where("status = 'record'").collect()}
    assert len(rows) == 5 and rows[3]["record_type"] == "revisit" and rows[3]["refers_to"] == 1
    assert bytes(rows[1]["payload"]).decode() == long and rows[3]["payload_bytes"] == len(long.encode())

    files = sorted((tmp_path / "w").glob("part-*.gz"))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in files)
    sound = list(warc.salvage(data))
    # Corrupt one record on purpose: later ones must still be found.
    start, end, _ = sound[1]
    broken = data[: start + 20] + b"?" * 40 + data[start + 60 :]
    again = list(warc.salvage(broken))
    assert [x for x in again if x[2] is None] == [(start, end, None)]
    assert [x for x in again if x[2]] == [x for x in sound if x[0] != start]
    members = [gzip.compress(data[a:b]) for a, b, _ in sound]
    bad = members[0] + members[1][: len(members[1]) // 2] + members[2]
    assert [m for _, _, m in warc.inflate(bad)][-1] == data[sound[2][0] : sound[2][1]]


def test_quality_rejects_noise_only(spark, empty):
    good = [(i, prose(i, 400), "en") for i in range(40)]
    noise = [(100, "#%&! " * 80, "en"), (101, None, "en"), (102, "", None)]
    docs = spark.createDataFrame(good + noise, "doc_id long, text string, lang string")
    kept = quality.rate_quality(spark, docs, spark.range(30)).where("kept").select("doc_id").collect()
    assert {r[0] for r in kept} == {*range(40), 101, 102}
    assert quality.rate_quality(spark, docs, spark.range(0)).where("kept").count() == 43
    assert quality.rate_quality(spark, empty, spark.range(3)).count() == 0


def test_quality_rejects_insults_in_ordinary_prose(spark):
    # The insults are made-up words of the test; the prose around them is ordinary.
    r = random.Random(8)
    common = prose(7, 300).split()
    texts = [" ".join(r.choices(common, k=200)) for _ in range(540)]
    for i in range(500, 540):
        texts[i] += f" Zounderkite, {common[i % 9]} zounderkite! {common[i % 7]} gnashgab. You gnashgab"
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(900, None, "en")], "doc_id long, text string, lang string")
    kept = quality.rate_quality(spark, docs, spark.range(480), toxic=spark.range(500, 530)).where("kept").select("doc_id").collect()
    assert {r[0] for r in kept}.isdisjoint(range(500, 540)) and len(kept) >= 495 and 900 in {r[0] for r in kept}


def test_leaks_are_found_in_any_order(spark, docs, empty):
    item = [f"w{i}" for i in range(20)]
    moved = " ".join(["x", *item[10:], "between", *item[:10], "y"])
    rows = [(1, moved), (2, " ".join(item[:6])), (3, ", ".join(item).upper()), (4, None)]
    found = decontaminate.find_leaks(
        spark,
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"], r["covered_words"]) for r in found.collect()} == {(1, 7, 20), (3, 7, 20)}
    assert decontaminate.find_leaks(spark, docs, empty.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_later_copies_of_line_runs_go(spark, docs, empty):
    texts = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark, docs).collect()}
    assert texts[10] == prose(5, 10)
    assert {i: t for i, t in texts.items() if i != 10} == {i: t for i, t in enumerate(TEXTS) if i != 10}
    assert lines.drop_repeated_lines(spark, docs).columns == docs.columns
    assert lines.drop_repeated_lines(spark, empty).count() == 0


def test_later_copies_of_one_long_line_go(spark):
    long, short = prose(20, 50), prose(21, 49)
    texts = [f"a\n{long}\nb\n{short}", f"c\n{long}\nd", f"{short}\ne", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(spark, docs, words=50).collect()}
    assert found == {0: texts[0], 1: "c\nd", 2: texts[2], 3: ""}


def test_nearest_vectors_match_brute_force(spark):
    r = random.Random(5)
    vectors = [(i, [r.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(60)]
    odd = [(100, None), (101, [float("nan")] * 6), (102, [None] * 6), (103, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    cells = {i: [int(256 * x // 1) for x in v] for i, v in vectors}
    expected = []
    for q in range(0, 60, 10):
        ranked = sorted((-sum(a * b for a, b in zip(cells[q], v, strict=True)), i) for i, v in cells.items() if i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked[:5])]
    got = topk.nearest_vectors(spark, table, F.col("vec_id") % 10 == 0, block=4).collect()
    assert sorted(map(tuple, got)) == expected
    assert topk.nearest_vectors(spark, table.where("vec_id > 99"), F.lit(True)).count() == 0


def test_repeated_substrings_match_brute_force(spark, docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    places = {}
    for i, b in enumerate(data):
        for at in range(len(b) - 199):
            places.setdefault(b[at : at + 200], []).append((i, at))
    gone = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            gone[i][at : at + 200] = b"\1" * 200
    got = {r["doc_id"]: r for r in substrings.remove_repeats(spark, docs).collect()}
    for i, b in enumerate(data):
        kept = bytes(x for x, cut in zip(b, gone[i], strict=True) if not cut)
        assert (got[i]["n_bytes"], got[i]["n_removed"], bytes(got[i]["kept"])) == (len(b), sum(gone[i]), kept)
    assert substrings.remove_repeats(spark, empty).count() == 0
