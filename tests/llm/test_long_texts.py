"""Benchmark leaks against tiling word by word, and in a very repetitive text. All texts are made up."""

import random

import pyarrow as pa

from ledgerline.llm import decontaminate
from ledgerline.llm.work import BATCH_BYTES, stored


def tiled(left, right, size):
    """Words of ``right`` covered by tiling it with the longest common passages of unmarked words."""
    marked, covered = (set(), set()), 0
    while True:
        best = (0,)
        for diagonal in range(-len(right), len(left)):
            n = 0
            for i in range(max(0, diagonal), len(left) + 1):
                j = i - diagonal
                if i < len(left) and j < len(right) and left[i] == right[j] and i not in marked[0] and j not in marked[1]:
                    n += 1
                    continue
                if n > best[0]:
                    best = (n, i - n, j - n)
                n = 0
        if best[0] < size:
            return covered
        n, i, j = best
        marked[0].update(range(i, i + n))
        marked[1].update(range(j, j + n))
        covered += n


def test_leaks_match_tiling_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PAIRS", 50)
    r = random.Random(9)
    words = lambda n: r.choices("abc" if n % 2 else "abcdefgh", k=n)
    items = [words(r.randint(3, 30)) for _ in range(12)]
    texts = [words(r.randint(0, 60)) for _ in range(40)] + [items[3][::-1] + items[3][5:] + items[3][:5]]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{key} long, text string")
    found = decontaminate.find_leaks(spark, frame(texts, "doc_id"), frame(items, "item_id"), seed_words=3)
    counts = {(d, i): tiled(t, x, 3) for d, t in enumerate(texts) for i, x in enumerate(items)}
    want = {k: n for k, n in counts.items() if n and n >= 0.5 * len(items[k[1]])}
    assert {(x["doc_id"], x["item_id"]): x["covered_words"] for x in found.collect()} == want and len(want) > 20


def test_a_word_repeated_without_end_is_tiled(spark):
    docs = spark.createDataFrame([(1, "so " * 200_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "so " * 300), (2, "so " * 6 + "it is " * 10)], "item_id long, text string")
    (found,) = decontaminate.find_leaks(spark, docs, items).collect()
    assert (found["item_id"], found["covered_words"]) == (1, 300)


def test_long_texts_go_to_python_a_few_at_a_time(spark):
    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_bytes": [batch.nbytes]})

    texts = spark.range(0, 2000, numPartitions=1).selectExpr("id", "repeat('made up ', 2000) AS text")
    batches = [r["n_bytes"] for r in stored(spark, texts.mapInArrow(held, "n_bytes bigint"), "batch-sizes").collect()]
    assert sum(batches) > 32_000_000
    assert max(batches) < 5_000_000
    assert spark.conf.get(BATCH_BYTES, None) is None
