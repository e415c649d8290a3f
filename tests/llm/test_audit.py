"""The filter audit against running all 120 orders one after another. All texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

from ledgerline.llm import audit

DOCS = "doc_id long, text string, source string, good string, n long, digest string"
LABELS = "doc_id long, quality int, toxic int"


def brute_force(docs, labels):
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    fails = {}
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest[text] < i,
        }
    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in (0, 1))
    rows, shares = [], Counter()
    for part in {s or "" for *_, s in docs}:
        for order in permutations("ABCDE"):
            left = {i for i, _, s in docs if (s or "") == part}
            gone = set()
            for step, f in enumerate(order, 1):
                failing = {i for i in left | gone if fails[i][f]}
                removed = failing & left
                left, redundant, gone = left - removed, failing & gone, gone | removed
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in left | gone)
                shares[part, f] += len(removed)
                rows.append((part, "".join(order), step, len(left), len(removed), len(redundant), alone, len(removed & good), len(removed & toxic)))
    return sorted((*r, shares[r[0], r[1][r[2] - 1]]) for r in rows)


def test_counts_match_all_orders_run_one_by_one(spark):
    r = random.Random(8)
    vocabulary = ["apple", "Pear", "FIG", "plum", "é", "50%", "kiwi", *(f"w{i}" for i in range(60))]
    texts = [" ".join(r.choices(vocabulary[: r.choice([3, 67])], k=r.randint(0, 120))) for _ in range(250)]
    texts += [None, "", " \t\n", " " * 60, "x " * 49 + "x", " ".join(f"u{i}" for i in range(50)), "A" * 50_000]
    texts += r.choices(texts, k=120)
    docs = [(i, t, r.choice([None, "", "a", "b"])) for i, t in enumerate(texts)]
    labels = [(i, r.choice([None, 0, 1]), r.choice([None, 0, 1])) for i in range(0, 500, 2)]
    frame = spark.createDataFrame([(*d, "x", 7, "x") for d in docs], DOCS).repartition(3)
    found = audit.audit_filters(spark, frame, spark.createDataFrame(labels + labels[:5], LABELS))
    assert sorted(tuple(x) for x in found.collect()) == brute_force(docs, labels)
    assert audit.audit_filters(spark, frame.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_fair_shares_of_a_game_solved_by_hand():
    # Worths of {}, {1}, {2}, {1, 2}: the first player gets (10 + 15) / 2, the second (5 + 10) / 2.
    assert [sum(w * v for w, v in zip(row, [0, 10, 5, 20], strict=True)) / 2 for row in audit.shapley_weights(2)] == [12.5, 7.5]
