"""Line removal against a plain search for repeated runs, on small texts of few different lines."""

import random

import pytest

from ledgerline.llm.lines import drop_repeated_lines


def plain_removal(docs: dict[int, str | None], run: int, words: int | None) -> dict[int, str | None]:
    """Texts without every place of a repeated run but the first, whose own lines stay."""
    places: dict[tuple[str, ...], list[tuple[int, int, int]]] = {}
    for doc_id, text in docs.items():
        full = [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        for k in range(len(full) - run + 1):
            part = full[k : k + run]
            places.setdefault(tuple(line for _, line in part), []).append((doc_id, part[0][0], part[-1][0]))
        for i, line in full:
            if words is not None and len(line.split()) >= words:
                places.setdefault((line,), []).append((doc_id, i, i))
    gone = set()
    for found in places.values():
        doc, first, last = min(found)
        kept = {(doc, i) for i in range(first, last + 1)}
        gone |= {(d, i) for d, a, b in found if (d, a, b) != min(found) for i in range(a, b + 1)} - kept
    cut = lambda d, text: "\n".join(line for i, line in enumerate(text.split("\n")) if (d, i) not in gone)
    return {d: text if text is None else cut(d, text) for d, text in docs.items()}


@pytest.mark.parametrize(("run", "words"), [(2, None), (2, 3), (3, None), (5, 2)])
def test_removal_matches_a_plain_search(spark, run, words):
    draw = random.Random(run)
    lines = ["a", "b", "la la", "one two three", "", "é", " "]
    docs = {i: "\n".join(draw.choices(lines, k=draw.randrange(14))) for i in range(40)} | {40: None, 41: "\n" * 9}
    docs |= {42: docs[3], 43: "\n".join(["la la"] * 12)}
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    assert dict(drop_repeated_lines(spark, table, run, words).collect()) == plain_removal(docs, run, words)
