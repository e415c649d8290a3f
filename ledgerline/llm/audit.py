"""How quality filters interact: what each removes in every order, and its fair share of all removals.

For each part of a corpus, documents are counted once by the set of filters that they fail. This gives the
number that any coalition of filters removes. Each step of each order is a difference of two coalitions.
The fair share (Shapley value) is the exact solution of a constrained least squares problem.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.work import stored, table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTS = ["n", "good", "toxic"]


def shapley_weights(players: int) -> list[list[int]]:
    """Whole numbers by which each player's row turns the worths of all coalitions into ``players!`` Shapley values.

    The values v minimise the squared gaps between each coalition's worth and the sum of its members' values,
    weighted by the Shapley kernel, while all values together make up the worth of the full coalition. The
    normal equations are solved in fractions, for all worths at once.
    """
    everyone = (1 << players) - 1
    inside = [s for s in range(1, everyone)]
    kernel = {s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count())) for s in inside}
    holds = lambda s, i: s >> i & 1
    rows = []
    for i in range(players):
        left = [sum(kernel[s] for s in inside if holds(s, i) and holds(s, j)) for j in range(players)]
        rows.append([*left, Fraction(1), *(kernel.get(s, Fraction(0)) * holds(s, i) for s in range(everyone + 1))])
    rows.append([*[Fraction(1)] * players, Fraction(0), *(Fraction(s == everyone) for s in range(everyone + 1))])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def failed(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: too short, repetitive, many capitals, odd symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    tests = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(t, 1 << i).otherwise(0) for i, t in enumerate(tests)), F.lit(0))


def _steps() -> Column:
    """Every step of every order, with the coalitions before and after it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for k, name in enumerate(order):
            i = FILTERS.index(name)
            row = {"filter_order": "".join(order), "step": k + 1, "i": i, "before": before, "after": before | 1 << i}
            steps.append(F.struct(*(F.lit(v).alias(c) for c, v in row.items())))
            before |= 1 << i
    return F.inline(F.array(*steps))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source, order of the five filters and step, with documents counted within the source.

    Filters: A fewer than 50 words; B under 65 per cent distinct words; C over 5 per cent capitals A-Z;
    D one of ``#$%&*|``; E the same text as a document with a smaller ``doc_id``, in any source. Null
    texts count as empty, null sources as the empty one. Repeated rows of one ``doc_id`` count as copies.
    Documents without a label are neither good nor toxic. An empty table gives no rows.

    Copies are found by counting: of equal texts, all but the first are copies. So only digests are
    shuffled, and equal ones are combined in each task first.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    facts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed(text).alias("fails"), F.sha2(text, 256).alias("digest")
    )
    flag = lambda c: F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c)
    facts = stored(spark, facts, "failed-filters").join(marks, "doc_id", "left")
    facts = stored(spark, facts.select("doc_id", "part", "fails", flag("good"), flag("toxic"), "digest"), "labelled-filters")

    kinds = ["part", "fails", "good", "toxic"]
    first = facts.groupBy("digest").agg(F.min(F.struct("doc_id", *kinds)).alias("f")).select("f.*")
    rows = facts.select(*kinds, F.lit(1).alias("one"), F.lit(0).alias("first"))
    rows = rows.unionAll(first.select(*kinds, F.lit(0), F.lit(1)))
    cells = rows.groupBy(*kinds).agg(F.sum("one").alias("n"), F.sum("first").alias("n_first"))

    def removed(coalition: int, count: str) -> Column:
        fails = F.col("fails").bitwiseAND(coalition) != 0
        copies = F.col("n") - F.col("n_first") if coalition & COPY else F.lit(0)
        weight = F.lit(1) if count == "n" else F.col(count)
        return F.sum(F.when(fails, F.col("n")).otherwise(copies) * weight).alias(count)

    coalitions = range(1 << len(FILTERS))
    tabled = cells.groupBy("part").agg(
        F.sum("n").alias("total"), F.array(*(F.struct(*(removed(s, c) for c in COUNTS)) for s in coalitions)).alias("worth")
    )
    fair = [
        sum((F.col("worth")[s]["n"] * w for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(len(FILTERS))
    ]
    tabled = stored(spark, tabled.withColumn("fair", F.array(*fair)), "coalitions")

    worth = lambda coalition, c="n": F.get("worth", coalition)[c]
    everyone, alone = F.lit(len(coalitions) - 1), F.expr("shiftleft(1, i)")
    gained = lambda c: worth(F.col("after"), c) - worth(F.col("before"), c)
    return tabled.select("part", "total", "worth", "fair", _steps()).select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - worth(F.col("after"))).alias("kept"),
        gained("n").alias("removed"),
        (worth(alone) - gained("n")).alias("redundant"),
        (worth(everyone) - worth(everyone - alone)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.get("fair", F.col("i")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, in all 120 orders."""
    return audit_filters(spark, table(spark, folder, "documents"), table(spark, folder, "labels"))
