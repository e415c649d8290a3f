"""Delete runs of lines that an earlier document already had."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.work import stored, table

LONG_LINE = 50
MOST_SPREAD = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the lines in their spans, given as first and last line in turn."""

    def cut(text: str | None, span: list[int] | None) -> str | None:
        if text is None or span is None:
            return text
        lines = text.split("\n")
        ends = [0] * (len(lines) + 1)
        for first, last in zip(span[::2], span[1::2], strict=True):
            ends[first] += 1
            ends[last + 1] -= 1
        depth, kept = 0, []
        for line, change in zip(lines, ends, strict=False):
            depth += change
            if depth == 0:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def _digest(*parts: Column) -> Column:
    """128 bits that stand for a line or for two ranks in a row, so that different ones do not meet even among 10 ** 15."""
    return F.unhex(F.md5(F.concat(*parts)))


def _ranked(docs: DataFrame, run: int) -> DataFrame:
    """(doc_id, first, last, rank) of every suffix of a document's lines, ranked by its first ``run`` lines.

    Ranks start as line ids. Each doubling joins a suffix's rank with that of the suffix as many
    lines further on; a last step overlaps two ranks to reach ``run`` lines exactly. Blank lines
    are no part of the sequence.
    """
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(i.alias("first"), i.alias("last"), _digest(line).alias("rank"), (F.trim(line) != "").alias("full")),
    )
    suffixes = docs.select("doc_id", F.filter(numbered, lambda s: s["full"]).alias("s"))

    def joined(df: DataFrame, ahead: int) -> DataFrame:
        later = F.slice("s", ahead + 1, F.greatest(F.size("s"), F.lit(1)))
        pairs = F.zip_with(
            "s",
            later,
            lambda a, b: F.struct(
                a["first"].alias("first"),
                b["last"].alias("last"),
                _digest(a["rank"], b["rank"]).alias("rank"),
                b.isNotNull().alias("full"),
            ),
        )
        return df.select("doc_id", F.filter(pairs, lambda s: s["full"]).alias("s"))

    reach = 1
    while reach < run:
        ahead = min(reach, run - reach)
        suffixes, reach = joined(suffixes, ahead), reach + ahead
    return suffixes.select("doc_id", F.explode("s").alias("s")).select("doc_id", "s.first", "s.last", "s.rank")


def _long_lines(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, first, last, rank) of every line of at least ``words`` words, ranked by the line alone."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    # The length is a cheap first test: n words and the blanks between them take 2n - 1 characters.
    long = F.filter(
        numbered, lambda s: (F.length(s["line"]) >= 2 * words - 1) & (F.regexp_count(s["line"], F.lit(WORD)) >= words)
    )
    found = docs.select("doc_id", F.explode(long).alias("s"))
    return found.select("doc_id", F.col("s.at").alias("first"), F.col("s.at").alias("last"), _digest(F.col("s.line")).alias("rank"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, run: int = 2, words: int | None = None) -> DataFrame:
    """``docs`` with new texts, from which later copies of repeated line runs are gone.

    A run counts as repeated if ``run`` or more consecutive lines, blank ones aside, occur at more
    than one place. With ``words``, so does a single line of at least that many words. Suffixes of the line
    sequences that agree in their first ``run`` lines have equal ranks; each such interval of the suffix
    array keeps the copy in the smallest ``doc_id`` (the first one there) and deletes the others, but for
    lines that the copy it keeps has too. Copies that continue alike overlap, so runs go as a whole,
    whatever their length.

    All rows stay, even those left without lines, and so do null and empty texts. Rows that repeat
    a ``doc_id`` count as one document. Other columns are returned as they are, but for ``n_chars``,
    which follows the text if present.
    """
    ranked = _ranked(docs, run)
    if words is not None:
        ranked = ranked.unionAll(_long_lines(docs, words))
    ranked = stored(spark, ranked, "line-suffixes")
    place = F.struct("doc_id", "first", "last")
    intervals = ranked.groupBy("rank").agg(F.min(place).alias("kept"), F.max(place).alias("end")).where("kept < end")
    intervals = stored(spark, intervals.select("rank", "kept"), "line-intervals")
    later = ranked.join(intervals, "rank").where(place != F.col("kept"))
    overlaps = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("first") <= F.col("kept.last"))
    later = later.withColumn("first", F.when(overlaps, F.col("kept.last") + 1).otherwise(F.col("first"))).where("first <= last")
    spans = later.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.flatten(F.collect_set(F.array("first", "last"))).alias("spans")
    )
    spans = stored(spark, spans, "line-spans")
    held = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    spans = F.broadcast(spans) if held <= MOST_SPREAD else spans
    cut = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")).join(spans, F.col("doc_id") == F.col("cut_id"), "left")
    # Only texts that lose lines go to Python.
    shorter = _without(F.when(F.col("spans").isNotNull(), F.col("text")), "spans")
    cut = cut.select("row", F.when(F.col("spans").isNull(), F.col("text")).otherwise(shorter).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without later copies of repeated line runs and long lines."""
    return drop_repeated_lines(spark, table(spark, folder, "documents"), words=LONG_LINE)
