"""Turn raw documents into a training mix, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import find_leaks
from ledgerline.llm.lines import LONG_LINE, drop_repeated_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.neardup import near_duplicates
from ledgerline.llm.quality import rate_quality, toxic_ids, trusted_ids
from ledgerline.llm.work import light, stored, table


def _without(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = light(stored(spark, ids.select("doc_id").distinct(), "dropped"))
    return docs.join(ids, "doc_id", "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled good ones finds unlikely, and toxic ones."""
    rated = rate_quality(spark, docs, trusted_ids(spark, folder), toxic=toxic_ids(spark, folder))
    return _without(spark, docs, rated.where("NOT kept"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs and long lines from the texts; all documents stay."""
    return drop_repeated_lines(spark, docs, words=LONG_LINE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(spark, docs, near_duplicates(spark, docs).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    return _without(spark, docs, find_leaks(spark, docs, table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mix, with the words to take from each in ``taken``, repeats counted."""
    return mix_sources(spark, docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, storing the result of each."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
