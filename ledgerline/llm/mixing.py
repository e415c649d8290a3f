"""Mix the sources of a corpus to target weights by drawing documents in Pareto order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.work import stored, table

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def _shared(rows: DataFrame, total: Column, name: Column, *groups: str) -> DataFrame:
    """``rows`` with the ``part`` of ``total`` that each gets by ``weight``, none above its ``ceiling``.

    Rows reach their ceiling in order of ceiling over weight. Going down that order, the first
    row that stays below its ceiling fixes what the rest get per unit of weight.
    """
    order = Window.partitionBy(*groups).orderBy(F.col("ceiling") / F.col("weight"), name)
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level)
    below = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    first = F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    part = F.least("ceiling", F.coalesce(first * F.col("weight"), F.col("ceiling")))
    return rows.withColumn("part", part).drop("level", "weight", "ceiling")


def _plan(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Per source and size class: sure copies of each document and the chance of one more.

    Sources share the corpus by ``weights``. A source's target is shared among its size classes
    so that the copies expected of a document grow with its class. The windows hold one row for
    each source, and one for each of a source's classes, at most 64.
    """
    classes = sizes.groupBy("source", "class").agg(F.sum("size").alias("words"))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    sources = sources.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    everything = F.sum("source_size").over(Window.partitionBy())
    targets = _shared(sources.withColumn("all", everything), F.col("all"), F.col("source").asc_nulls_last())
    targets = targets.select(F.col("source").alias("from_source"), "source_size", F.col("part").alias("target"))
    rows = classes.join(targets, F.col("source").eqNullSafe(F.col("from_source"))).drop("source")
    rows = rows.withColumn("weight", F.greatest(F.col("words") * F.col("class"), F.lit(1)).cast("double"))
    rows = rows.withColumn("ceiling", F.col("words") * F.lit(float(most)))
    rows = _shared(rows, F.col("target"), F.col("class"), "from_source")
    copies = F.when(F.col("words") > 0, F.col("part") / F.col("words")).otherwise(F.lit(0.0))
    sure = F.sum(F.floor(copies) * F.col("words")).over(Window.partitionBy("from_source"))
    return rows.select(
        "from_source",
        F.col("class").alias("from_class"),
        "source_size",
        "target",
        F.floor(copies).alias("whole"),
        (copies - F.floor(copies)).alias("share"),
        (F.round("target").cast("bigint") - sure).alias("missing"),
    )


def _pareto(key: Column, share: Column, seed: int) -> Column:
    """Rank of a document: random odds over its inclusion odds, squeezed into 0 to 1 by x / (1 + x).

    A document without a chance comes after all others.
    """
    draw = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) * (1 - share) / share
    return F.when(share > 0, odds / (1 + odds)).otherwise(F.lit(2.0))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    The mix is as large as the corpus. Sources by name, a missing one last, weigh ``weights``
    in turn. Within a source, longer documents are likelier to be taken, since they hold more
    connected text: the copies expected of a document are in proportion to the binary digits of
    its size, up to ``most``. It gives the whole ones for certain; its chance of one more is the
    fraction left, and documents are drawn by those chances in Pareto order until the source's
    target is reached. The document at that point gives only its first words still missing, so a
    source's words meet its target, and none gives more than ``most`` times its size.

    The draw depends on ``doc_id`` and ``seed`` alone, so reruns agree. Documents without
    words, or with a null text, have size 0 and give nothing. Rows that repeat a ``doc_id``
    count as further documents, but the one at the cut may then be cut in each copy.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = lambda *columns: docs.select(*columns, size.alias("size")).withColumn(
        "class", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(F.lit(0))
    )
    sizes = stored(spark, sized("doc_id", "source"), "mix-sizes")
    plan = stored(spark, _plan(sizes, list(weights), most), "mix-targets")
    same = F.col("source").eqNullSafe(F.col("from_source")) & (F.col("class") == F.col("from_class"))
    ranked = sizes.where("size > 0").join(plan, same).withColumn("rank", _pareto(F.col("doc_id"), F.col("share"), seed))

    # The cut lies in one bucket of ranks for each source; only that bucket is put in order.
    bucket = F.floor(F.col("rank") * BUCKETS)
    filled = ranked.groupBy("from_source", "missing", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    below = Window.partitionBy("from_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("below", F.coalesce(F.sum("words").over(below), F.lit(0)))
    at = filled.where("below < missing AND below + words >= missing").select(
        F.col("from_source").alias("cut_source"), F.col("bucket").alias("cut_bucket"), "below"
    )
    near = ranked.join(at, F.col("from_source").eqNullSafe(F.col("cut_source")) & (bucket == F.col("cut_bucket")))
    order = Window.partitionBy("from_source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("left", F.col("missing") - F.col("below") - F.coalesce(F.sum("size").over(order), F.lit(0)))
    cuts = near.where("left > 0 AND left <= size").groupBy(F.col("from_source").alias("cut_source")).agg(
        F.min(F.struct("rank", "doc_id", "left")).alias("cut")
    )
    plan = stored(
        spark,
        plan.join(cuts, F.col("from_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"),
        "mix-cuts",
    )

    rank = _pareto(F.col("doc_id"), F.col("share"), seed)
    place, cut = F.struct(rank.alias("rank"), F.col("doc_id")), F.struct("cut.rank", "cut.doc_id")
    drawn = F.when(place < cut, F.col("size")).when(place == cut, F.least("cut.left", "size")).otherwise(F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("whole") * F.col("size") + drawn).otherwise(F.lit(0))
    rows = sized("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return rows.join(plan, same).select("row.*", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of the corpus."""
    return mix_sources(spark, table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
