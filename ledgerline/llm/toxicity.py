"""Find texts that word runs of known toxic texts explain better than those of trusted ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grams import mixed, pieces, powers, words
from ledgerline.llm.work import light, stored

SHARE = 1 / 64
RUNS = "doc_id bigint, row bigint, toxic boolean, run bigint, n bigint, total bigint"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and word pairs of each text with their counts; hashes of pairs are odd, those of words even."""
    for batch in batches:
        for row, offsets, data in pieces(batch.column("text")):
            word, at = words(offsets, data)
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            inside = text[1:] == text[:-1]
            pair = mixed(word[:-1] * powers(2)[1] + word[1:])[inside]
            for size, run, owner in ((0, word, text), (1, pair, text[:-1][inside])):
                if len(run) == 0:
                    continue
                run = (run & ~np.uint64(1)) | np.uint64(size)
                order = np.lexsort((run, owner))
                run, owner = run[order], owner[order]
                first = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])))
                total = np.bincount(owner, minlength=len(at) - 1)
                place = pa.array(row + owner[first])
                columns = [batch.column(c).take(place) for c in ("doc_id", "row", "toxic")]
                columns += [pa.array(run[first].view(np.int64)), pa.array(np.diff(first, append=len(run)))]
                columns.append(pa.array(total[owner[first]]))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "toxic", "run", "n", "total"])


def _by_size(values: dict[int, float]) -> Column:
    return F.when(F.col("run").bitwiseAND(1) == 0, F.lit(values.get(0, 1.0))).otherwise(F.lit(values.get(1, 1.0)))


def rate_toxicity(spark: SparkSession, docs: DataFrame, toxic: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, toxicity): bits by which toxic texts explain a document better than trusted ones do.

    ``toxic`` and ``trusted`` hold the ids of known documents, in column ``id``; an id in both is
    toxic. The rival of the trusted model draws one run in 64 from the toxic texts, so a few
    insults in ordinary prose count in full. Words and pairs of words are scored apart, and the
    higher score holds. Text that follows the trusted model reaches b bits with a chance of about
    2 ** -b. A known document is scored without its own share in the counts, as if it were new.

    Runs of only one toxic text are no evidence. Documents without any other run of the toxic
    texts have no row, and rows that repeat a ``doc_id`` give the highest of their scores.
    """
    known = toxic.select("id", F.lit(True).alias("toxic")).unionAll(trusted.select("id", F.lit(False).alias("toxic")))
    known = light(stored(spark, known.groupBy("id").agg(F.max("toxic").alias("toxic")), "known-texts"))
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", " ")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), plain.alias("text"))
    labelled = texts.join(known, F.col("doc_id") == F.col("id")).select("doc_id", "row", "toxic", "text")
    texts = texts.join(known, F.col("doc_id") == F.col("id"), "left").select("doc_id", "row", "toxic", "text")

    seen = labelled.where("toxic").mapInArrow(_runs, RUNS).groupBy("run").agg(F.count("*").alias("n_toxic"))
    seen = stored(spark, seen, "toxic-runs")
    size = F.col("run").bitwiseAND(1)
    sums = seen.groupBy(size.alias("size")).agg(F.sum("n_toxic").alias("all"), F.count("*").alias("kinds")).collect()
    all_toxic, rest = {r["size"]: float(r["all"]) for r in sums}, {r["size"]: r["kinds"] / r["all"] for r in sums}
    seen = light(seen.where("n_toxic > 1"))

    # Trusted runs that no two toxic texts have are needed only as a total for each size.
    clean = labelled.where("NOT toxic").mapInArrow(_runs, RUNS).join(seen, "run", "left")
    shared = F.col("n_toxic").isNotNull()
    clean = clean.groupBy(shared.alias("shared"), F.when(shared, F.col("run")).otherwise(size).alias("clean_run"))
    clean = stored(spark, clean.agg(F.count("*").alias("n_clean")), "trusted-runs")
    sums = clean.groupBy(F.col("clean_run").bitwiseAND(1).alias("size")).agg(F.sum("n_clean").alias("all")).collect()
    all_clean = {r["size"]: float(r["all"]) for r in sums}
    counts = seen.join(clean.where("shared"), F.col("run") == F.col("clean_run"), "left")
    counts = counts.select("run", "n_toxic", F.coalesce("n_clean", F.lit(0)).alias("n_clean"))
    counts = light(stored(spark, counts, "run-counts"))

    others = F.col("n_toxic") - F.coalesce(F.col("toxic"), F.lit(False)).cast("int")
    trusting = F.col("n_clean") - F.coalesce(~F.col("toxic"), F.lit(False)).cast("int") + 1
    odds = (others - 1) / _by_size(all_toxic) / (trusting / _by_size(all_clean))
    unseen = F.log2(1 - SHARE + SHARE * _by_size(rest))
    gain = F.when(others > 1, F.log2(1 - SHARE + SHARE * odds) - unseen).otherwise(0.0)
    found = texts.mapInArrow(_runs, RUNS).join(counts, "run")
    found = found.groupBy("doc_id", "row", size.alias("size")).agg(
        (F.sum(F.col("n") * gain) + F.max(F.col("total") * unseen)).alias("bits")
    )
    return found.groupBy("doc_id").agg(F.max("bits").alias("toxicity"))
