"""Reject texts that a model of trusted text finds unlikely, and toxic ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contexts import Model, count_runs
from ledgerline.llm.grams import pieces
from ledgerline.llm.toxicity import rate_toxicity
from ledgerline.llm.work import light, stored, table

PRIOR_BYTES = 64
SCORED = "doc_id bigint, model string, n_bytes bigint, bits double"


def kneser_ney(counts: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated modified Kneser-Ney probabilities, with the usual three discounts."""
    seen = [max(1, int((counts == c).sum())) for c in range(1, 5)]
    rate = seen[0] / (seen[0] + 2 * seen[1])
    discounts = [min(c - 0.01, max(0.01, c - (c + 1) * rate * seen[c] / seen[c - 1])) for c in (1, 2, 3)]
    cut = np.select([counts == 1, counts == 2], discounts[:2], discounts[2])
    total = np.bincount(context, counts)
    rest = np.bincount(context, cut) / total
    return (counts - cut) / total[context] + rest[context] * shorter, rest


def _score(learned: pa.Table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(learned, kneser_ney, types=True)
        names = np.array([*model.names, None], dtype=object)
        for batch in batches:
            for row, offsets, data in pieces(batch.column("text")):
                bits, n = model.lengths(offsets, data), len(offsets) - 1
                best = bits.argmin(axis=1) if model.names else np.full(n, -1)
                least = bits.min(axis=1) if model.names else np.zeros(n)
                columns = [
                    batch.column("doc_id").slice(row, n),
                    pa.array(names[best], pa.string()),
                    pa.array(np.diff(offsets)),
                    pa.array(least),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "model", "n_bytes", "bits"])

    return run


def rate_quality(
    spark: SparkSession,
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    slack: float = 1.35,
    toxic: DataFrame | None = None,
    margin: float = 7.0,
) -> DataFrame:
    """(doc_id, model, n_bytes, perplexity, threshold, toxicity, kept) for every document.

    ``trusted`` holds the ids of documents known to be good, in column ``id``. All of them teach one
    byte model for each language. A text is scored by the model that finds it likeliest, whatever
    its own language says. It is rejected if its perplexity is above ``slack`` times the given
    quantile of trusted texts in that language. Texts are scored as if 64 typical bytes came with
    them, so that a few odd characters do not condemn a short one.

    ``toxic`` holds the ids of documents known to be toxic, likewise. A text is also rejected if
    their word runs explain it better than those of trusted texts by more than ``margin`` bits.
    ``toxicity`` gives these bits, null where a text shares no telling run with the toxic ones.

    A null or empty text is kept, and so is everything if nothing trusted has a text.
    """
    trusted = light(stored(spark, trusted.select("id").distinct(), "trusted"))
    texts = docs.select("doc_id", "lang", "text").join(trusted, F.col("doc_id") == F.col("id"), "left_semi")
    texts = texts.select(F.coalesce("lang", F.lit("")).alias("name"), "text")
    learned = count_runs(spark, texts).toArrow()
    scored = stored(spark, docs.select("doc_id", "text").mapInArrow(_score(learned), SCORED), "scored")

    good = scored.where("n_bytes > 0").join(trusted, F.col("doc_id") == F.col("id"), "left_semi")
    usual = good.groupBy("model").agg((F.sum("bits") / F.sum("n_bytes")).alias("usual"))
    usual = {r["model"]: r["usual"] for r in usual.collect()}
    per_model = lambda known: F.coalesce(*(F.when(F.col("model") == m, F.lit(x)) for m, x in known.items()), F.lit(None).cast("double"))
    bits = (F.col("bits") + PRIOR_BYTES * per_model(usual)) / (F.col("n_bytes") + PRIOR_BYTES)
    perplexity = F.pow(F.lit(2.0), bits)
    limits = good.groupBy("model").agg(F.percentile_approx(perplexity, quantile, 10000).alias("limit"))
    limits = {r["model"]: r["limit"] * slack for r in limits.collect()}
    rated = scored.select("doc_id", "model", "n_bytes", perplexity.alias("perplexity"), per_model(limits).alias("threshold"))
    likely = (F.col("n_bytes") == 0) | F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    if toxic is None:
        return rated.withColumn("toxicity", F.lit(None).cast("double")).withColumn("kept", likely)
    bits = light(stored(spark, rate_toxicity(spark, docs, toxic, trusted), "toxicity"))
    rated = rated.join(bits, "doc_id", "left")
    return rated.withColumn("kept", likely & (F.coalesce("toxicity", F.lit(0.0)) <= margin))


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    labels = table(spark, folder, "labels")
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("id"))


def toxic_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as toxic."""
    return table(spark, folder, "labels").where("toxic = 1").select(F.col("doc_id").alias("id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and toxicity of every document against the labelled ones, and whether it is kept."""
    docs = table(spark, folder, "documents")
    return rate_quality(spark, docs, trusted_ids(spark, folder), toxic=toxic_ids(spark, folder))
