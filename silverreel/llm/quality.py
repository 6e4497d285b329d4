"""Filter documents by their perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    octet_length,
    percentile,
    pmod,
)

from silverreel.llm import kneser_ney
from silverreel.llm.corpus import (
    materialize_lookup,
    filter_by_keys,
    null_to_empty,
    select_texts,
)
from silverreel.workspace import materialize

_STEPS_PER_NAT = 1000

# Perplexity is noisy for short texts, so allow each text this much extra log loss, capped at 1 nat per byte.
_FORGIVEN_NATS = 50


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Select the ``doc_id`` of documents whose non-null ``quality`` labels are all 1."""
    min_labels = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return min_labels.filter("quality = 1").select("doc_id")


def _perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity quantile for each ``language``, accurate to within 0.1%.

    Bucketing on a log scale leaves a few thousand distinct values per language, regardless of its row count.
    """
    bucket = ceil(log("perplexity") * _STEPS_PER_NAT)
    return scores.groupBy("language").agg(
        exp(percentile(bucket, quantile) / _STEPS_PER_NAT).alias("quantile")
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.95,
    margin: float = 1.75,
    order: int = kneser_ney.ORDER,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``kept`` and ``text_hash`` for each document.

    ``trusted_ids`` holds the ``doc_id`` of high-quality documents. Texts are split into two folds by
    hash, and each fold is scored by a Kneser-Ney model trained on the trusted texts in the other, so no
    text is scored by a model trained on it or a duplicate. The models cover all languages, so a foreign
    quotation does not get a document rejected. Each language's threshold is ``margin`` times the
    ``quantile`` of perplexity among its trusted documents. Very short texts may exceed it slightly.

    A null ``lang`` is treated like any other language. A language without trusted documents has no threshold,
    and all its documents are kept. Null texts are scored as empty, long texts are not truncated, and null ids
    are never trusted. Duplicate rows each count and get the same result. Other columns are ignored.
    """
    texts = select_texts(
        docs, "lang", null_to_empty("lang").alias("language")
    ).withColumn("bytes", octet_length("text"))
    trusted_ids = materialize_lookup(trusted_ids.select("doc_id"))
    fold = pmod("text_hash", lit(2))
    ngram_counts = kneser_ney.train(
        texts.join(trusted_ids, "doc_id", "semi").withColumn(
            "model", fold.cast("string")
        ),
        order,
    )
    held_out_texts = texts.withColumn("model", (1 - fold).cast("string"))
    scores = materialize(
        kneser_ney.compute_perplexities(
            held_out_texts, ngram_counts, order, alike=["language"]
        )
    )
    quantiles = materialize_lookup(
        _perplexity_quantiles(scores.join(trusted_ids, "doc_id", "semi"), quantile)
    )
    threshold = margin * col("quantile")
    length_adjustment = expr(f"exp(least(bytes, {_FORGIVEN_NATS}) / (bytes + 1))")
    passes_filter = coalesce(
        col("perplexity") <= threshold * length_adjustment, lit(True)
    )
    return scores.join(quantiles, "language", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        passes_filter.alias("kept"),
        "text_hash",
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`classify_quality` rejects, preserving all columns."""
    rejected_keys = (
        classify_quality(docs, trusted_ids)
        .filter("NOT kept")
        .select("doc_id", "text_hash", "lang")
    )
    return filter_by_keys(docs, materialize_lookup(rejected_keys.distinct()), "anti")
