"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. Each operator documents its handling of null, empty,
long and duplicate rows; every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverreel.llm.corpus import read_table
from silverreel.llm.exact_dedup import drop_exact_duplicates
from silverreel.llm.jaccard_join import drop_near_duplicates
from silverreel.llm.quality import drop_low_quality, select_trusted_ids
from silverreel.llm.reports import packing_layout
from silverreel.llm.secret_scan import redact_secrets
from silverreel.workspace import materialize, temporary_dir


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop high-perplexity documents, using a language model trained on the documents labelled good."""
    return drop_low_quality(
        docs, select_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 4096-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage. Only the final output is retained.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_dir(spark, "corpus-stages") as staging_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        return materialize(final_stage(spark, docs, sf_dir))
