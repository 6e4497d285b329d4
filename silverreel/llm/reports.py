"""Run each operator on a corpus directory and report its results per document.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html). Reports use digests instead of texts and token ids, so they are small
enough to store, and two runs or two systems can be compared row by row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from silverreel.llm import bpe, packing, quality_rules
from silverreel.llm.corpus import null_to_empty, read_table
from silverreel.llm.exact_dedup import deduplicate_stream
from silverreel.llm.html_extraction import extract_main_text
from silverreel.llm.jaccard_join import similar_documents
from silverreel.llm.quality import classify_quality, select_trusted_ids
from silverreel.llm.secret_scan import KINDS, PATTERNS, scan_secrets
from silverreel.llm.sharding import write_shards
from silverreel.llm.substrings import remove_repeated_passages
from silverreel.workspace import scratch_dir


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a digest of those matches, and all ``spans``.

    A span covers the full match, so an assignment's span starts at its keyword. Spans are formatted
    as ``kind:start:end`` and sorted by start, then kind.
    """

    def to_full_match_span(span: Column) -> Column:
        order = array_position(lit(KINDS), span["kind"]).alias("order")
        return struct(
            span["match_start"].alias("start"),
            order,
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    findings = scan_secrets(read_table(spark, corpus_dir, "documents"))
    return findings.withColumn(
        "secrets", sort_array(transform("secrets", to_full_match_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = packing.chunk_documents(docs).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunks, docs.count())


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the layout of all documents packed into 4096-token sequences."""
    return packing_layout(read_table(spark, corpus_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    trusted_ids = select_trusted_ids(read_table(spark, corpus_dir, "labels"))
    return classify_quality(
        read_table(spark, corpus_dir, "documents"), trusted_ids
    ).drop("text_hash")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's count of words removed as repeated 35-word passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, corpus_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, texts = (
            [value.as_buffer() for value in batch[name]]
            for name in ("token_ids", "text")
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": [
                    value.size // bpe.TOKEN_DTYPE.itemsize for value in token_ids
                ],
                "ids_sha256": [
                    hashlib.sha256(value).hexdigest() for value in token_ids
                ],
                "decoded_sha256": [
                    hashlib.sha256(value).hexdigest() for value in texts
                ],
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.map_round_trip(
        read_table(spark, corpus_dir, "documents"), compute_digests, schema
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether deduplication keeps the document."""
    return deduplicate_stream(spark, f"{corpus_dir}/documents.parquet").drop(
        "text_hash"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return similar_documents(read_table(spark, corpus_dir, "documents")).drop(
        "text_hash"
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_table(spark, corpus_dir, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, corpus_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def shard_manifest(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards to ``out_dir`` or scratch space, and report each document's shard and size."""
    sharded_docs = write_shards(
        read_table(spark, corpus_dir, "documents"),
        out_dir or scratch_dir(spark, "shards"),
    )
    return sharded_docs.select(
        "doc_id",
        "shard",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
    )
