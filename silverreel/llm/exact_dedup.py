"""Exact deduplication of a growing directory of documents using stateful streaming.

State is stored in RocksDB and never expires. For each SHA-256 digest it holds the duplicate count,
the id and location of the retained row, and the location of the first occurrence. A location is a
file path and row index, so no text is stored in state. When a digest recurs, the first occurrence is
read back and compared byte for byte. On a hash collision, texts are grouped by their bytes.

Rows are processed with built-in functions only. Each micro-batch is committed together with its
batch id, so an interrupted run resumes without counting a document twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from silverreel.llm.corpus import (
    broadcast_if_small,
    default_settings,
    select_kept_documents,
    null_to_empty,
    text_hash,
    select_texts,
)
from silverreel.operators.skew import materialize_sizes, salted_join
from silverreel.sources.tables import Table
from silverreel.streaming.increments import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_micro_batches,
)
from silverreel.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_dir,
    temporary_dir,
)

Digest = Callable[[Column], Column]

_SOURCE_SCHEMA = "doc_id long, text string"
_MAX_NAMED_FILES = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "64",
    f"{_STATE_STORE}.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _select_with_location(source_df: DataFrame) -> DataFrame:
    location = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return source_df.select(
        "doc_id", location.alias("place"), null_to_empty("text").alias("text")
    )


def _state_changes(stream: DataFrame, digest: Digest) -> DataFrame:
    """Return a stream of each micro-batch's new documents and the state entries they updated."""
    new_docs = _select_with_location(stream).select(
        digest(col("text")).alias("digest"),
        "doc_id",
        "place",
        text_hash().alias("text_hash"),
    )
    state_entries = (
        new_docs.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.max(struct("doc_id", "place")).alias("keeper"),
            F.min(struct("seen_at", "place"))["place"].alias("first"),
        )
    )
    return new_docs.unionByName(state_entries, allowMissingColumns=True)


def _find_hash_collisions(
    changes: DataFrame, source_df: DataFrame, temp_dir: str
) -> DataFrame:
    """Find new documents whose text differs from the first occurrence of their digest.

    Returns each document's location as ``place`` and its text as ``variant``.
    """
    state_entries = changes.filter("copies > 1").select("digest", "copies", "first")
    state_entries, hot_keys = materialize_sizes(
        state_entries, ["digest"], "copies", within=temp_dir
    )
    new_docs = changes.filter("copies IS NULL").select("digest", "place")
    digest_matches = salted_join(new_docs, state_entries, ["digest"], hot_keys).filter(
        "place != first"
    )
    lookups = digest_matches.selectExpr("digest", "place", "true AS is_hit").union(
        state_entries.selectExpr("digest", "first", "false")
    )
    lookups, lookup_metrics = materialize_with_metrics(lookups, temp_dir)
    file_paths = [
        row.file
        for row in lookups.select("place.file").distinct().take(_MAX_NAMED_FILES + 1)
    ]
    if len(file_paths) <= _MAX_NAMED_FILES:
        source_df = source_df.filter(col("_metadata.file_path").isin(file_paths))
    # Prefilter the texts on a hash of their location, which is much smaller than the location itself.
    location_hashes = broadcast_if_small(
        lookups.select(xxhash64("place").alias("spot")), lookup_metrics["rows"]
    )
    prefiltered = _select_with_location(source_df).join(
        location_hashes, xxhash64("place") == col("spot"), "semi"
    )
    fetched, fetched_metrics = materialize_with_metrics(
        prefiltered.join(lookups, "place"), temp_dir
    )
    if fetched_metrics["rows"] != lookup_metrics["rows"]:
        raise FileNotFoundError(
            "some texts are no longer in the places where they were first seen"
        )
    originals = fetched.filter("NOT is_hit").select(
        "digest", col("text").alias("original")
    )
    text_pairs = salted_join(fetched.filter("is_hit"), originals, ["digest"], hot_keys)
    return text_pairs.filter("text != original").select(
        "place", col("text").alias("variant")
    )


def _resolve_duplicates(changelog: DataFrame) -> DataFrame:
    """Join each document to its duplicate group.

    Groups come from the latest state entry per digest, or are recomputed if the digest has a collision.
    """
    documents = changelog.filter("copies IS NULL").select(
        "doc_id", "place", "text_hash", "digest", "variant"
    )
    colliding_digests, metrics = materialize_with_metrics(
        documents.filter("variant IS NOT NULL").select("digest").distinct()
    )
    groups = (
        changelog.filter("copies > 1")
        .groupBy("digest", "variant")
        .agg(F.max("copies").alias("copies"), F.max("keeper").alias("keeper"))
    )
    if metrics["rows"]:
        colliding_digests = broadcast_if_small(colliding_digests, metrics["rows"])
        groups = groups.join(colliding_digests, "digest", "anti").union(
            documents.join(colliding_digests, "digest", "semi")
            .groupBy("digest", "variant")
            .agg(count("*"), F.max(struct("doc_id", "place")))
        )
    content_key = struct("digest", "variant").alias("content")
    groups, hot_keys = materialize_sizes(
        groups.select(content_key, "copies", "keeper"), ["content"], "copies"
    )
    return salted_join(
        documents.select("*", content_key), groups, ["content"], hot_keys, "left"
    ).selectExpr(
        "doc_id",
        "IF(keeper IS NULL, doc_id, keeper.doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "keeper IS NULL OR keeper.place = place AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def deduplicate_stream(
    spark: SparkSession,
    source_path: str,
    state_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    digest: Digest = sha256,
) -> DataFrame:
    """Ingest new Parquet files from ``source_path`` and deduplicate all documents tracked in ``state_dir``.

    Among identical texts, the row with the largest ``doc_id`` is kept. Returns one row per document,
    including duplicates: ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``,
    ``text_sha256`` and ``text_hash``. Files must not be modified or moved after ingestion.

    Null text is treated as empty, and null ids sort first. Ties on id, such as duplicate rows, are
    broken by keeping the last row by file path and row index. Other columns are not read.
    """
    # A streaming source requires a directory or a glob. The braces turn even a single file into a glob.
    parent_dir, _, name = source_path.rstrip("/").rpartition("/")
    source_glob = f"{parent_dir or '.'}/{{{name}}}"
    reader = spark.readStream.schema(_SOURCE_SCHEMA).options(
        recursiveFileLookup=True, **pace.file_options
    )
    changelog = Table(spark, state_dir or scratch_dir(spark, "digests"))

    def process_batch(batch: MicroBatch) -> None:
        with temporary_dir(spark, "increment") as temp_dir:
            # Replayed batches must also be evaluated, because evaluation is what updates the state store.
            changes = materialize(batch.rows, temp_dir)
            if batch.is_new_to(changelog):
                source_df = changes.sparkSession.read.schema(_SOURCE_SCHEMA).parquet(
                    source_glob, recursiveFileLookup=True
                )
                collisions, metrics = materialize_with_metrics(
                    _find_hash_collisions(changes, source_df, temp_dir), temp_dir
                )
                verified = changes.withColumn("variant", lit(None).cast("string"))
                if metrics["rows"]:
                    documents = changes.filter("copies IS NULL").join(
                        collisions, "place", "left"
                    )
                    verified = verified.filter("copies IS NOT NULL").unionByName(
                        documents
                    )
                changelog.append(
                    verified.filter("copies IS NULL OR copies > 1").drop("first"),
                    batch.notes,
                )

    with default_settings(spark, _ROCKSDB_STATE_CONFIG):
        run_micro_batches(
            _state_changes(reader.parquet(source_glob), digest),
            process_batch,
            changelog,
            pace,
            output_mode="update",
        )
    return _resolve_duplicates(changelog.read())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`deduplicate_stream` keeps, with all their columns.

    The texts are staged in a temporary directory during the run so that each has a file location.
    """
    spark = docs.sparkSession
    with temporary_dir(spark, "exact-dedup") as temp_dir:
        select_texts(docs).drop("text_hash").write.parquet(f"{temp_dir}/texts")
        return select_kept_documents(
            docs, deduplicate_stream(spark, f"{temp_dir}/texts", f"{temp_dir}/state")
        )
