"""Document DataFrame helpers shared by the corpus operators.

A document has a ``doc_id`` (long) and a ``text``. Ids may be null or duplicated, so results are joined
back to documents on the composite key (``doc_id``, ``text_hash``). Null text is always treated as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from silverreel.workspace import materialize_with_metrics

MAX_BROADCAST_ROWS = 250_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_hash(text: Column | str = "text") -> Column:
    return xxhash64(null_to_empty(text))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``extra_cols`` and ``text``, replacing null text with an empty string."""
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id,
        text_hash().alias("text_hash"),
        *extra_cols,
        null_to_empty("text").alias("text"),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to about 2 MB, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "2m")
    return df


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame within the row limit; larger ones use a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup(
    lookup_df: DataFrame, parent_dir: str | None = None
) -> DataFrame:
    """Materialize and count a narrow lookup table, broadcasting it if small so that joins do not shuffle the texts."""
    materialized_df, metrics = materialize_with_metrics(lookup_df, parent_dir)
    return broadcast_if_small(materialized_df, metrics["rows"])


def filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe ``semi`` or ``anti`` join on ``text_hash`` and the other ``keys_df`` columns."""
    join_keys = {
        name: text_hash(docs["text"]) if name == "text_hash" else docs[name]
        for name in keys_df.columns
    }
    return docs.join(
        keys_df,
        [column.eqNullSafe(keys_df[name]) for name, column in join_keys.items()],
        how,
    )


def select_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``flags_df`` (one flag per input row), deduplicated by id and text."""
    key_cols = ["doc_id", "text_hash"]
    affected_df, metrics = materialize_with_metrics(
        flags_df.groupBy(*key_cols)
        .agg(F.max("kept").alias("kept"), count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1"),
        repeated=count_if("kept"),
    )
    unaffected_df = filter_by_keys(
        docs, broadcast_if_small(affected_df.select(*key_cols), metrics["rows"]), "anti"
    )
    if not metrics["repeated"]:
        return unaffected_df
    duplicates_df = filter_by_keys(
        docs,
        broadcast_if_small(
            affected_df.filter("kept").select(*key_cols), metrics["repeated"]
        ),
        "semi",
    )
    temp_hash_col = f"hash_{uuid.uuid4().hex}"
    deduplicated_df = duplicates_df.withColumn(
        temp_hash_col, text_hash()
    ).dropDuplicates(["doc_id", temp_hash_col])
    return unaffected_df.union(deduplicated_df.drop(temp_hash_col))
