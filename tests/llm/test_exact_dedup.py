"""Test streaming exact deduplication against a reference implementation that groups by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from silverreel.llm.exact_dedup import deduplicate_stream, drop_exact_duplicates
from silverreel.llm.reports import exact_duplicates
from silverreel.sources.tables import Table
from silverreel.streaming.increments import Pace
from tests.llm.corpora import edge_case_rows, make_df, sample_rows, as_multiset


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def append_documents(spark, path, rows):
    make_df(spark, rows).write.mode("append").parquet(str(path))


def test_state_persists_across_restarts_and_mid_batch_failure(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "source")
    state_dir = str(tmp_path / "state")
    first_batch = [*edge_case_rows(), (50, "a"), (51, "b")]
    second_batch = [(60, "a"), (40, "b"), (41, "a "), (42, "A"), (43, None)]
    append_documents(spark, source_dir, first_batch)
    assert as_multiset(
        row[:5] for row in deduplicate_stream(spark, source_dir, state_dir).collect()
    ) == as_multiset(reference_exact_dedup(first_batch))
    assert list((tmp_path / "state").rglob("*.zip")), "the state is not kept by RocksDB"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

    append_documents(spark, source_dir, second_batch)
    original_append = Table.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Table, "append", append_then_fail)
        deduplicate_stream(spark, source_dir, state_dir)
    result = deduplicate_stream(spark, source_dir, state_dir).collect()
    assert as_multiset(row[:5] for row in result) == as_multiset(
        reference_exact_dedup(first_batch + second_batch)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rows = list(enumerate(["aa", "bb", "aa", "cc", "bb", "aa", "xyz", "xyz", "q"]))
    append_documents(spark, source_dir := tmp_path / "with space", rows)

    def length_digest(text):
        return length(text).cast("string").cast("binary")

    result = deduplicate_stream(
        spark, str(source_dir), pace=Pace(files_per_increment=2), digest=length_digest
    )
    assert as_multiset(row[:4] for row in result.collect()) == as_multiset(
        row[:4] for row in reference_exact_dedup(rows)
    )


def test_deduplicates_skewed_input_and_preserves_columns(spark):
    rows = [
        *edge_case_rows(),
        *((100 + i, f"text {i}" if i % 3 else "copy") for i in range(6000)),
    ]
    docs = make_df(spark, rows)
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert as_multiset(result.select("doc_id").collect()) == as_multiset(
        row[:1] for row in reference_exact_dedup(rows) if row[3]
    )


def test_stream_fails_when_first_occurrence_is_deleted_from_source(spark, tmp_path):
    source_dir = tmp_path / "source"
    state_dir = str(tmp_path / "state")
    append_documents(spark, source_dir, [(1, "a")])
    deduplicate_stream(spark, str(source_dir), state_dir)
    make_df(spark, [(2, "a")]).write.mode("overwrite").parquet(str(source_dir))
    with pytest.raises(StreamingQueryException, match="no longer in the places"):
        deduplicate_stream(spark, str(source_dir), state_dir)


def test_empty_table_and_empty_source_directory(spark, tmp_path):
    assert deduplicate_stream(spark, str(tmp_path)).collect() == []
    assert drop_exact_duplicates(make_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, data_dir):
    expected = reference_exact_dedup(
        sample_rows(data_dir, "documents", "doc_id", "text")
    )
    assert as_multiset(
        exact_duplicates(spark, f"{data_dir}/sf0.01").collect()
    ) == as_multiset(expected)
