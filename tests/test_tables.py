"""Tests for versioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from silverreel.sources.storage import Storage
from silverreel.sources.tables import (
    PARTITION_COLUMN,
    TransactionalTable,
    PlainTable,
    Table,
    open_table,
)
from silverreel.workspace import materialize, release_scratch, scratch_dir


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_overwrite_replaces_rows_and_supports_time_travel(spark, tmp_path, file_format):
    writer = Table(spark, str(tmp_path), file_format)
    for row_count in (1, 2, 3):
        writer.overwrite(spark.range(row_count), {"rows": row_count})
    reader = Table(spark, str(tmp_path))
    assert (reader.version().number, reader.notes()) == (3, {"rows": 3})
    assert ids(reader.read()) == [0, 1, 2]
    assert ids(reader.read(1)) == [0]


def test_latest_version_is_resolved_after_each_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 10):
        table.append(spark.range(version, version + 1, numPartitions=1))
        assert table.version().number == version
    assert ids(table.read()) == list(range(1, 10))


def test_reading_nonexistent_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]


def test_failed_audit_aborts_publish(spark, tmp_path):
    def failing_audit(df):
        raise ValueError(f"only {df.count()} rows")

    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(3))
    with pytest.raises(ValueError, match="only 1 rows"):
        table.overwrite(spark.range(1), audit=failing_audit)
    assert ids(table.read()) == [0, 1, 2]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    partition_expr = expr("id div 10")
    table.overwrite(spark.range(0, 30, 5).withColumn(PARTITION_COLUMN, partition_expr))
    unchanged_files = set(table.read(parts=["0"]).inputFiles())
    table.replace_parts(
        spark.range(11, 12).withColumn(PARTITION_COLUMN, partition_expr), ["1", "2"]
    )
    assert ids(table.read()) == [0, 5, 11]
    assert unchanged_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(
            spark.range(1).withColumn(PARTITION_COLUMN, partition_expr), ["1"]
        )


def test_only_folders_unreferenced_by_retained_versions_expire(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    table.append(spark.range(3))
    assert table.expired_folders(keep_versions=3) == []
    assert table.expired_folders(keep_versions=1) == [
        f"{tmp_path}/_parts/{name}" for name in table.version(1).folders
    ]


def test_append_compacts_small_partitions_without_rewriting_large_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.max_appended_parts = 3
    large_partition_files = set(
        table.append(spark.range(100, 20_000, numPartitions=1)).inputFiles()
    )
    for row_id in range(6):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1), {"last": row_id})
        assert len(table.folders()) <= 3 and table.notes() == {"last": row_id}
    assert ids(table.read()) == [*range(6), *range(100, 20_000)]
    assert large_partition_files < set(table.read().inputFiles())


def test_direct_file_reads_exclude_superseded_versions(spark, tmp_path):
    for row_count in (1, 2):
        Table(spark, f"{tmp_path}/versioned").overwrite(spark.range(row_count))
        PlainTable(spark, f"{tmp_path}/plain").overwrite(spark.range(row_count))
    assert [
        ds.dataset(tmp_path / name).count_rows() for name in ("versioned", "plain", "")
    ] == [0, 2, 2]


@pytest.mark.parametrize(
    ("failing_target", "rows"), [("next", [0]), ("superseded", [0]), ("plain", [0, 1])]
)
def test_plain_table_overwrite_is_atomic_when_swap_fails(
    spark, tmp_path, monkeypatch, failing_target, rows
):
    table = PlainTable(spark, f"{tmp_path}/plain")
    original_move = Storage.move
    table.overwrite(spark.range(1))

    def failing_move(storage, source, target):
        if Path(target).name.startswith(failing_target):
            raise OSError("connection lost")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Storage, "move", failing_move)
        table.overwrite(spark.range(2))
    assert ids(table.read()) == rows
    table.overwrite(spark.range(3))
    assert ids(spark.read.parquet(table.path)) == [0, 1, 2]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_transactional_formats_are_overwritten_in_place(spark, tmp_path):
    assert isinstance(open_table(spark, str(tmp_path), "delta"), TransactionalTable)
    # Use Parquet instead of Delta because the Delta JARs are not bundled with PySpark.
    table = TransactionalTable(spark, str(tmp_path / "table"), "parquet")
    table.overwrite(spark.range(3))
    assert ids(table.overwrite(spark.range(1))) == [0]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_file = checkpoint_dir / "of-another-job"
    unrelated_file.write_text("keep")
    scratch_files = [
        Path(uri.removeprefix("file://"))
        for uri in materialize(spark.range(3)).inputFiles()
    ]
    assert scratch_files and all(
        checkpoint_dir in file.parents and file.exists() for file in scratch_files
    )
    release_scratch(spark)
    assert unrelated_file.exists() and not any(file.exists() for file in scratch_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_only_when_using_scratch(spark, master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(stub_session, "anything")
    release_scratch(spark)
    release_scratch(stub_session)
