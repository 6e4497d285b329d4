"""Tests for landing CSV files in bronze. The malformed records are synthetic."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from silverreel.plans.current import read_current_credits
from silverreel.plans.ingest import ingest_credits_csv, ingest_movies_csv
from silverreel.schemas import CREDITS, MOVIES
from silverreel.sources.bronze import read_bronze
from silverreel.sources.csv_records import read_headers, read_lines, read_records
from silverreel.sources.landing import HeaderError, land_deliveries, read_rejects
from silverreel.sources.storage import Storage
from tests.catalogue import csv_record, write_csv_delivery
from tests.comparing import assert_same_rows

HEADER = "movie_id,title,cast,crew"


@pytest.fixture
def land(spark, tmp_path):
    return lambda **options: land_deliveries(
        spark, f"{tmp_path}/source", f"{tmp_path}/bronze", CREDITS, **options
    )


@pytest.fixture
def landed(spark, tmp_path):
    def read_in_export_order():
        rows = (
            read_bronze(spark, f"{tmp_path}/bronze", "credits")
            .orderBy("export_seq")
            .collect()
        )
        assert len({row.export_seq for row in rows}) == len(rows)
        return [row[:4] for row in rows]

    return read_in_export_order


@pytest.mark.parametrize(
    ("line_break", "splits"), [("\n", 100), ("\r\n", 10), ("\n", 1)]
)
def test_arbitrary_text_round_trips_across_input_splits(
    tmp_path, settings, land, landed, line_break, splits
):
    rng = random.Random(splits)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "é",
        "\U0001f3ac",
        "#",
        '","',
        "\n1,2,3,4\n",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 3, 9]))) or None

    rows = [
        (
            rng.choice([None, -movie_id, movie_id]),
            random_text(),
            random_text(),
            random_text(),
        )
        for movie_id in range(300)
    ]
    rows.append((1, "many lines\n" * 100, '[{"id": 1}]' * 50, None))
    write_csv_delivery(
        tmp_path,
        CREDITS,
        [HEADER, *(csv_record(*row) for row in rows)],
        line_break=line_break,
    )
    settings(
        {
            "spark.sql.files.minPartitionNum": splits,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    land()
    assert landed() == rows


def test_mostly_unquoted_file_is_split_across_tasks(spark, tmp_path, settings):
    records = [f"{movie_id},plain,[],[]" for movie_id in range(2000)]
    records[1000:1000] = [
        csv_record(-1, "a line\n" * 500, "", ""),
        csv_record(-2, "a, b", "", ""),
    ]
    write_csv_delivery(tmp_path, CREDITS, [HEADER, *records])
    settings(
        {"spark.sql.files.minPartitionNum": 20, "spark.sql.files.openCostInBytes": 1}
    )
    lines_df = read_lines(
        spark, [str(next(tmp_path.rglob("*.csv")))], col("file_name"), str(tmp_path)
    )
    assert max(size for _, size in lines_df.groupBy("chunk").count().collect()) < 700
    assert [
        row.csv_text for row in read_records(lines_df).orderBy("line_no").collect()
    ] == records


@pytest.mark.parametrize("opening", ['-1,"two\nlines",,', '-1,"never closed'])
def test_unquoted_lines_after_quote_stay_in_their_input_splits(
    spark, tmp_path, settings, opening
):
    write_csv_delivery(
        tmp_path,
        CREDITS,
        [HEADER, opening, *(f"{movie_id},plain,[],[]" for movie_id in range(20_000))],
    )
    settings(
        {"spark.sql.files.minPartitionNum": 20, "spark.sql.files.openCostInBytes": 1}
    )
    lines_df = read_lines(
        spark, [str(next(tmp_path.rglob("*.csv")))], col("file_name"), str(tmp_path)
    )
    assert max(size for _, size in lines_df.groupBy("chunk").count().collect()) < 1200
    assert_same_rows(
        read_records(lines_df).groupBy("in_doubt").count(),
        [("never" in opening, 20_001)],
    )


@pytest.mark.parametrize("splits", [1, 7, 60])
def test_rejects_lines_from_unclosed_quote_until_next_unambiguous_record(
    spark, tmp_path, settings, land, landed, splits
):
    ambiguous_lines = [
        '2,a,"cut off',
        *(f"{movie_id},may be,a fragment,or not" for movie_id in range(10, 30)),
    ]
    write_csv_delivery(
        tmp_path,
        CREDITS,
        [HEADER, "1,before,,", *ambiguous_lines, '3,"certain",,', "4,after,,"],
    )
    settings(
        {
            "spark.sql.files.minPartitionNum": splits,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    land()
    assert [row[0] for row in landed()] == [1, 3, 4]
    rejects_df = read_rejects(spark, f"{tmp_path}/bronze", CREDITS).select(
        "line_no", "csv_text", "reason"
    )
    assert_same_rows(
        rejects_df,
        [
            (line_no, line, "open_quote")
            for line_no, line in enumerate(ambiguous_lines, 3)
        ],
    )


def test_complete_lines_and_fragments_are_read_with_partition_pruning(
    spark, tmp_path, capsys
):
    records = ['1,"whole",,', '1,"whole",,', ',"two\nlines",,', "", "2,plain,,"]
    write_csv_delivery(tmp_path, CREDITS, [HEADER, *records])
    records_df = read_records(
        read_lines(
            spark, [str(next(tmp_path.rglob("*.csv")))], col("file_name"), str(tmp_path)
        )
    )
    records_df.explain("formatted")
    filters = re.findall(
        r"PartitionFilters: .*?((?:NOT )?whole)#\d+\]", capsys.readouterr().out
    )
    assert sorted(filters) == ["NOT whole", "whole"]
    assert [row.csv_text for row in records_df.orderBy("line_no").collect()] == records


def test_landing_writes_without_sorting_or_changing_session_conf(
    spark, tmp_path, monkeypatch, settings, land
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        writer_limits.append(
            (int(writer._spark.conf.get(conf_key)), int(spark.conf.get(conf_key)))
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    write_csv_delivery(tmp_path, CREDITS, [HEADER, *[',"no id",,', '1,"too few"'] * 25])
    settings({"spark.sql.parquet.compression.codec": "gzip"})
    land(rows_per_file=10)
    assert writer_limits and all(
        landing_limit > 2 and caller_limit == 0
        for landing_limit, caller_limit in writer_limits
    )
    for folder in ("bronze/credits", "bronze/rejects/credits"):
        files = (tmp_path / folder).rglob("*.gz.parquet")
        assert sorted(pq.read_metadata(file).num_rows for file in files) == [5, 10, 10]


def test_lists_only_changed_date_directories(tmp_path, monkeypatch, land):
    for day in ("2024-04-20", "2024-04-21", "2024-04-22"):
        write_csv_delivery(tmp_path, CREDITS, [HEADER, "1,a,,"], day)
    land()
    write_csv_delivery(
        tmp_path, CREDITS, [HEADER, "2,late,,"], "2024-04-21", "late.csv"
    )
    listed_dates = []
    original_data_files = Storage.data_files
    monkeypatch.setattr(
        Storage,
        "data_files",
        lambda storage, folder: listed_dates.append(folder[-10:])
        or original_data_files(storage, folder),
    )
    assert (land(), land(), listed_dates) == (1, 0, ["2024-04-21"])


@pytest.mark.parametrize(
    ("ingest", "dataset"), [(ingest_credits_csv, CREDITS), (ingest_movies_csv, MOVIES)]
)
def test_ingest_jobs_return_bronze_rows(spark, tmp_path, ingest, dataset):
    fields = (7, 'A "B",\nC', *[None] * (len(dataset.fields) - 2))
    write_csv_delivery(
        tmp_path, dataset, [",".join(dataset.fields), csv_record(*fields), "broken"]
    )
    assert_same_rows(
        ingest(spark, f"{tmp_path}/source", f"{tmp_path}/bronze"),
        [(*fields, date(2024, 4, 20))],
    )


def test_long_fields_are_not_truncated(tmp_path, land, landed):
    row = (1, "t", '{"id": 1, "name": "a, b"}, ' * 100_000, "x" * 1_000_000)
    write_csv_delivery(tmp_path, CREDITS, [HEADER, csv_record(*row)])
    land()
    assert landed() == [row]


def test_quarantines_malformed_records_and_lands_valid_records(
    spark, tmp_path, land, landed
):
    records = {
        '1,"quoted",[],""': None,
        "2,too,few": "field_count",
        "3,too,many,of,them": "field_count",
        "": "field_count",
        HEADER: "bad_id",
        f"{2**63},a,b,c": "bad_id",
        " 4,a,b,c": "bad_id",
        "6,plain,[],[]": None,
        '5,a,"[{""cut': "open_quote",
        '"7",a,"[]",': None,
        '8,a,b,"[{""cut in the last field': "open_quote",
        "9,looks,like,one": "open_quote",
    }
    write_csv_delivery(tmp_path, CREDITS, [HEADER, *records])
    write_csv_delivery(tmp_path, CREDITS, [HEADER, ",no id,,"], name="next [2].csv")
    assert land() == 2
    assert landed() == [
        (1, "quoted", "[]", None),
        (6, "plain", "[]", "[]"),
        (7, "a", "[]", None),
        (None, "no id", None, None),
    ]
    assert_same_rows(
        read_rejects(spark, f"{tmp_path}/bronze", CREDITS).select(
            "line_no", "csv_text", "reason", "delivery_date"
        ),
        [
            (line_no, *record, date(2024, 4, 20))
            for line_no, record in enumerate(records.items(), 2)
            if record[1]
        ],
    )


def test_landing_limits_rows_per_file_and_is_idempotent(tmp_path, land, landed):
    write_csv_delivery(tmp_path, CREDITS, [HEADER, *['1,same,"[]",'] * 1201])
    assert (land(), land()) == (1, 0)
    assert len(landed()) == 1201
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "bronze/credits").rglob("*.parquet")
        )
        == 500
    )


def test_header_only_file_lands_no_rows(tmp_path, land, landed):
    write_csv_delivery(tmp_path, CREDITS, [HEADER])
    assert (land(), landed()) == (1, [])


def test_bronze_is_readable_before_first_delivery(tmp_path, land, landed):
    (tmp_path / "source" / "credits").mkdir(parents=True)
    assert (land(), landed()) == (0, [])
    write_csv_delivery(tmp_path, CREDITS, [HEADER, "1,first,,"])
    assert (land(), landed()) == (1, [(1, "first", None, None)])


def test_late_delivery_is_appended_without_superseding_newer_records(
    spark, tmp_path, land, landed
):
    for day, title in (
        ("2024-04-21", "second"),
        ("2024-04-21", "corrected"),
        ("2024-04-20", "first"),
    ):
        write_csv_delivery(
            tmp_path, CREDITS, [HEADER, f"1,{title},,"], day, f"{title}.csv"
        )
        assert land() == 1
    assert [row[1] for row in landed()] == ["first", "second", "corrected"]
    assert_same_rows(
        read_current_credits(spark, f"{tmp_path}/bronze", "title"), [(1, "corrected")]
    )


def test_multi_day_load_preserves_export_order(tmp_path, land, landed):
    for day, name in (("2024-04-21", "a"), ("2024-04-20", "b"), ("2024-04-20", "c")):
        write_csv_delivery(
            tmp_path,
            CREDITS,
            [HEADER, f"1,{name}1,,", f"1,{name}2,,"],
            day,
            f"{name}.csv",
        )
    assert land() == 3
    assert [row[1] for row in landed()] == ["b1", "b2", "c1", "c2", "a1", "a2"]


@pytest.mark.parametrize("failing_move", ["entry", "accepted", "rejected"])
def test_interrupted_landing_recovers_without_duplicates(
    spark, tmp_path, monkeypatch, land, landed, failing_move
):
    write_csv_delivery(tmp_path, CREDITS, [HEADER, "1,a,,", "broken"])
    original_move = Storage.move

    def move_or_fail(storage, source, target):
        if source.endswith(failing_move):
            raise OSError("connection lost")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(Storage, "move", move_or_fail)
        land()
    land()
    assert landed() == [(1, "a", None, None)]
    assert read_rejects(spark, f"{tmp_path}/bronze", CREDITS).count() == 1


def test_column_order_can_differ_between_files(tmp_path, land, landed):
    write_csv_delivery(
        tmp_path, CREDITS, ["crew,title,movie_id,cast", '"a,b",t,7,c', "a,t,seven,c"]
    )
    write_csv_delivery(tmp_path, CREDITS, [HEADER, "8,t,c,a"], name="usual.csv")
    land()
    assert landed() == [(7, "t", "c", "a,b"), (8, "t", "c", "a")]


def test_header_mismatch_fails_without_landing_rows(tmp_path, land):
    write_csv_delivery(tmp_path, CREDITS, ["movie_id,title,cast,budget", "1,t,c,5"])
    with pytest.raises(HeaderError, match="delivery.csv"):
        land()
    assert not (tmp_path / "bronze" / "credits").exists()


def test_read_headers_avoids_full_scan(spark, tmp_path, settings):
    write_csv_delivery(
        tmp_path,
        CREDITS,
        [HEADER, *(f"{movie_id},only,plain,names" for movie_id in range(2000))],
    )
    settings(
        {"spark.sql.files.minPartitionNum": 5, "spark.sql.files.openCostInBytes": 1}
    )
    headers_df = read_headers(
        read_lines(
            spark, [str(next(tmp_path.rglob("*.csv")))], col("file_name"), str(tmp_path)
        )
    )
    assert [row.fields for row in headers_df.collect()] == [HEADER.split(",")]
    assert spark.read.parquet(*headers_df.inputFiles()).count() < 10


@pytest.mark.parametrize(
    ("header", "films"),
    [
        ('"movie_id","title","cast","crew"', [1, 1, None]),
        ("\ufeff" + HEADER, [1, 1, None]),
        (f'{HEADER}"', [None]),
    ],
)
def test_accepts_empty_files_and_headers_with_quotes_or_bom(
    tmp_path, land, landed, header, films
):
    write_csv_delivery(
        tmp_path,
        CREDITS,
        [header, "1,twice,,", "1,twice,,", ',"no id",,'],
        line_break="\r\n",
    )
    write_csv_delivery(tmp_path, CREDITS, [], name="empty.csv")
    assert land() == 2
    assert [row[0] for row in landed()] == films


@pytest.mark.parametrize(
    "first_line", ["", "movie_id, title, cast, crew", '1,"a record",[],[]']
)
def test_header_must_be_first_line(tmp_path, land, first_line):
    write_csv_delivery(tmp_path, CREDITS, [first_line, HEADER, "1,t,,"])
    with pytest.raises(HeaderError, match="delivery.csv"):
        land()


def test_missing_source_or_invalid_date_directory_raises(tmp_path, land):
    with pytest.raises(FileNotFoundError):
        land()
    write_csv_delivery(tmp_path, CREDITS, [HEADER], day="yesterday")
    with pytest.raises(ValueError, match="one folder per day"):
        land()
