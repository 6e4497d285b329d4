"""Tests for the command-line interface."""

import inspect

import pytest
from pyspark.sql import SparkSession

from silverreel.cli import build_parser, get_job_kwargs, main
from silverreel.jobs import JOBS
from tests.catalogue import credit, movie, with_ids, write_catalogue
from tests.comparing import assert_same_rows


@pytest.fixture
def bronze(tmp_path):
    movies = [
        movie(1, 1, title="Small", revenue="10", release_date="2001-01-01"),
        movie(2, 2, title="Large", revenue="90"),
    ]
    credits = [
        credit(
            1,
            1,
            cast=with_ids(5, name="Ode Lin"),
            crew=with_ids(7, name="Ira Voss", job="Editor"),
        ),
        credit(
            2,
            2,
            cast=with_ids(6, name="ode lin"),
            crew=with_ids(7, 8, name="I. Voss", job="Director"),
        ),
    ]
    return write_catalogue(tmp_path, movies, credits)


def test_every_job_has_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in JOBS.items():
        defaults = {
            key: parameter.default
            for key, parameter in list(inspect.signature(job).parameters.items())[1:]
        }
        required = {
            key: "somewhere"
            for key, default in defaults.items()
            if default is inspect.Parameter.empty
        }
        args = parser.parse_args(
            [
                name,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in required.items()
                ),
            ]
        )
        assert get_job_kwargs(args) == defaults | required


def test_report_accepts_parameters_and_saves_output(spark, tmp_path, bronze, capsys):
    main(
        [
            "top_grossing_for_actor",
            "--catalogue-dir",
            bronze,
            "--name",
            "Ode Lin",
            "--save",
            f"{tmp_path}/best",
        ]
    )
    assert "Small" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/best").select("movie_id", "revenue"),
        [(1, 10.0)],
    )


def test_crew_career_includes_name_variants(spark, tmp_path, bronze):
    main(
        [
            "crew_career",
            "--catalogue-dir",
            bronze,
            "--name",
            "Ira Voss",
            "--save",
            f"{tmp_path}/career",
            "--show=0",
        ]
    )
    career_df = spark.read.parquet(f"{tmp_path}/career").select(
        "person_id", "film_no", "job"
    )
    assert_same_rows(career_df, [(7, 1, "Editor"), (7, 2, "Director")])


def test_sql_runs_on_published_silver(spark, tmp_path, bronze, capsys):
    main(
        [
            "bronze_to_silver",
            "--bronze-dir",
            bronze,
            "--out-dir",
            f"{tmp_path}/silver",
            "--show",
            "0",
        ]
    )
    main(
        [
            "sql",
            "--silver-dir",
            f"{tmp_path}/silver",
            "--query",
            "SELECT sum(revenue) FROM movies",
        ]
    )
    assert "100.0" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["bronze_to_silver", "silver_cast"])
def test_object_store_and_table_format_options_configure_session(monkeypatch, job):
    captured_conf = {}

    def capture_conf_and_abort(builder):
        captured_conf.update(builder._options)
        raise InterruptedError

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", capture_conf_and_abort)
    options = [
        "--table-format=delta",
        "--s3-endpoint=https://store.example",
        "--conf=spark.sql.session.timeZone=CET",
    ]
    with pytest.raises(InterruptedError):
        main(
            [
                job,
                "--bronze-dir=s3a://lake/bronze",
                "--out-dir=s3a://lake/silver",
                *options,
            ]
        )
    assert captured_conf["spark.hadoop.fs.s3a.endpoint"] == "https://store.example"
    assert captured_conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert (
        captured_conf["spark.sql.extensions"]
        == "io.delta.sql.DeltaSparkSessionExtension"
    )
    assert captured_conf["spark.sql.catalog.spark_catalog"].endswith("DeltaCatalog")
    assert captured_conf["spark.sql.session.timeZone"] == "CET"
