"""Builders for small test catalogues. All films, people and malformed values are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from silverreel.schemas import CREDITS, MOVIES

FIRST_DAY = date(2024, 3, 30)

_INGESTION_TYPES = {
    "export_seq": pa.int64(),
    "delivery_date": pa.date32(),
    "landed_at": pa.timestamp("us"),
    "batch_file": pa.string(),
}
NUMBER_TYPES = {
    **dict.fromkeys(("budget", "revenue", "vote_count"), pa.int64()),
    **dict.fromkeys(("popularity", "runtime", "vote_average"), pa.float64()),
}


def _make_row(seq, day, hours, fields):
    delivery_date = FIRST_DAY + timedelta(days=day)
    return {
        **{
            name: json.dumps(value) if isinstance(value, list) else value
            for name, value in fields.items()
        },
        "export_seq": seq,
        "delivery_date": delivery_date,
        "landed_at": datetime.combine(delivery_date, datetime.min.time())
        + timedelta(hours=hours),
        "batch_file": f"batch-{day}-{hours}",
    }


def movie(film, seq, day=0, hours=1, **fields):
    """Build a bronze movies row that lands ``hours`` into delivery day ``day``. Lists are serialized as JSON."""
    return _make_row(seq, day, hours, {"id": film, **fields})


def credit(film, seq, day=0, hours=1, title=None, cast=None, crew=None):
    return _make_row(
        seq,
        day,
        hours,
        {"movie_id": film, "title": title, "cast_json": cast, "crew_json": crew},
    )


def with_ids(*ids, **fields):
    return [{"id": entity_id, **fields} for entity_id in ids]


def named(*names):
    return [{"id": index, "name": name} for index, name in enumerate(names)]


def write_rows(path, dataset, rows, types=None):
    fields = {
        **dict.fromkeys(dataset.fields, pa.string()),
        dataset.id_column: pa.int64(),
        **(types or {}),
        **_INGESTION_TYPES,
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def csv_record(*fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv_delivery(
    base_dir, dataset, records, day="2024-04-20", name="delivery.csv", line_break="\n"
):
    """Write ``records`` to a CSV file under ``base_dir/source``. The first record is the header."""
    path = base_dir / "source" / dataset.name / day / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_break for record in records).encode())


def write_catalogue(base_dir, movies=(), credits=(), typed_movies=(), extra_records=()):
    """Write the bronze tables, and the same rows as raw CSV records followed by ``extra_records``."""
    write_rows(
        base_dir / "bronze_movies_typed.parquet", MOVIES, typed_movies, NUMBER_TYPES
    )
    raw_schema = {
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "delivery_date": pa.date32(),
        "csv_text": pa.string(),
    }
    for dataset, rows in ((MOVIES, movies), (CREDITS, credits)):
        write_rows(base_dir / f"bronze_{dataset.name}.parquet", dataset, rows)
        csv_texts = [
            ",".join(dataset.fields),
            *(csv_record(*map(row.get, dataset.fields)) for row in rows),
            *extra_records,
        ]
        records = [
            dict(zip(raw_schema, ("day.csv", index, FIRST_DAY, text)))
            for index, text in enumerate(csv_texts)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(raw_schema)),
            base_dir / f"{dataset.name}_csv.parquet",
        )
    return str(base_dir)


_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "-5",
    "0",
    " 7 ",
    "\t8\n",
    "1e2",
    "2.5",
]
_EDGE_CASE_NUMBERS += ["1,200", "$5", "3d", "9" * 11]
_EDGE_CASE_DATES = [
    None,
    "",
    "2011-3-4",
    "2011-02-30",
    "2011",
    "2011-03-04 10:00:00",
    " 2011-03-04",
    "0999-12-31",
]
_EDGE_CASE_IDS = [None, "7", 7.0, 2**31, -9999, 2**31 - 1, -(2**31), 0]
_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "Änn",
    "\U0001f3ac",
    "\uff21nn",
    "",
    None,
    12,
    "Orvane Teskalind",
]
_TITLES = [
    "Dune Road",
    "dune-road!",
    "DUNE  ROAD",
    "Düne Road",
    "?!",
    "",
    None,
    'A "B", C\nD\\',
]


def write_edge_case_catalogue(base_dir, seed=1, num_films=90):
    """Write a random catalogue of low-cardinality values, so ties, duplicates and malformed rows coincide.

    The data is skewed: one film accounts for a third of the rows, one director and one actor appear
    in most films, and a few casts are large.
    """
    rng = random.Random(seed)

    def choose_weighted(common, rare, p_common=0.85):
        return rng.choice(common if rng.random() < p_common else rare)

    def make_json_array(make_item, max_length, min_length=0):
        items = [
            choose_weighted([make_item()], [None, {}], 0.95)
            for _ in range(rng.randint(min_length, max_length))
        ]
        text = json.dumps(items)
        bare_object = json.dumps(make_item())
        return choose_weighted(
            [text],
            [
                None,
                "",
                " ",
                "oops",
                "[1]",
                text[:-2],
                text + " ;",
                text.replace('"', "'"),
                bare_object,
            ],
        )

    def make_person(id_limit):
        common_ids = [1, *rng.sample(range(2, id_limit), 5)]
        identity = {
            "id": choose_weighted(common_ids, _EDGE_CASE_IDS, 0.93),
            "name": rng.choice(_NAMES),
        }
        return {**identity, "gender": rng.choice([0, 1, 2, None])}

    def make_cast_entry(id_limit=40):
        return {
            **make_person(id_limit),
            "order": rng.choice([0, 1, 1, None]),
            "credit_id": rng.choice(["c", None, "0" * 10]),
        }

    def make_crew_entry():
        job_fields = {
            "job": rng.choice(["Director", "director", "Editor", None]),
            "credit_id": rng.choice(["c", None]),
        }
        return {
            **make_person(14),
            **job_fields,
            "department": rng.choice(["Acting", "Sound", None]),
        }

    def entity_factory(num_ids, names=_NAMES):
        return lambda: {
            "id": choose_weighted(range(num_ids), _EDGE_CASE_IDS, 0.93),
            "name": rng.choice(names),
        }

    def iso_code_factory(field):
        return lambda: {
            field: rng.choice(["QA", "QB", "qa", "QC", "", "XX", None]),
            "name": rng.choice(_NAMES),
        }

    def make_movie_fields():
        dates = [
            "1969-12-31",
            "2004-02-29",
            "2008-06-01",
            "2009-12-25",
            "2009-12-31",
            "2010-01-01",
            "2010-01-08",
        ]
        amounts = ["1000", "2000", "2500", "5000000000"]
        scores = ["5.5", "7", "10"]
        return {
            "title": rng.choice(_TITLES),
            "original_language": choose_weighted(["qa", "qb"], [None, ""]),
            "overview": choose_weighted(
                ["red fox runs", "blue fox sleeps", "green owl sings"],
                [None, "", "123"],
            ),
            "release_date": choose_weighted(dates, _EDGE_CASE_DATES),
            "status": choose_weighted(["Released"], [None]),
            **{
                name: choose_weighted(amounts, _EDGE_CASE_NUMBERS, 0.7)
                for name in ("budget", "revenue")
            },
            **{
                name: choose_weighted(scores, _EDGE_CASE_NUMBERS, 0.7)
                for name in ("popularity", "runtime", "vote_average")
            },
            "vote_count": choose_weighted(["3", "2147483647"], _EDGE_CASE_NUMBERS),
            "genres": make_json_array(
                entity_factory(4, ["Drama", "drama", "Heist", "Épique", "", None]), 4
            ),
            "keywords": make_json_array(entity_factory(11), 12),
            "production_companies": make_json_array(entity_factory(5), 3),
            "production_countries": make_json_array(iso_code_factory("iso_3166_1"), 4),
            "spoken_languages": make_json_array(iso_code_factory("iso_639_1"), 3),
        }

    def make_credit_fields():
        cast = choose_weighted(
            [
                make_json_array(make_cast_entry, 8),
                make_json_array(lambda: make_cast_entry(9), 12),
            ],
            [make_json_array(lambda: make_cast_entry(400), 120, 80)],
            0.9,
        )
        return {
            "title": rng.choice(_TITLES),
            "cast": cast,
            "crew": make_json_array(make_crew_entry, 6),
        }

    def generate_rows(make_row, make_fields):
        rows, fields = [], make_fields()
        for seq in range(3 * num_films):
            film_id = choose_weighted(
                [-3, rng.randrange(num_films), rng.randrange(num_films)],
                [None, 2**40],
                0.97,
            )
            fields = choose_weighted([make_fields()], [fields], 0.7)
            day = rng.choice([0, 1, 5, 6, 8])
            hours = rng.choice([0, 2.5, 24, 26.5, 75])
            rows.append(make_row(film_id, seq * 3, day, hours, **fields))
        rows += rng.choices(rows, k=num_films // 3)
        rng.shuffle(rows)
        return rows

    typed_movies = [
        movie(
            film_id,
            film_id,
            revenue=2**53 + 1,
            runtime=runtime,
            vote_count=2**31 - film_id,
            popularity=runtime,
        )
        for film_id, runtime in enumerate(
            [None, math.nan, math.inf, 1.2e7, -7.9, 3e9, 2147483647.5]
        )
    ]
    edge_case_ids = ["x", "+1", '"-1"', 2**63, -(2**63)]
    edge_case_records = [
        "",
        '1,"cut',
        "1,2,3",
        *(f"{film_id},,," for film_id in edge_case_ids),
        ",".join(MOVIES.fields),
    ]
    return write_catalogue(
        base_dir,
        generate_rows(movie, make_movie_fields),
        generate_rows(credit, make_credit_fields),
        typed_movies,
        edge_case_records,
    )
