"""Tests for lenient type casting with ANSI mode enabled and disabled."""

import math
from datetime import date, datetime

import pytest

from silverreel.operators.conform import MissingColumnsError, cast_columns
from silverreel.workspace import create_local_df
from tests.comparing import assert_same_rows

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "abc",
    "1,200",
    "$5",
    "~9",
    ".",
    "+",
    "1 2",
    "3d",
    "0x1p3",
    "--1",
    "٣",
]

CASES = {
    ("string", "int"): {
        **dict.fromkeys(
            [*UNPARSEABLE_VALUES, "1e3", "NaN", "99999999999", "2147483648", "1.2.3"]
        ),
        **{
            "162": 162,
            " 5 ": 5,
            "\t5\n": 5,
            "162.0": 162,
            "104.7": 104,
            "-7.9": -7,
            "+3": 3,
            ".5": 0,
            "7.": 7,
        },
        **{
            "007": 7,
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "1.99999999999999999999": 1,
        },
    },
    ("string", "double"): {
        **dict.fromkeys([*UNPARSEABLE_VALUES, "1e", "e1"]),
        **{
            "1e3": 1000.0,
            "9.5E+06": 9.5e6,
            " -1.5 ": -1.5,
            ".5": 0.5,
            "0": 0.0,
            "5000000000": 5e9,
        },
        **{"NaN": math.nan, "Infinity": math.inf, " -Infinity\n": -math.inf},
    },
    ("string", "float"): {
        **dict.fromkeys(UNPARSEABLE_VALUES),
        "7.25": 7.25,
        "16777217": 16777216.0,
        "NaN": math.nan,
    },
    ("string", "date"): {
        **dict.fromkeys(
            [
                None,
                "",
                "2009",
                "2009-1-2",
                "12/10/2009",
                "2009-13-40",
                "2009-02-29",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2009-12-10 00:00:00", " 2009-12-10", "2009-12-10\n", "+2009-12-10"]
        ),
        **{
            "2009-12-10": date(2009, 12, 10),
            "2008-02-29": date(2008, 2, 29),
            "1582-10-10": date(1582, 10, 10),
        },
    },
    ("double", "int"): {
        None: None,
        162.9: 162,
        -7.9: -7,
        1.2e7: 12_000_000,
        math.nan: None,
        math.inf: None,
        3e9: None,
    },
    ("bigint", "int"): {5: 5, 2**31 - 1: 2**31 - 1, 2**31: None},
    ("bigint", "double"): {2**53 + 1: 2.0**53},
    ("bigint", "string"): {-(2**40): "-1099511627776"},
    ("double", "float"): {0.5: 0.5, math.nan: math.nan},
    ("double", "date"): {2009.0: None},
    ("timestamp_ntz", "date"): {datetime(2009, 12, 10, 23): date(2009, 12, 10)},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source", "target"), CASES)
def test_casts_valid_values_and_nulls_invalid_values(
    spark, settings, ansi, source, target
):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = CASES[source, target]
    converted_df = cast_columns(
        create_local_df(spark, list(enumerate(cases)), f"number int, value {source}"),
        {"value": target},
    )
    assert converted_df.dtypes == [("number", "int"), ("value", target)]
    assert_same_rows(converted_df, list(enumerate(cases.values())))


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="budget, revenue"):
        cast_columns(
            spark.range(1), {"id": "int", "budget": "double", "revenue": "double"}
        )
