"""Tests for flattening JSON lists. The malformed inputs are synthetic."""

import pytest

from silverreel.operators.flatten import flatten_json_list, impute
from silverreel.operators.json_fields import count_field_types
from silverreel.workspace import create_local_df
from tests.comparing import assert_same_rows

PLACEHOLDER = [(-9999, None)]
UNPARSEABLE_IDS = ("null", '"7"', "28.0", "99999999999", "NaN", "[1]")

JSON_LIST_CASES = {
    '[{"id": 28, "name": "Chase"}, {"id": 12, "name": "Quest"}]': [
        (28, "Chase"),
        (12, "Quest"),
    ],
    '[{"id": 1, "name": "a"}, {"id": 1, "name": "a"}]': [(1, "a"), (1, "a")],
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "[]",
            "5",
            "n/a",
            "[1]",
            '[{"id": 1',
            '[{"id": 1}, {"id": 2, "na',
        ],
        PLACEHOLDER,
    ),
    '{"id": 1, "name": "a"}': [(1, "a")],
    '[null, {"id": 1, "name": "a"}]': [(-9999, None), (1, "a")],
    **{
        f'[{{"id": {invalid_id}, "name": "a"}}]': [(-9999, "a")]
        for invalid_id in UNPARSEABLE_IDS
    },
    '[{"name": "a"}]': [(-9999, "a")],
    '[{"id": 1}]': [(1, None)],
    '[{"id": 1, "name": 5}, {"id": 2, "name": {"a": 1}}, {"id": 3, "name": ""}]': [
        (1, "5"),
        (2, '{"a":1}'),
        (3, ""),
    ],
    '[{"id": 1, "extra": {"id": 2}, "name": " \\u00c4\\n"}]': [(1, " Ä\n")],
    '[{"ID": 1, "Name": "a"}]': PLACEHOLDER,
    "[{'id': 1, 'name': 'a'}]": [(1, "a")],
    '[{"name": "first", "id": 1, "name": "last"}]': [(1, "last")],
    '[{"id": 1, "name": "a"}] and more': [(1, "a")],
}


def test_flatten_returns_elements_or_placeholder(spark):
    json_df = create_local_df(
        spark, list(enumerate(JSON_LIST_CASES)), "parent int, text string"
    )
    flattened_df = flatten_json_list(
        json_df, ["parent"], "text", {"id": "int", "name": "string"}, {"id": -9999}
    )
    assert_same_rows(
        flattened_df,
        [
            (parent, *row)
            for parent, rows in enumerate(JSON_LIST_CASES.values())
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    "fills",
    [
        {"number": "XX"},
        {"text": -9999},
        {"number": 1.5},
        {"number": True},
        {"text": None},
    ],
)
def test_impute_rejects_fill_value_of_wrong_type(spark, fills):
    with pytest.raises(TypeError):
        impute(create_local_df(spark, [], "number int, text string"), fills)


def test_impute_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="no such column"):
        impute(spark.range(1), {"other": 1})


def test_counts_field_types_only_in_strictly_valid_json_lists(spark):
    cases = {
        '[{"a1": 10, "b": -0, "c": 123456789012345678901234}]': {
            "a1": "integer",
            "b": "integer",
            "c": "integer",
        },
        '[{"a": 1.0, "b": 1e2, "c": -0.05E-300}]': {
            "a": "fraction",
            "b": "fraction",
            "c": "fraction",
        },
        '[{"a": "7", "b": "true", "c": "[", "d" : "x\\": \\\\"}]': dict.fromkeys(
            "abcd", "string"
        ),
        ' [{"a": null, "b": false, "c": ["x"], "d": {"e": 1}}]\n': dict(
            a="null", b="boolean", c="array", d="object"
        ),
        '[{"a": 1, "A": 1, "a": "x"}]': {"a": "string", "A": "integer"},
        '[{"\\u0061": 1, "": 2}]': {"a": "integer", "": "integer"},
        '[1, null, "{\\"z\\": 1}", [{"y": 1}], {}, {"a": 1}]': {"a": "integer"},
    }
    invalid = [
        '{"a": 1}',
        "[{'a': 1}]",
        '[{"a": 1}] x',
        '[{"a": 1}], ["end"]]',
        '[{"a": 01}]',
        '[{"a": NaN}]',
    ]
    invalid += [
        '[{"a": "\\q"}]',
        '[{"a": "\t"}]',
        '[{"a": 1},]',
        '[{"a": 1}',
        '[{"a": 1}]]',
        "",
        None,
    ]
    json_df = create_local_df(
        spark, [(text,) for text in (*cases, *invalid)], "text string"
    )
    counts_df = count_field_types(
        json_df.union(json_df).selectExpr("text AS label", "text"), ["label"], "text"
    )
    assert_same_rows(
        counts_df,
        [
            (text, *field, 2)
            for text, fields in cases.items()
            for field in fields.items()
        ],
    )
