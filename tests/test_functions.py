"""Edge-case tests for column expressions."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

from feedhouse.functions import json_values
from feedhouse.functions.books import author_keys, primary_author
from feedhouse.functions.columns import standard_name, standard_name_of
from feedhouse.functions.dates import date_key, from_epoch_seconds, utc_day
from feedhouse.functions.parsing import (
    cast_value,
    is_whole_number,
    parse_number,
    parse_time,
)
from tests import brute_force
from tests.support import at, collect_sorted_tuples


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply_to_values(function, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"position int, value {data_type}"
        )
        return [
            result
            for _, result in collect_sorted_tuples(
                df.select("position", function(F.col("value")).alias("result"))
            )
        ]

    return apply_to_values


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(function, cases, data_type="string"):
        assert dict(zip(cases, evaluate(function, cases, data_type))) == cases

    return assert_cases


def test_parse_number_rounds_half_away_from_zero_at_full_precision(check):
    cases = {
        "0.000000015": Decimal("0.00000002"),
        "-1.5e-8": Decimal("-0.00000002"),
        "0.0000000149999999999999999999999999999999999999": Decimal("0.00000001"),
        " +.5 ": Decimal("0.5"),
        "9999999999.999999994": Decimal("9999999999.99999999"),
        "9999999999.999999995": None,
        "0e50": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        **dict.fromkeys(["", "1d", "NaN", "1,50", "1\n", "0x10", "١٢", None]),
    }
    check(lambda text: parse_number(text, DecimalType(18, 8)), cases)
    check(
        lambda text: parse_number(text, IntegerType()),
        {"2.5": 3, "-2.5": -3, "007": 7, "2147483647.5": None},
    )
    check(
        lambda text: parse_number(text, LongType()),
        {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    )


def test_whole_numbers_are_detected_without_precision_loss(check):
    valid = ["007", "2.0", "1.5e3", "-0.0", "100e-2", "5.", "-9223372036854775808"]
    invalid = [
        "1.5",
        "1e-30",
        "1e-999",
        "1.00000000000000000000001",
        "9223372036854775808",
        "1e999",
        "many",
    ]
    check(
        is_whole_number, {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    )


def test_parse_time_requires_iso_8601_and_defaults_to_utc(check):
    cases = {
        "2024-02-29": at("2024-02-29"),
        " 2024-01-01 10:00:00 ": at("2024-01-01T10:00"),
        "2024-01-01T00:30:00.25+02:00": at("2023-12-31T22:30:00.25"),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "12:30",
                "01000",
                "2024-1-1",
                "2024-01-01T25:00:00",
                "",
                None,
            ]
        ),
    }
    short_form_cases = {
        "2024-01-01T10:00": at("2024-01-01T10:00"),
        "2024-01-01T10:00+0200": at("2024-01-01T08:00"),
    }
    check(parse_time, cases | short_form_cases)
    check(
        lambda text: parse_time(text, short_forms=False),
        cases | dict.fromkeys(short_form_cases),
    )


@pytest.mark.parametrize(
    ("source", "value", "target", "expected"),
    [
        ("double", -2.5, "int", -3),
        ("double", float("inf"), "decimal(10,2)", None),
        ("bigint", 1_700_000_000, "timestamp", at("2023-11-14T22:13:20")),
        ("timestamp", at("2026-01-01T23:00"), "date", date(2026, 1, 1)),
        ("date", date(2026, 1, 1), "timestamp", at("2026-01-01")),
        (
            "timestamp_ntz",
            datetime(2026, 1, 1, 12),
            "timestamp",
            at("2026-01-01T12:00"),
        ),
        ("string", "2026-01-01T00:30:00+02:00", "date", date(2025, 12, 31)),
        ("string", "yes", "boolean", None),
        ("string", "[1]", "array<int>", [1]),
        ("array<int>", [1, None], "string", "[1,null]"),
        ("int", 7, "string", "7"),
    ],
)
def test_cast_value_converts_to_target_type(evaluate, source, value, target, expected):
    def cast_column(column):
        return cast_value(column, DataType.fromDDL(source), DataType.fromDDL(target))

    assert evaluate(cast_column, [value], source) == [expected]


def test_dates_are_derived_in_utc(check):
    cases = {
        at("2025-12-31T23:59:59.999999"): date(2025, 12, 31),
        at("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    check(utc_day, cases, "timestamp")
    check(date_key, {date(2026, 1, 5): 20260105}, "date")


def test_epoch_seconds_bounds_are_exclusive(check):
    cases = {
        1e9: None,
        1e9 + 0.9: at("2001-09-09T01:46:40"),
        1e11: None,
        1.7e12: None,
        float("nan"): None,
    }
    check(from_epoch_seconds, cases, "double")


def test_name_standardization_matches_in_python_and_spark(check):
    cases = {
        "RecordID": "recordid",
        "Preço": "pre_o",
        "  is__ACTIVE?  ": "is_active",
        "_a.b-c": "a_b_c",
        "備考": "",
    }
    check(standard_name_of, cases)
    assert {name: standard_name(name) for name in cases} == cases


def test_json_parsing_rejects_malformed_input_and_trailing_content(check):
    malformed = [
        "[1] x",
        "[1]]",
        "[1],2",
        "1 2",
        '{"a":1}}',
        "[1,]",
        "{'a':1}",
        "[NaN]",
        '["a',
        "",
        "<html>",
        None,
    ]
    kinds = {
        " [1]\n": "array",
        '{"a":1,"a":2}': "object",
        '"[]"': "string",
        "1e3": "number",
        "true": "boolean",
    }
    check(
        lambda text: json_values.kind(json_values.parse(text)),
        {**kinds, **dict.fromkeys(malformed)},
    )


def test_json_member_lookup_supports_arbitrary_keys(evaluate):
    keys = ["plain key", "dotted.key", 'quote"d', "it's?", "", "é"]
    text = json.dumps({key: key for key in keys})

    def extract_values(document):
        return F.array(
            *(
                json_values.string(json_values.member(json_values.parse(document), key))
                for key in keys
            )
        )

    assert evaluate(extract_values, [text]) == [keys]


def test_json_nodes_preserve_key_order_and_number_format(check):
    cases = {
        '{"k": [{"z": 1.0, "a": null}, "7", 7, null, "{}"]}': [
            '{"z":1.0,"a":null}',
            '"7"',
            "7",
            "null",
            '"{}"',
        ],
        '{"k": [1, 2], "k": [3]}': ["3"],
        '{"k": "[1]"}': None,
    }
    check(
        lambda text: json_values.elements(
            json_values.child(json_values.parse_document(text), "k")
        )["text"],
        cases,
    )


_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | st.text('a"\\{[é😀\n', max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abB"), children),
    max_leaves=8,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_JSON_VALUES, max_size=3), min_size=20, max_size=20))
def test_traverse_path_matches_brute_force(evaluate, documents):
    def extract_records(text):
        return json_values.traverse_path(
            json_values.elements(json_values.parse_document(text)), "a.b"
        )["text"]

    actual = [
        list(map(json.loads, texts))
        for texts in evaluate(extract_records, map(json.dumps, documents))
    ]
    assert actual == [
        brute_force.extract_nested_records(document, "a.b") for document in documents
    ]


def test_primary_author(check):
    cases = {
        '[{"name": "Zo\\u00eb"}, {"name": "Second"}]': "Zoë",
        '[{"name": ""}]': "",
        '[{"Name": "wrong case"}]': "Unknown",
        "[{}]": "Unknown",
        **dict.fromkeys(
            [
                '[{"name": null}]',
                '[{"name": 7}]',
                '["bare"]',
                "[null]",
                "[]",
                '{"name": "x"}',
                None,
            ]
        ),
        **dict.fromkeys(['[{"name": "x"}, {"na', '[{"name": "x"}] trailing']),
    }
    check(primary_author, cases)


def test_author_keys_preserve_array_positions(check):
    check(
        author_keys,
        {'["bare", {"key": "k"}, {"key": 1}, {}]': [None, "k", None, None], "{}": None},
    )
