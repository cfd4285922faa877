"""Tests for schema-agnostic cleaning, reshaping and data quality checks."""

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from feedhouse.model import Field, TableDef
from feedhouse.operators import cleaning, nested, quality
from feedhouse.operators import records as json_records
from feedhouse.warehouse.tables import ID, INT, TEXT
from tests.support import PAGE_SCHEMA, at, page, records, collect_sorted_tuples

PRODUCTS = TableDef(
    "dim",
    "products",
    (
        ID,
        Field("code", TEXT, 3, required=True),
        Field("price", DecimalType(4, 2)),
        Field("shelf", INT, parent="dim.shelves"),
        Field("status", TEXT, default="'active'"),
    ),
    natural_key=("code",),
)


def test_standardizes_column_names(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["CamelCase", "with-dash", " Unit.Price ", "_Preço"]
    )
    assert cleaning.standardize_names(df).columns == [
        "camelcase",
        "with_dash",
        "unit_price",
        "pre_o",
    ]


def test_name_collision_error_lists_conflicting_columns(spark):
    with pytest.raises(ValueError, match="'Unit Price', 'unit-price'"):
        cleaning.standardize_names(
            spark.createDataFrame([(1, 2)], ["Unit Price", "unit-price"])
        )


def test_rename_overwrites_existing_target_column(spark):
    df = spark.createDataFrame([("acoin", 7)], ["id", "coin_id"])
    assert records(cleaning.rename_columns(df, {"id": "coin_id", "key": "olid"})) == [
        {"coin_id": "acoin"}
    ]


def test_drops_columns_only_above_null_threshold(spark):
    rows = [("x", math.nan, "")] + [(None, None, "")] * 19
    df = spark.createDataFrame(rows, "`one.of` string, nan double, empty string")
    assert cleaning.drop_sparse_columns(df).columns == ["one.of", "empty"]
    assert cleaning.drop_sparse_columns(df, 0.5).columns == ["empty"]
    assert cleaning.drop_sparse_columns(df.limit(0)).columns == df.columns


def test_fills_nulls_only_in_numeric_and_string_columns(spark):
    schema = "`a.b` double, n decimal(4,2), text string, spared int, flag boolean, inner struct<n int>"
    df = spark.createDataFrame([(math.nan, None, None, None, None, (None,))], schema)
    filled_df = cleaning.fill_nulls(df, skip=["spared"])
    assert filled_df.dtypes == df.dtypes
    assert collect_sorted_tuples(filled_df) == [(0, 0, "", None, None, {"n": None})]


def test_deduplicates_by_value_including_maps(spark):
    df = spark.sql("""
        VALUES (named_struct('x', 0.0d), array(struct(map('a', 1, 'b', 2) AS m)), double('NaN')),
               (named_struct('x', -0.0d), array(struct(map('b', 2, 'a', 1) AS m)), double('NaN')),
               (named_struct('x', NULL), NULL, NULL)
    """)
    assert [
        row[:2] for row in collect_sorted_tuples(cleaning.drop_duplicate_rows(df))
    ] == [
        ('{"x":0.0}', '[{"m":{"a":1,"b":2}}]'),
        ('{"x":null}', None),
    ]


def test_drop_reloaded_rows_keeps_first_id_and_its_load_time(spark):
    rows = [(2, None, at("2026-01-02")), (1, None, None), (3, "x", at("2026-01-03"))]
    df = spark.createDataFrame(rows, "id long, text string, _loaded_at timestamp")
    assert collect_sorted_tuples(cleaning.drop_reloaded_rows(df)) == [
        (1, None, None, 2),
        (3, "x", at("2026-01-03"), 1),
    ]


def test_infers_type_when_over_80_percent_of_values_parse(spark):
    columns = {
        "four_of_five": ["1", "2", "3", "4", "x", None],
        "five_of_six": ["1", "2", "3", "4.0", "5e1", "x"],
        "fractions": ["1", "2", "3", "4", "5", ".5"],
        "years": ["2024"] * 6,
        "dates": ["2024-01-01"] * 5 + [""],
        "nothing": [None] * 6,
    }
    df = spark.createDataFrame(
        list(zip(*columns.values())), ", ".join(f"{name} string" for name in columns)
    )
    typed_df = cleaning.cast_inferred_types(df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "bigint",
        "timestamp",
        "string",
    ]
    assert collect_sorted_tuples(typed_df, "five_of_six") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (50,),
    ]


def test_epoch_conversion_skips_columns_with_any_out_of_range_value(spark):
    schema = "seen double, almost long, nothing long, key long"
    rows = [
        (1.7e9 + 0.9, 17 * 10**8, None, 2 * 10**9),
        (math.nan, 10**9, None, 3 * 10**9),
    ]
    df = spark.createDataFrame(rows, schema)
    converted_df = cleaning.convert_epoch_columns(df, skip=["key"])
    assert [dtype for _, dtype in converted_df.dtypes] == [
        "timestamp",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_tuples(converted_df, "seen") == [
        (None,),
        (at("2023-11-14T22:13:20"),),
    ]


def test_clean_fills_nulls_before_deduplication_and_type_inference(spark):
    rows = [
        ("1", "2024-01-01", None, [1]),
        ("2", None, None, None),
        ("2", "", None, None),
    ]
    df = spark.createDataFrame(
        rows, "`Item No` string, Day string, Unused int, Tags array<int>"
    )
    extracted_at = at("2026-02-01")
    cleaned_df = cleaning.clean(df, extracted_at=extracted_at)
    assert cleaned_df.columns == ["item_no", "day", "tags", "_extracted_at"]
    assert collect_sorted_tuples(cleaned_df) == [
        (1, "2024-01-01", "[1]", extracted_at),
        (2, "", None, extracted_at),
    ]
    assert cleaning.clean(df, drop_duplicates=False).count() == 3


def test_clean_is_noop_on_empty_input(spark):
    assert cleaning.clean(spark.createDataFrame([], "`Item No` string")).columns == [
        "Item No"
    ]


def test_skips_type_inference_without_string_columns(spark):
    assert cleaning.detect_column_types(spark.range(3)) == {}


def test_extraction_timestamp_is_stable_across_actions(spark):
    timestamped_df = cleaning.add_extraction_timestamp(spark.range(3))
    assert (
        len(
            {
                *collect_sorted_tuples(timestamped_df, "_extracted_at"),
                *collect_sorted_tuples(timestamped_df, "_extracted_at"),
            }
        )
        == 1
    )


def test_encodes_nested_values_as_compact_json(spark):
    value = ('é😀"\n', None, at("2026-01-01T00:00:00.000001"))
    schema = "s struct<z string, a int, t timestamp>, l array<int>, n array<int>"
    df = spark.createDataFrame([(value, [], None)], schema)
    expected = [
        ('{"z":"é😀\\"\\n","a":null,"t":"2026-01-01T00:00:00.000001Z"}', "[]", None)
    ]
    assert (
        collect_sorted_tuples(nested.encode_nested(df))
        == collect_sorted_tuples(nested.encode_nested(nested.encode_nested(df)))
        == expected
    )


def test_flatten_expands_structs_recursively(spark):
    schema = "a struct<zip string, geo struct<lat double>>, objects array<struct<n int>>, scalars array<int>"
    df = spark.createDataFrame([(("01000", None), [(1,)], [2])], schema)
    expected = {
        "a_zip": "01000",
        "a_geo_lat": None,
        "objects": '[{"n":1}]',
        "scalars": [2],
    }
    assert records(nested.flatten(df)) == [expected]
    assert nested.flatten(df, ".", "raw").columns[:2] == ["raw.a.zip", "raw.a.geo.lat"]


def test_flatten_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="'a.b', 'a_b'"):
        nested.flatten(spark.createDataFrame([], "a struct<b int>, a_b int"))


def test_normalize_array_keeps_parents_with_null_or_empty_arrays(spark):
    rows = [("two", [("sql", (3,)), None]), ("empty", []), (None, None)]
    df = spark.createDataFrame(
        rows, "user string, skills array<struct<name string, level struct<years int>>>"
    )
    child_df = nested.normalize_array(df, "user", "skills", ".")
    assert child_df.columns == ["user", "name", "level.years"]
    assert collect_sorted_tuples(child_df) == [
        (None, None, None),
        ("empty", None, None),
        ("two", None, None),
        ("two", "sql", 3),
    ]


def test_conform_casts_types_fills_defaults_and_rejects_invalid_rows(spark, caplog):
    rows = [
        ("ok", "1.005", "x"),
        ("long", "1", "x"),
        (None, "100", "x"),
        ("nil", None, "x"),
    ]
    accepted_df, rejected_df = quality.conform_to_schema(
        spark.createDataFrame(rows, ["code", "price", "colour"]), PRODUCTS
    )
    assert collect_sorted_tuples(accepted_df) == [
        ("nil", None, None, "active"),
        ("ok", Decimal("1.01"), None, "active"),
    ]
    expected_reasons = [("1", "code_length"), ("100", "code_not_null, price_precision")]
    assert (
        collect_sorted_tuples(rejected_df, "price", quality.REASON_COLUMN)
        == expected_reasons
    )
    assert "colour" in caplog.text


def test_conform_raises_when_no_columns_match_schema(spark):
    with pytest.raises(ValueError, match="none of the columns"):
        quality.conform_to_schema(spark.createDataFrame([], "colour string"), PRODUCTS)


def test_conform_rejects_rows_missing_required_column(spark):
    accepted_df, rejected_df = quality.conform_to_schema(
        spark.createDataFrame([("1",)], ["price"]), PRODUCTS
    )
    assert accepted_df.isEmpty()
    assert collect_sorted_tuples(rejected_df, quality.REASON_COLUMN) == [
        ("code_not_null",)
    ]


def test_schema_validation(spark):
    df = spark.createDataFrame(
        [(1, math.nan, ""), (2, None, "")], "id int, score double, name string"
    )
    assert quality.validate_schema(df, ["id"], ["id", "name", "absent"]).isEmpty()
    assert collect_sorted_tuples(
        quality.validate_schema(df, ["id", "z", "b"], ["score"])
    ) == [
        ("missing_columns", "b,z", 2),
        ("null_values", "score", 2),
    ]
    assert collect_sorted_tuples(quality.validate_schema(df.limit(0), ["z"])) == [
        ("missing_columns", "z", 1)
    ]


def test_nulls_violate_only_not_null_constraints(spark):
    rows = [
        (1, "a", 99.995, 1),
        (1, "a", 1.0, 2),
        (2, "😀😀😀", None, None),
        (3, None, 1.0, 2),
        (4, None, 1.0, 1),
    ]
    df = spark.createDataFrame(rows, "id long, code string, price double, shelf int")
    report_df = quality.check_constraints(df, PRODUCTS, {"shelf": spark.range(1, 2)})
    assert collect_sorted_tuples(
        report_df.filter(F.col("checked") == 5), "column_name", "kind", "violations"
    ) == [
        ("code", "length", 0),
        ("code", "not_null", 2),
        ("code", "unique", 2),
        ("id", "not_null", 0),
        ("id", "unique", 2),
        ("price", "precision", 1),
        ("shelf", "foreign_key", 2),
    ]


def test_writes_heterogeneous_records_to_one_table_per_endpoint(spark, tmp_path):
    payload = [
        {"n": 1, "N": 1.5, "mixed": 7, "": True, "void": None},
        "no record",
        {"mixed": "x", "a.b": {"c": 1}},
        {},
    ]
    raw_pages = [
        page(1, "/a", payload, None),
        page(2, "/a", '[{"cut": ', None),
        page(3, "/b", {"no": "array"}, None),
    ]
    parsed_df = json_records.parse_array_records(
        spark.createDataFrame(raw_pages, PAGE_SCHEMA)
    )
    columns_df = json_records.discover_columns(parsed_df)
    assert collect_sorted_tuples(
        columns_df, "column_name", "kind", "records", "non_null"
    ) == [
        ("", "boolean", 3, 1),
        ("N", "number", 3, 1),
        ("a.b", "object", 3, 1),
        ("mixed", "mixed", 3, 2),
        ("n", "number", 3, 1),
        ("void", "null", 3, 0),
    ]
    ((_, path),) = json_records.write_endpoint_tables(
        parsed_df, columns_df, str(tmp_path)
    ).collect()
    table_df = spark.read.parquet(path)
    assert table_df.columns == ["_", "N", "a.b", "mixed", "n_", "void"]
    nested_json = json.dumps({"c": 1}, separators=",:")
    assert collect_sorted_tuples(table_df) == [
        (None,) * 6,
        (None, None, nested_json, "x", None, None),
        (True, 1.5, None, "7", 1, None),
    ]


def test_endpoints_with_same_schema_get_separate_tables(spark, tmp_path):
    raw_pages = [
        page(1, "/é?a=1", [{"n": 1}], None),
        page(2, "/É?a=1", [{"n": 2}], None),
    ]
    parsed_df = json_records.parse_array_records(
        spark.createDataFrame(raw_pages, PAGE_SCHEMA)
    )
    paths_df = json_records.write_endpoint_tables(
        parsed_df, json_records.discover_columns(parsed_df), str(tmp_path)
    )
    tables = {
        endpoint: collect_sorted_tuples(spark.read.parquet(path))
        for endpoint, path in paths_df.collect()
    }
    assert tables == {"/é?a=1": [(1,)], "/É?a=1": [(2,)]}
