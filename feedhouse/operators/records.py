"""Record parsing and schema inference for landed pages with no declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedhouse.functions import json_values
from feedhouse.functions.columns import let, standard_name_of
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.sizing import repartition_if_needed
from feedhouse.session import run_concurrently, scratch_folder, stage

Schema = Sequence[tuple[str, str]]

SCHEMA_BATCH_SIZE = 64

_ENDPOINT_DIGEST_COLUMN = "endpoint_digest"


def extract_records_at_path(
    pages_df: DataFrame, results_key: str, path: str
) -> DataFrame:
    """Extract the records at a dotted path within the array under ``results_key``, tolerating missing levels.

    Returns one row per record: ``page_id``, 1-based ``pos`` in document order, and the ``record`` as a JSON node.
    """
    results = json_values.elements(
        json_values.child(json_values.parse_document(F.col("raw_payload")), results_key)
    )
    records_df = repartition_if_needed(pages_df, "id").select(
        "id",
        F.posexplode(json_values.traverse_path(results, path)).alias("pos", "record"),
    )
    return records_df.select(
        F.col("id").alias("page_id"), (F.col("pos") + 1).alias("pos"), "record"
    )


def _describe_values(record: Column) -> Column:
    def describe_value(_: Column, variant: Column) -> Column:
        def build_struct(kind: Column) -> Column:
            is_integer = F.when(
                kind == "number", F.schema_of_variant(variant) == "BIGINT"
            )
            return F.struct(
                kind.alias("kind"),
                is_integer.alias("whole"),
                variant.cast("string").alias("text"),
            )

        return let(json_values.kind(variant), build_struct)

    return F.transform_values(record, describe_value)


def parse_array_records(
    pages_df: DataFrame, results_key: str | None = None
) -> DataFrame:
    """Parse each page's JSON array, at the top level or under ``results_key``, into one row per object.

    Each row has the page's ``id`` and ``endpoint``, plus ``fields``: a map from key to the value's ``kind``,
    ``text`` and integer flag ``whole``. A page without such an array produces one row with null ``fields``.
    Stage the result before using it more than once.
    """
    record_type = "array<map<string,variant>>"
    if results_key is None:
        payload = F.col("raw_payload")
        records = F.when(
            payload.rlike(r"^\s*\["), json_values.parse(payload, record_type)
        )
    else:
        records = json_values.member(
            json_values.parse(F.col("raw_payload")), results_key
        ).try_cast(record_type)
    exploded_record = F.explode(
        F.coalesce(F.array_compact(records), F.array(F.lit(None)))
    ).alias("record")
    parsed_df = repartition_if_needed(pages_df, "id").select(
        "id", "endpoint", exploded_record
    )
    return parsed_df.select(
        "id", "endpoint", _describe_values(F.col("record")).alias("fields")
    )


def discover_columns(records_df: DataFrame) -> DataFrame:
    """Profile every key in the output of :func:`parse_array_records`, one row per ``endpoint`` and ``column_name``.

    ``kind`` is the values' common JSON type, 'mixed' or 'null'; ``whole`` is true if all numbers are 64-bit integers.
    ``records`` counts the endpoint's records, and ``non_null`` counts those with a value in the column.
    """
    # Append a null-key sentinel entry to each record so that the same pass also counts the records.
    entries = F.concat(F.map_entries("fields"), F.array(F.lit(None)))
    entries_df = records_df.filter("fields IS NOT NULL").select(
        "endpoint", F.inline(entries)
    )
    kind = F.when(F.min("kind") < F.max("kind"), "mixed").otherwise(
        F.coalesce(F.min("kind"), F.lit("null"))
    )
    kind_counts_df = entries_df.groupBy(
        "endpoint", "key", F.col("value.kind").alias("kind")
    ).agg(F.count("*").alias("uses"), F.bool_and("value.whole").alias("whole"))
    key_stats_df = stage(
        kind_counts_df.groupBy("endpoint", F.col("key").alias("column_name")).agg(
            kind.alias("kind"),
            F.bool_and("whole").alias("whole"),
            F.sum("uses").alias("records"),
            F.sum(F.when(F.col("kind").isNotNull(), F.col("uses")).otherwise(0)).alias(
                "non_null"
            ),
        )
    )
    totals_df = key_stats_df.filter(F.col("column_name").isNull()).select(
        "endpoint", "records"
    )
    return lookup_join(
        key_stats_df.filter(F.col("column_name").isNotNull()).drop("records"),
        totals_df,
        ["endpoint"],
    )


def find_name_collisions(pages_df: DataFrame) -> DataFrame:
    """List each endpoint's keys as ``original_name`` and ``standard_name``, flagging collisions in ``collides``."""
    keys_df = (
        parse_array_records(pages_df)
        .select("endpoint", F.explode(F.map_keys("fields")).alias("original_name"))
        .distinct()
    )
    names_df = stage(
        keys_df.withColumn("standard_name", standard_name_of(F.col("original_name")))
    )
    collisions_df = names_df.groupBy("endpoint", "standard_name").agg(
        (F.count("*") > 1).alias("collides")
    )
    return lookup_join(names_df, collisions_df, ["endpoint", "standard_name"]).select(
        *names_df.columns, "collides"
    )


def infer_endpoint_schemas(columns_df: DataFrame) -> DataFrame:
    """Infer a ``schema`` of sorted keys and their types per ``endpoint`` from :func:`discover_columns` output.

    Mixed and nested columns are typed as strings.
    """
    data_type = (
        F.when(
            F.col("kind") == "number",
            F.when(F.col("whole"), "bigint").otherwise("double"),
        )
        .when(F.col("kind") == "boolean", "boolean")
        .otherwise("string")
    )
    schema = F.sort_array(
        F.collect_list(F.struct("column_name", data_type.alias("data_type")))
    )
    return columns_df.groupBy("endpoint").agg(schema.alias("schema"))


def _typed_fields(schema: Schema) -> Iterator[Column]:
    """Yield a typed column per key, appending underscores to names that are empty or collide case-insensitively."""
    used_names = {"", _ENDPOINT_DIGEST_COLUMN}
    for key, data_type in schema:
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        yield F.try_element_at("fields", F.lit(key))["text"].cast(data_type).alias(name)


def build_records_table(records_df: DataFrame, schema: Schema) -> DataFrame:
    """Project the output of :func:`parse_array_records` to one typed column per schema key."""
    return records_df.filter("fields IS NOT NULL").select(*_typed_fields(schema))


def write_endpoint_tables(
    records_df: DataFrame, columns_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write one Parquet table per endpoint in ``columns_df`` to a new directory; return ``endpoint`` and ``path``.

    Records are partitioned by schema once, then one job per schema writes the tables of all its endpoints.
    Each write needs its column list on the driver, so only the distinct schemas are fetched, in small batches.
    """
    spark = records_df.sparkSession
    schemas_df = stage(
        infer_endpoint_schemas(columns_df).withColumn(
            "shape", F.sha2(F.to_json("schema"), 256)
        )
    )
    joined_df = lookup_join(
        records_df.filter("fields IS NOT NULL"), schemas_df.drop("schema"), ["endpoint"]
    )
    staging_dir = scratch_folder(spark, "records")
    joined_df.hint("rebalance", "endpoint").write.partitionBy("shape").parquet(
        staging_dir
    )

    def write_schema_tables(schema_row: Row) -> None:
        partition_df = spark.read.schema(records_df.schema).parquet(
            f"{staging_dir}/shape={schema_row.shape}"
        )
        typed_df = partition_df.select(
            *_typed_fields(schema_row.schema),
            F.sha2("endpoint", 256).alias(_ENDPOINT_DIGEST_COLUMN),
        )
        typed_df.write.partitionBy(_ENDPOINT_DIGEST_COLUMN).parquet(
            f"{output_dir}/{schema_row.shape}"
        )

    for batch in batched(
        schemas_df.drop("endpoint").distinct().toLocalIterator(), SCHEMA_BATCH_SIZE
    ):
        run_concurrently(spark, write_schema_tables, batch)
    path = F.concat(
        F.lit(f"{output_dir}/"),
        "shape",
        F.lit(f"/{_ENDPOINT_DIGEST_COLUMN}="),
        F.sha2("endpoint", 256),
    )
    return schemas_df.select("endpoint", path.alias("path"))
