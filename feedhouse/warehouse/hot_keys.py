"""Salt hot keys to reduce join skew in published views, which cannot inspect their data before query planning.

Hot keys are refreshed periodically, like table statistics, and stored in a table of at most 100 rows.
The views return the same rows regardless of which keys that table contains.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from feedhouse.functions.columns import quote
from feedhouse.model import Field, TableDef
from feedhouse.operators.joins import HOT_KEY_FRACTION, get_salt_bucket_count
from feedhouse.warehouse.store import Warehouse


def _hot_keys_table(fact_table: TableDef, key: str) -> TableDef:
    return TableDef(
        "metadata",
        f"{fact_table.name}_hot_{key}",
        (Field(key, fact_table.field(key).data_type),),
        primary_key=None,
    )


def detect_hot_keys(warehouse: Warehouse, fact_table: TableDef, key: str) -> None:
    """Store the values of ``key`` that account for a large fraction of the table's rows. Only that column is read."""
    facts_df = warehouse.table(fact_table).read()
    hot_keys_df = (
        facts_df.groupBy(key)
        .agg(F.count("*").alias("__rows"))
        .filter(F.col("__rows") >= HOT_KEY_FRACTION * facts_df.count())
    )
    warehouse.table(_hot_keys_table(fact_table, key)).replace(hot_keys_df)


def build_salted_sql(
    warehouse: Warehouse,
    fact_table: TableDef,
    fact_key: str,
    dimension_sql: str,
    dimension_key: str,
) -> tuple[str, str]:
    """Build SQL subqueries for the fact table and ``dimension_sql``, each with a salted join key.

    Fact rows with a hot key are salted by a hash of their primary key. Only hot-key dimension rows are replicated.
    """
    num_buckets = get_salt_bucket_count(warehouse.spark)
    hot_keys_sql = f"(SELECT collect_list({quote(fact_key)}) FROM {warehouse.table(_hot_keys_table(fact_table, fact_key)).name})"

    def with_salt(source_sql: str, join_key: str, salt_expr: str) -> str:
        return f"""(
            SELECT * EXCEPT ({join_key}, __pieces, __salt), named_struct('key', {join_key}, 'salt', __salt) AS {join_key}
            FROM (
                SELECT *, {salt_expr} AS __salt
                FROM (SELECT *, if(array_contains({hot_keys_sql}, {join_key}), {num_buckets}, 1) AS __pieces FROM {source_sql})
                WHERE {join_key} IS NOT NULL
            )
        )"""

    return (
        with_salt(
            warehouse.table(fact_table).name,
            quote(fact_key),
            f"pmod(hash({quote(fact_table.primary_key)}), __pieces)",
        ),
        with_salt(
            dimension_sql, quote(dimension_key), "explode(sequence(0, __pieces - 1))"
        ),
    )
