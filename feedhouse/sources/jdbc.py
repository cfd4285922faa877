"""Read from and write to an external relational database over JDBC.

Spark's JDBC writer commits per task and cannot upsert, so executors load a staging table in parallel and a single
database transaction applies its rows to the target atomically. The SQL is standard, and upserts require
MERGE, which PostgreSQL supports from version 15.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from feedhouse.functions.columns import column, quote
from feedhouse.model import Field, TableDef
from feedhouse.operators.merge import find_duplicate_keys
from feedhouse.operators.ranking import number_rows
from feedhouse.session import checkpoint, stage
from feedhouse.warehouse.tables import NOW

BATCH_SIZE = 5_000
MAX_CONNECTIONS = 8
UPLOAD_ATTEMPTS = 3

# Captures :name placeholders. Also matches quoted text, comments and casts so that their colons are skipped.
_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:(\w+)""", re.DOTALL
)
# Name prefix of the marker constraint on tables whose VARCHAR columns were widened to fit any Unicode code points.
_WIDENED_PREFIX = "widened "


def _quote_identifiers(*names: str) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


def _parse_column_default(default_sql: str) -> str | None:
    """Convert a column default to Spark SQL if it is the current timestamp or a simple literal."""
    if default_sql.lower() in ("current_timestamp", "now()"):
        return NOW
    literal_match = re.fullmatch(
        r"('[^'\\]*'|-?[\d.]+|true|false)(?:::[\w ]+)?", default_sql, re.IGNORECASE
    )
    return literal_match[1] if literal_match else None


def _fetch_metadata_rows(result_set: Any, *names: str) -> list[tuple]:
    """Fetch the named columns from a JDBC metadata result set, then close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, names))
            for _ in iter(result_set.next, False)
        ]


class Database:
    """JDBC database client that uses table definition labels as qualified table names.

    The JDBC driver jar must be on Spark's classpath. ``properties`` holds connection properties such as ``user``
    and ``password``. ``connections`` limits concurrent connections per job, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_size: int = BATCH_SIZE,
        connections: int = MAX_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.connections = connections
        self._is_derby = url.startswith("jdbc:derby:")
        # Derby measures string length in UTF-16 code units, and one code point may need two.
        self._units = 2 if self._is_derby else 1

    def execute(
        self, *statements: str, parameters: Mapping[str, Any] | None = None
    ) -> int:
        """Execute statements in a single transaction and return the last statement's affected row count.

        Values in ``parameters`` are bound to ``:name`` placeholders, never interpolated into the SQL.
        """
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    self._run(connection, statement, parameters or {})
                    for statement in statements
                ]
                connection.commit()
            except Exception:
                connection.rollback()
                raise
        return row_counts[-1]

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self.properties
        )

    def read(self, table: TableDef) -> DataFrame:
        """Read a full table, partitioned by primary key range if it has a primary key."""
        partition_args = (
            (table.primary_key, *self._key_range(table), self.connections)
            if table.primary_key
            else ()
        )
        df = self.spark.read.jdbc(
            self.url, table.label, *partition_args, properties=self.properties
        )
        return df.select(*map(column, table.columns))

    def exists(self, table_name: str) -> bool:
        """Return whether the table, given as ``schema.name``, exists."""
        return bool(self._columns(table_name))

    def row_count(self, table_name: str) -> int:
        """Return a table's row count, computed by the database."""
        return self.query(f"SELECT COUNT(*) AS counted FROM {table_name}").first()[0]

    def definition(self, table_name: str) -> TableDef:
        """Introspect a table's columns, types, length limits, simple defaults and integer primary key."""
        if not (column_metadata := self._columns(table_name)):
            raise ValueError(f"the database has no table {table_name}")
        schema = self.spark.read.jdbc(
            self.url, table_name, properties=self.properties
        ).schema
        units_per_char = (
            self._units if self._is_derby and self._was_widened(table_name) else 1
        )

        def build_field(
            name: str, type_name: str, size: int, nullable: str, default: str | None
        ) -> Field:
            max_length = size // units_per_char if "char" in type_name.lower() else None
            return Field(
                name,
                schema[name].dataType,
                max_length,
                nullable == "NO",
                _parse_column_default(default or ""),
            )

        with self._connect() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                None, *self._as_stored(connection, table_name)
            )
            key_columns = [
                name for (name,) in _fetch_metadata_rows(result_set, "COLUMN_NAME")
            ]
        has_integer_key = len(key_columns) == 1 and isinstance(
            schema[key_columns[0]].dataType, IntegralType
        )
        fields = tuple(
            build_field(*attributes)
            for *attributes, generated in column_metadata
            if generated != "YES"
        )
        return TableDef(
            *table_name.split("."), fields, key_columns[0] if has_integer_key else None
        )

    def create(self, table: TableDef) -> None:
        """Create a table with its length limits, defaults and key constraints if it does not exist."""
        if self.exists(table.label):
            return
        alter_clauses = [
            f"ALTER COLUMN {_quote_identifiers(field.name)} SET DEFAULT {field.default.removesuffix('()')}"
            for field in table.fields
            if field.default
        ]
        length_columns = {
            f"{name}__length": f"LENGTH({_quote_identifiers(name)})"
            for name in self._padded(table, table.natural_key)
        }
        alter_clauses += [
            f"ADD {_quote_identifiers(name)} GENERATED ALWAYS AS ({expr})"
            for name, expr in length_columns.items()
        ]
        if self._is_derby:
            alter_clauses.append(
                f"ADD CONSTRAINT {_quote_identifiers(_WIDENED_PREFIX + table.label.lower())} CHECK (1 = 1)"
            )
        if table.primary_key:
            alter_clauses.append(
                f"ADD PRIMARY KEY ({_quote_identifiers(table.primary_key)})"
            )
        if table.natural_key:
            alter_clauses.append(
                f"ADD UNIQUE ({_quote_identifiers(*table.natural_key, *length_columns)})"
            )
        self._create_bare(table.label, table.fields)
        if alter_clauses:
            self.execute(
                *(f"ALTER TABLE {table.label} {clause}" for clause in alter_clauses)
            )

    def truncate(self, table_name: str) -> None:
        """Remove all rows from a table."""
        self.execute(f"TRUNCATE TABLE {table_name}")

    def drop(self, table_name: str) -> None:
        """Drop a table if it exists."""
        if self.exists(table_name):
            self.execute(f"DROP TABLE {table_name}")

    def append(self, table: TableDef, df: DataFrame, replace: bool = False) -> int:
        """Append ``df``, or overwrite the table's rows if ``replace`` is set, and return the inserted row count.

        Primary keys are generated if the key column is missing. Empty input is a no-op.
        """
        df = self._completed(table, df)
        column_list = _quote_identifiers(*df.columns)
        with self._uploaded(table, df) as (staging_table, row_count):
            delete_statements = (
                [f"DELETE FROM {table.label}"] if replace and row_count else []
            )
            self.execute(
                *delete_statements,
                f"INSERT INTO {table.label} ({column_list}) SELECT {column_list} FROM {staging_table}",
            )
        return row_count

    def upsert(
        self,
        table: TableDef,
        df: DataFrame,
        keys: Sequence[str] = ("id",),
        update_columns: Sequence[str] | None = None,
        kept_if: Mapping[str, str] | None = None,
    ) -> int:
        """Insert unmatched rows and update ``update_columns`` (by default, all non-key columns) of matched rows.

        Returns the input row count. Duplicate keys are rejected, and trailing spaces are significant. ``kept_if``
        maps a target column to a boolean column in ``df``; where that is true, the existing value is preserved.
        """
        kept_if = kept_if or {}
        if update_columns is None:
            update_columns = [
                name for name in df.columns if name not in {*keys, *kept_if.values()}
            ]
        df = self._completed(table, df)
        if duplicate := find_duplicate_keys(df, keys).first():
            raise ValueError(f"keys repeat, such as {duplicate.asDict()}")

        def build_update_expr(name: str) -> str:
            value = f"offered.{_quote_identifiers(name)}"
            if name not in kept_if:
                return value
            return f"CASE WHEN offered.{_quote_identifiers(kept_if[name])} THEN stored.{_quote_identifiers(name)} ELSE {value} END"

        key_predicates = [
            f"stored.{key} = offered.{key}" for key in map(_quote_identifiers, keys)
        ]
        key_predicates += [
            f"LENGTH(stored.{key}) = LENGTH(offered.{key})"
            for key in map(_quote_identifiers, self._padded(table, keys))
        ]
        join_condition = " AND ".join(key_predicates)
        updates = {
            _quote_identifiers(name): build_update_expr(name) for name in update_columns
        }
        column_list = _quote_identifiers(
            *(name for name in df.columns if name not in kept_if.values())
        )
        with self._uploaded(table, df, keys) as (staging_table, row_count):
            self.execute(
                f"CREATE INDEX {staging_table.partition('.')[2]}_key ON {staging_table} ({_quote_identifiers(*keys)})",
                *(
                    [self._update(table.label, staging_table, join_condition, updates)]
                    if updates
                    else []
                ),
                f"INSERT INTO {table.label} ({column_list}) SELECT {column_list} FROM {staging_table} offered "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table.label} stored WHERE {join_condition})",
            )
        return row_count

    def _update(
        self,
        target_table: str,
        staging_table: str,
        join_condition: str,
        updates: Mapping[str, str],
    ) -> str:
        if not self._is_derby:
            assignments = ", ".join(
                f"{name} = {expr}" for name, expr in updates.items()
            )
            return f"MERGE INTO {target_table} stored USING {staging_table} offered ON {join_condition} WHEN MATCHED THEN UPDATE SET {assignments}"
        # Derby's MERGE fails on tables with a generated column or a CURRENT_TIMESTAMP default.
        source_clause = f"FROM {staging_table} offered WHERE {join_condition}"
        assignments = ", ".join(
            f"{name} = (SELECT {expr} {source_clause})"
            for name, expr in updates.items()
        )
        return f"UPDATE {target_table} stored SET {assignments} WHERE EXISTS (SELECT 1 {source_clause})"

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _run(
        self, connection: Any, statement: str, parameters: Mapping[str, Any]
    ) -> int:
        java = self.spark._jvm.java
        positional_sql = _PARAMETER_PATTERN.sub(
            lambda match: "?" if match[1] else match[0], statement
        )
        with closing(connection.prepareStatement(positional_sql)) as prepared_statement:
            for index, name in enumerate(
                filter(None, _PARAMETER_PATTERN.findall(statement)), start=1
            ):
                value = parameters[name]
                if isinstance(value, datetime):
                    instant = (
                        value.astimezone(UTC)
                        if value.tzinfo
                        else value.replace(tzinfo=UTC)
                    )
                    value = getattr(java.sql.Timestamp, "from")(
                        java.time.Instant.parse(instant.isoformat())
                    )
                prepared_statement.setObject(index, value)
            return prepared_statement.executeLargeUpdate()

    def _as_stored(self, connection: Any, table_name: str) -> list[str]:
        """Split a qualified name into schema and table, in the case the database uses for unquoted identifiers."""
        return (
            table_name.upper()
            if connection.getMetaData().storesUpperCaseIdentifiers()
            else table_name.lower()
        ).split(".")

    def _columns(self, table_name: str) -> list[tuple]:
        attributes = (
            "COLUMN_NAME",
            "TYPE_NAME",
            "COLUMN_SIZE",
            "IS_NULLABLE",
            "COLUMN_DEF",
            "IS_GENERATEDCOLUMN",
        )
        with self._connect() as connection:
            name_parts = self._as_stored(connection, table_name)
            result_set = connection.getMetaData().getColumns(None, *name_parts, "%")
            return [
                row[2:]
                for row in _fetch_metadata_rows(
                    result_set, "TABLE_SCHEM", "TABLE_NAME", *attributes
                )
                if [*row[:2]] == name_parts
            ]

    def _was_widened(self, table_name: str) -> bool:
        constraints_df = self.query(
            "SELECT constraintname FROM sys.sysconstraints"
        ).toDF("name")
        return not constraints_df.where(
            F.col("name") == _WIDENED_PREFIX + table_name.lower()
        ).isEmpty()

    def _padded(self, table: TableDef, keys: Sequence[str]) -> list[str]:
        """Return the key columns that also need a length comparison because the database ignores trailing spaces."""
        return [
            key
            for key in keys
            if self._is_derby and table.field(key).data_type == StringType()
        ]

    def _key_range(self, table: TableDef) -> tuple[int, int]:
        key = _quote_identifiers(table.primary_key)
        min_key, max_key = self.query(
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table.label}"
        ).first()
        return min_key or 0, max_key or 0

    def _completed(self, table: TableDef, df: DataFrame) -> DataFrame:
        """Add the primary key and any columns with defaults that ``df`` is missing, then checkpoint the result."""
        if table.primary_key and table.primary_key not in df.columns:
            indexed_df = stage(
                df.withColumn("__place", F.monotonically_increasing_id())
            )
            df = number_rows(
                indexed_df,
                ["__place"],
                table.primary_key,
                self._key_range(table)[1] + 1,
            ).drop("__place")
        missing_fields = (
            field
            for field in table.fields
            if field.default and field.name not in df.columns
        )
        defaults = {
            field.name: F.expr(field.default).cast(field.data_type)
            for field in missing_fields
        }
        return checkpoint(df.withColumns(defaults))

    def _create_bare(self, table_name: str, fields: Sequence[Field]) -> None:
        schema = StructType(
            [
                StructField(field.name, field.data_type, not field.required)
                for field in fields
            ]
        )
        varchar_fields = (field for field in fields if field.max_length)
        types = ", ".join(
            f"{quote(field.name)} VARCHAR({field.max_length * self._units})"
            for field in varchar_fields
        )
        writer = self.spark.createDataFrame(
            to_arrow_schema(schema).empty_table(), schema
        ).write
        writer.options(**{"createTableColumnTypes": types} if types else {}).jdbc(
            self.url, table_name, None, self.properties
        )

    def _write(self, df: DataFrame, table_name: str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table_name, "append", self.properties)

    @contextmanager
    def _uploaded(
        self, table: TableDef, df: DataFrame, keys: Sequence[str] = ()
    ) -> Iterator[tuple[str, int]]:
        """Load each checkpointed row exactly once into a temporary staging table, and yield its name and row count.

        If an executor is lost just after a task commits, the task is retried and writes duplicate rows. A row
        count mismatch detects this and restarts the upload.
        """
        staging_table = f"{table.layer}.load_{uuid.uuid4().hex}"
        expected_count = df.count()
        # Spark binds null strings as an unbounded text type, which some databases reject for VARCHAR columns.
        max_lengths = {
            field.name: field.max_length
            for field in table.fields
            if field.required or field.name in keys
        }
        self._create_bare(
            staging_table,
            [
                Field(field.name, field.dataType, max_lengths.get(field.name))
                for field in df.schema
            ],
        )
        try:
            for _ in range(UPLOAD_ATTEMPTS):
                self._write(df, staging_table)
                if self.row_count(staging_table) == expected_count:
                    yield staging_table, expected_count
                    return
                self.execute(f"DELETE FROM {staging_table}")
            raise RuntimeError(
                f"could not upload exactly {expected_count} rows for {table.label}"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")
