"""Warehouse storage, backed by external Parquet tables and views in the Spark catalog.

An append adds files to a table's current folder. Changes to existing rows are copy-on-write: they write a new
folder and then point the catalog to it, so a failed write leaves the table unchanged. Multiple jobs may write
to a table sequentially, but only log tables support concurrent appends.
"""

from __future__ import annotations

import secrets
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedhouse import files
from feedhouse.functions.columns import column, quote
from feedhouse.model import Field, TableDef
from feedhouse.operators.quality import with_defaults
from feedhouse.operators.ranking import number_rows, unique_row_id
from feedhouse.session import prepare, scratch_folder, stage
from feedhouse.warehouse.folders import (
    DROPPED,
    MONTH_KEY,
    MONTHS,
    START,
    WHOLE,
    TableFolder,
)
from feedhouse.warehouse.tables import get_backing_table

# Catalog comments record a table's latest folder and a view's dependencies.
_LOCATION_COMMENT_PREFIX = "Stored in "
_DEPENDENCY_COMMENT_PREFIX = "Reads "


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties_clause(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in properties.items())})"


def _column_clause(field: Field) -> str:
    constraints = {
        "not null": field.required,
        f"at most {field.max_length} characters": field.max_length,
        f"refers to {field.parent}": field.parent,
        "JSON": field.holds_json,
    }
    comment = ", ".join(
        constraint for constraint, applies in constraints.items() if applies
    )
    default = f" DEFAULT {field.default}" if field.default else ""
    return f"{StructType().add(field.name, field.data_type).toDDL()}{default} COMMENT {_quote_literal(comment)}"


def _get_table_comment(spark: SparkSession, name: str, prefix: str) -> str:
    return (spark.catalog.getTable(name).description or "").removeprefix(prefix)


class Table:
    """A warehouse table. Use :meth:`Warehouse.table` to get an instance."""

    def __init__(
        self, spark: SparkSession, definition: TableDef, name: str, folder: TableFolder
    ) -> None:
        self.spark = spark
        self.definition = definition
        self.name = name
        self.folder = folder
        self._in_catalog = ""
        self._own_folders: list[str] = []

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the table. If it is partitioned by month, ``months`` selects the yyyyMM partitions to read."""
        self._catch_up()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df if months is None else df.filter(F.col(MONTH_KEY).isin(*months))
        ).drop(MONTH_KEY)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        self._catch_up()
        return (
            not self._partitions()
            if self.definition.monthly_by
            else self.read().isEmpty()
        )

    def first_unused_key(self) -> int:
        """Return a positive key above every existing primary key. Scans the table only after an interrupted write."""
        max_key = (
            self.read().agg(self._greatest_key()).first()[0]
            if self.folder.was_interrupted()
            else 0
        )
        return max(self.folder.next_key(), max_key + 1)

    def reserve_keys(self, count: int) -> int:
        """Reserve ``count`` keys for rows temporarily stored elsewhere and return the first key."""
        first_key = self.first_unused_key()
        self.folder.mark_next_key(first_key + count)
        return first_key

    def left_unfinished(self) -> Column | None:
        """Return a predicate for rows whose key was generated by an interrupted write, or ``None`` if there was none.

        An append commits its files one at a time, so such a write may have persisted any subset of its rows.
        """
        key = self.definition.primary_key
        return (
            column(key) >= self.folder.next_key()
            if key and self.folder.was_interrupted()
            else None
        )

    def complete(self, rows: DataFrame) -> DataFrame:
        """Align new rows to the table schema, adding defaults for missing columns and a surrogate key if absent.

        Dimension rows get consecutive keys in natural key order, so a rebuild produces the same keys.
        Other rows get non-consecutive keys during the write, which avoids an extra pass.
        """
        key = self.definition.primary_key
        natural_key = self.definition.natural_key
        if key and key not in rows.columns:
            if natural_key:
                rows = number_rows(rows, natural_key, key, self.first_unused_key())
            else:
                rows = rows.withColumn(key, unique_row_id() + self.first_unused_key())
        return with_defaults(rows, self.definition.fields)

    def append(self, rows: DataFrame) -> int:
        """Append rows without validation and return the row count."""
        self._catch_up()
        # A micro-batch DataFrame has its own session, which may have cached a stale table location.
        rows.sparkSession.catalog.refreshTable(self.name)
        # With the default attempt ID, Hadoop would also commit task output left behind by a killed append.
        rows.sparkSession.conf.set(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        row_count = self._write(rows, lambda df: df.write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)
        return row_count

    def replace(self, rows: DataFrame, only_their_months: bool = False) -> int:
        """Overwrite the table, or only the month partitions in ``rows``. The rows may be derived from this table."""

        def write_new_version(df: DataFrame) -> None:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            path = self.folder.unused(MONTHS if only_their_months else WHOLE)
            writer.parquet(
                path, partitionBy=MONTH_KEY if self.definition.monthly_by else None
            )
            self._own_folders.append(path)
            self._point_catalog_at([path])

        return self._write(rows, write_new_version)

    def clear(self) -> None:
        """Truncate the table."""
        self._own_folders.append(self.folder.add_empty(START))
        self._point_catalog_at(self.folder.current())

    def superseded_folders(self) -> list[str]:
        """List folders from old versions and failed writes, for a retention job to expire while no writer is active."""
        current = self.folder.current()
        in_use = {current[0], current[-1], *self.folder.partitions(current).values()}
        return [folder for folder in self.folder.numbered() if folder not in in_use]

    def discard_own_versions(self) -> None:
        """Delete the superseded folders written by this run, except the latest, which may still have readers."""
        superseded = self.superseded_folders() if len(self._own_folders) > 2 else []
        for folder in [folder for folder in self._own_folders if folder in superseded][
            :-1
        ]:
            files.delete_owned_directory(self.spark, folder)
            self._own_folders.remove(folder)

    def register(self) -> None:
        """Register the table in the catalog if it is missing, then sync the catalog with storage."""
        definition = self.definition
        self.folder.create()
        location = self.folder.current()[0]
        # A partitioned table is not in sync until its partitions are registered too.
        synced_location = f"{self.folder.path}/" if definition.monthly_by else location
        properties = {
            "feedhouse.unique_keys": "; ".join(
                ", ".join(key) for key in definition.unique_keys
            ),
            "feedhouse.parents": ", ".join(definition.parents),
        }
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(map(_column_clause, definition.fields))}) "
            f"USING parquet {f'PARTITIONED BY ({MONTH_KEY} int)' if definition.monthly_by else ''} "
            f"OPTIONS (recursiveFileLookup {definition.is_log}) "
            f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(_LOCATION_COMMENT_PREFIX + synced_location)} "
            + _properties_clause(properties)
        )
        self._in_catalog = _get_table_comment(
            self.spark, self.name, _LOCATION_COMMENT_PREFIX
        )
        if not self._in_catalog.startswith(f"{self.folder.path}/"):
            raise ValueError(
                f"{self.name} belongs to something other than {self.folder.path}; use another prefix"
            )
        self.folder.store_definition(definition.to_json())
        self._catch_up()

    def unregister(self) -> None:
        """Permanently drop the table from the catalog. A table recreated with the same name starts empty."""
        self.folder.add_empty(DROPPED)
        self.spark.sql(f"DROP TABLE {self.name}")

    def _greatest_key(self) -> Column:
        key = (
            F.lit(0)
            if self.definition.primary_key is None
            else column(self.definition.primary_key)
        )
        return F.greatest(F.max(key), F.lit(0))

    def _write(self, rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
        observation = Observation()
        rows = self.complete(rows).observe(
            observation, F.count("*").alias("rows"), self._greatest_key().alias("key")
        )
        if date_col := self.definition.monthly_by:
            # Sort by date so readers can skip row groups within a month using Parquet statistics.
            rows = rows.withColumn(
                MONTH_KEY, F.floor(column(date_col) / 100).cast("int")
            ).sortWithinPartitions(MONTH_KEY, date_col)
        next_key = self.first_unused_key()
        self.folder.mark_next_key(self.folder.next_key(), writing=True)
        write_fn(rows)
        self.folder.mark_next_key(max(next_key, observation.get["key"] + 1))
        return observation.get["rows"]

    def _partitions(self) -> set[str]:
        return {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _catch_up(self) -> None:
        """Sync the catalog with storage after an interrupted write or a rewrite by a job with a separate catalog."""
        if (
            self._in_catalog != next(self.folder.finished())
            or self.folder.was_interrupted()
        ):
            self._point_catalog_at(self.folder.current())

    def _point_catalog_at(self, folders: list[str]) -> None:
        is_full_snapshot = not folders[0].endswith(MONTHS)
        clauses = (
            [f"SET LOCATION {_quote_literal(folders[0])}"] if is_full_snapshot else []
        )
        if self.definition.monthly_by:
            registered = self._partitions()
            stored = self.folder.partitions(folders)
            clauses += [
                f"DROP PARTITION ({partition})"
                for partition in registered - stored.keys()
                if is_full_snapshot
            ]
            for partition, folder in stored.items():
                clause = (
                    f"PARTITION ({partition}) SET"
                    if partition in registered
                    else f"ADD PARTITION ({partition})"
                )
                clauses.append(
                    f"{clause} LOCATION {_quote_literal(f'{folder}/{partition}')}"
                )
        for clause in (
            *clauses,
            f"SET {_properties_clause({'comment': _LOCATION_COMMENT_PREFIX + folders[-1]})}",
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")
        self._in_catalog = folders[-1]


class LogTable(Table):
    """A table that writes each append to its own hidden folder and commits it with a rename."""

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the table with a fresh file listing, since the catalog may hold a stale one from another thread."""
        reader = self.spark.read.schema(self.definition.schema)
        return reader.parquet(self.folder.current()[0], recursiveFileLookup=True)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return (
            not files.list_directory(self.spark, self.folder.current()[0])
            or self.read().isEmpty()
        )

    def first_unused_key(self) -> int:
        """Return a key from the nanosecond clock, which advances faster than keys are used and needs no shared counter."""
        return max(time.time_ns(), self.folder.next_key())

    def complete(self, rows: DataFrame) -> DataFrame:
        """Align new rows to the table schema, assigning consecutive keys in input order if the key is absent."""
        key = self.definition.primary_key
        if key and key not in rows.columns:
            indexed_df = stage(
                rows.withColumn("__place", F.monotonically_increasing_id())
            )
            rows = number_rows(indexed_df, ["__place"], key, self.first_unused_key())
        return super().complete(rows)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether rows were appended under ``batch_name`` since the table was last overwritten."""
        return files.exists(self.spark, f"{self.folder.current()[0]}/{batch_name}")

    def append(self, rows: DataFrame, batch_name: str | None = None) -> int:
        """Append rows atomically, optionally under an unused ``batch_name``, and return the row count."""
        self._catch_up()
        folder = self.folder.current()[0]
        attempt_id = uuid.uuid4().hex
        observation = Observation()
        self.complete(rows).observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(f"{folder}/_{attempt_id}")
        if observation.get["rows"]:
            files.move(
                self.spark,
                f"{folder}/_{attempt_id}",
                f"{folder}/{batch_name or attempt_id}",
            )
            self.spark.catalog.refreshTable(self.name)
        else:
            files.delete_owned_directory(self.spark, f"{folder}/_{attempt_id}")
        return observation.get["rows"]


class Warehouse:
    """A set of tables under one ``root`` folder, with one catalog database per layer, named ``<prefix><layer>``.

    Methods identify tables and views by their label, ``layer.name``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = prepare(spark)
        self.root = files.make_directory(spark, root)
        self.prefix = prefix
        self._tables: dict[TableDef, Table] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex:.12}_",
        )

    def name(self, label: str) -> str:
        """Return the quoted, database-qualified SQL name of a table or view."""
        layer, name = label.split(".")
        return f"{quote(self.prefix + layer)}.{quote(name)}"

    def create_layer(self, layer: str) -> None:
        """Create a layer's database if it is missing."""
        location = _quote_literal(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.prefix + layer)} LOCATION {location}"
        )

    def table(self, definition: TableDef) -> Table:
        """Return the table for ``definition``, creating an empty one if it does not exist in storage."""
        if get_backing_table(definition) != definition:
            raise ValueError(
                f"{definition.label} is a view; its rows go to {get_backing_table(definition).label}"
            )
        with self._lock:
            if definition not in self._tables:
                self.create_layer(definition.layer)
                table_cls = LogTable if definition.is_log else Table
                table = table_cls(
                    self.spark,
                    definition,
                    self.name(definition.label),
                    self._folder(definition.label),
                )
                table.register()
                self._tables[definition] = table
            return self._tables[definition]

    def definition(self, label: str) -> TableDef:
        """Load a table's stored definition (columns, types, defaults, limits and keys), whichever job created it."""
        folder = self._folder(label)
        if not folder.holds_table() or not (definition_json := folder.definition()):
            raise ValueError(f"there is no table {label} in {self.root}")
        return TableDef.from_json(definition_json)

    def definitions(self) -> list[TableDef]:
        """Load the definitions of all stored tables."""
        folders = (
            self._folder(f"{layer}.{name}")
            for layer in files.list_directory(self.spark, self.root)
            for name in files.list_directory(self.spark, f"{self.root}/{layer}")
        )
        serialized_definitions = (
            folder.definition() for folder in folders if folder.holds_table()
        )
        return [TableDef.from_json(text) for text in serialized_definitions if text]

    def exists(self, label: str) -> bool:
        """Return whether the table or view exists in either the catalog or storage."""
        return (
            self.spark.catalog.tableExists(self.name(label))
            or self._folder(label).holds_table()
        )

    def read(self, label: str) -> DataFrame:
        """Read a table or view registered in the catalog."""
        return self.spark.table(self.name(label))

    def create_view(self, label: str, query: str, depends_on: Iterable[str]) -> None:
        """Create or replace a view, recording the labels in ``depends_on`` as its dependencies."""
        comment = _quote_literal(_DEPENDENCY_COMMENT_PREFIX + ", ".join(depends_on))
        self.create_layer(label.partition(".")[0])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(label)} COMMENT {comment} AS {query}"
        )

    def truncate(self, definition: TableDef, cascade: bool = False) -> None:
        """Truncate a table. Raises if other tables reference it, unless ``cascade`` is set to truncate them first."""
        others = [
            other for other in self.definitions() if other.label != definition.label
        ]
        to_truncate = [definition]
        for parent in to_truncate:
            to_truncate.extend(
                [
                    other
                    for other in others
                    if parent.label in other.parents and other not in to_truncate
                ]
            )
        if len(to_truncate) > 1 and not cascade:
            raise ValueError(
                f"{[other.label for other in to_truncate[1:]]} refer to {definition.label}; use cascade"
            )
        for table in reversed(to_truncate):
            self.table(table).clear()

    def drop(self, definition: TableDef, cascade: bool = False) -> None:
        """Drop a table if it exists. Raises if views depend on it, unless ``cascade`` is set to drop them too.

        Tables that reference it keep their rows.
        """
        if not self.exists(definition.label):
            return
        dependent_views = self._views_over(definition.label)
        if dependent_views and not cascade:
            raise ValueError(
                f"{dependent_views} depend on {definition.label}; use cascade"
            )
        for view in reversed(dependent_views):
            self.spark.sql(f"DROP VIEW {self.name(view)}")
        self.table(definition).unregister()
        del self._tables[definition]

    def discard_own_versions(self) -> None:
        """Call :meth:`Table.discard_own_versions` on every opened table."""
        with self._lock:
            for table in self._tables.values():
                table.discard_own_versions()

    def _folder(self, label: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.root}/{label.replace('.', '/')}")

    def _views_over(self, label: str) -> list[str]:
        dependencies = {}
        for layer in files.list_directory(self.spark, self.root):
            if self.spark.catalog.databaseExists(quote(self.prefix + layer)):
                for view in self.spark.sql(
                    f"SHOW VIEWS IN {quote(self.prefix + layer)}"
                ).collect():
                    if not view.isTemporary:
                        view_label = f"{layer}.{view.viewName}"
                        dependencies[view_label] = _get_table_comment(
                            self.spark,
                            self.name(view_label),
                            _DEPENDENCY_COMMENT_PREFIX,
                        ).split(", ")
        visited = [label]
        for source in visited:
            visited.extend(
                [
                    view
                    for view, sources in dependencies.items()
                    if source in sources and view not in visited
                ]
            )
        return visited[1:]
