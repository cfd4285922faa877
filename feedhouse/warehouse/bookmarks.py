"""Incrementally read the rows added to a table since a job last processed it."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import functions as F

from feedhouse.model import Field, TableDef
from feedhouse.session import create_literal_df, stage
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.tables import TEXT

FILE = Field("file", TEXT)


class Bookmark:
    """A consumer's progress through a table. Data files are immutable, so progress is tracked by file name, not ID.

    After the table is rewritten, all of its rows are treated as new.

    Attributes:
        new_rows: Rows from unprocessed files, each with its source ``file`` name.
        old_files: The name of each processed ``file`` that is still part of the table.
    """

    def __init__(
        self, warehouse: Warehouse, table: TableDef, consumer_name: str
    ) -> None:
        spark = warehouse.spark
        paths_by_name = {
            path.rpartition("/")[2]: unquote(path)
            for path in warehouse.table(table).read().inputFiles()
        }
        self._listed = create_literal_df(spark, zip(paths_by_name), "file string")
        self._finished = warehouse.table(
            TableDef("metadata", f"{table.name}_read_by_{consumer_name}", (FILE,), None)
        )
        self.old_files = stage(
            self._finished.read().join(self._listed, "file", "left_semi")
        )
        new_paths = [
            paths_by_name[name]
            for (name,) in self._listed.join(
                self.old_files, "file", "left_anti"
            ).collect()
        ]
        self.new_rows = (
            spark.read.schema(table.schema)
            .parquet(*new_paths)
            .withColumn("file", F.col("_metadata.file_name"))
        )

    def advance(self) -> None:
        """Mark ``new_rows`` as processed. Rows added since this instance was created remain unprocessed."""
        self._finished.replace(self._listed)
