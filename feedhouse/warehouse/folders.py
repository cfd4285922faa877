"""Versioned directory layout for a table's files.

Parquet files cannot be updated in place, and Spark cannot overwrite a path it is reading. Each table therefore has
version directories, such as ``v00000002-whole``, and the latest committed ones hold its current data. A failed
write leaves an uncommitted directory that readers ignore, so no file ever has to be deleted.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession

from feedhouse import files

MONTH_KEY = "month_key"

# Version types: an empty base for appends, a full overwrite, an overwrite of month partitions, or a drop tombstone.
START = "start"
WHOLE = "whole"
MONTHS = "months"
DROPPED = "dropped"

_VERSION_DIR_PATTERN = re.compile(r"v(\d{8})-[a-z]+")
_DEFINITION_FILE_PATTERN = re.compile(r"definition-\d+\.json")
_KEY_MARKER_PATTERN = re.compile(r"next-key-(\d+)(-writing)?")


class TableFolder:
    """A table's root directory, which contains its version directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def numbered(self) -> list[str]:
        """Return the paths of all version directories, oldest first."""
        return [
            f"{self.path}/{name}"
            for name in files.list_directory(self.spark, self.path)
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def holds_table(self) -> bool:
        """Return whether a table was created at this path and has not been dropped since."""
        version_dirs = self.numbered()
        return bool(version_dirs) and not version_dirs[-1].endswith(DROPPED)

    def create(self) -> None:
        """Create the table if it does not exist. Concurrent callers create the same directory."""
        version_dirs = self.numbered()
        if not version_dirs or version_dirs[-1].endswith(DROPPED):
            self.mark_next_key(1)
            files.make_directory(self.spark, self._after(version_dirs, START))

    def unused(self, version_type: str) -> str:
        """Return the path for the next version directory."""
        return self._after(self.numbered(), version_type)

    def definition(self) -> str | None:
        """Return the most recently stored table definition, or None if there is none."""
        file_names = list(
            filter(
                _DEFINITION_FILE_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            )
        )
        return (
            files.read_bytes(self.spark, f"{self.path}/{file_names[-1]}").decode()
            if file_names
            else None
        )

    def store_definition(self, definition_json: str) -> None:
        """Write the table definition alongside the data, unless it is unchanged."""
        if definition_json != self.definition():
            file_name = f"definition-{time.time_ns()}.json"
            files.write_bytes(
                self.spark, f"{self.path}/_{file_name}", definition_json.encode()
            )
            files.move(
                self.spark, f"{self.path}/_{file_name}", f"{self.path}/{file_name}"
            )

    def add_empty(self, version_type: str) -> str:
        """Create an empty version that resets the table or marks it as dropped, and return its path."""
        version_dir = self.unused(version_type)
        files.make_directory(self.spark, version_dir)
        return version_dir

    def finished(self) -> Iterator[str]:
        """Yield the committed versions (``START`` directories and successful overwrites), newest first."""
        for version_dir in reversed(self.numbered()):
            if version_dir.endswith(START) or files.exists(
                self.spark, f"{version_dir}/_SUCCESS"
            ):
                yield version_dir

    def current(self) -> list[str]:
        """Return the latest ``START`` or committed full overwrite, followed by later committed partition overwrites."""
        active_dirs: list[str] = []
        for version_dir in self.finished():
            active_dirs.insert(0, version_dir)
            if not version_dir.endswith(MONTHS):
                break
        return active_dirs

    def partitions(self, version_dirs: list[str]) -> dict[str, str]:
        """Map each partition, such as 'month_key=202601', to the last of ``version_dirs`` that contains it."""
        listings = (
            (version_dir, files.list_directory(self.spark, version_dir))
            for version_dir in version_dirs
        )
        return {
            name: version_dir
            for version_dir, names in listings
            for name in names
            if name.startswith(f"{MONTH_KEY}=")
        }

    def next_key(self) -> int:
        """Return a key greater than every key used by a completed write."""
        marker = self._key_mark()
        return int(marker[1]) if marker else 1

    def was_interrupted(self) -> bool:
        """Return whether the last write did not complete."""
        marker = self._key_mark()
        return marker is None or marker[2] is not None

    def mark_next_key(self, key: int, writing: bool = False) -> None:
        """Record the next key, and whether a write is in progress, in the name of an empty marker directory."""
        old_marker = self._key_mark()
        new_name = f"next-key-{key}{'-writing' if writing else ''}"
        if old_marker is None:
            files.make_directory(self.spark, f"{self.path}/{new_name}")
        elif old_marker[0] != new_name:
            files.move(
                self.spark, f"{self.path}/{old_marker[0]}", f"{self.path}/{new_name}"
            )

    def _after(self, version_dirs: list[str], version_type: str) -> str:
        versions = (
            int(_VERSION_DIR_PATTERN.fullmatch(version_dir.rpartition("/")[2])[1])
            for version_dir in version_dirs
        )
        return f"{self.path}/v{max(versions, default=-1) + 1:08d}-{version_type}"

    def _key_mark(self) -> re.Match | None:
        return next(
            filter(
                None,
                map(
                    _KEY_MARKER_PATTERN.fullmatch,
                    files.list_directory(self.spark, self.path),
                ),
            ),
            None,
        )
