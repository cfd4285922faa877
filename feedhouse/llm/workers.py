"""Helpers for running this package's Python code on executors in size-limited Arrow batches."""

from __future__ import annotations

import io
import math
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedhouse import files
from feedhouse.session import scratch_folder

# Text lengths vary by orders of magnitude, so batches must be limited in bytes to keep worker memory stable.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "feedhouse-code.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    with _upload_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            path = f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
            files.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    once: bool = False,
) -> Column:
    """Apply ``func`` as an Arrow UDF. Only the input columns leave the JVM.

    Spark inlines and re-evaluates a UDF in each downstream UDF that takes only its result. Set ``once`` to prevent
    this by marking the UDF as nondeterministic.
    """
    prepare_workers(SparkSession.active())
    udf = F.arrow_udf(func, return_type)
    return (udf.asNondeterministic() if once else udf)(*inputs)


def choose_num_groups(spark: SparkSession, num_items: int, items_per_group: int) -> int:
    """Return a group count large enough for each group to fit in memory, and at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_items / items_per_group),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a single NumPy array."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
