"""Helpers for running Python on executors, slicing text batches to bound memory usage."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderloom.runtime import files
from orderloom.runtime.workspace import new_folder

SLICE_BYTES = 2**20

_ARCHIVE_NAME = "orderloom-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors when it is installed only on the driver."""
    package_dir = Path(__file__).absolute().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    if sc.master.partition("[")[0] == "local":
        paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        unique_paths = dict.fromkeys(filter(None, [*paths, str(package_dir.parent)]))
        sc.environment["PYTHONPATH"] = os.pathsep.join(unique_paths)
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{new_folder(spark, 'library')}/{_ARCHIVE_NAME}"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each holding at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func`` to slices of ``columns`` as an Arrow UDF. The first column must be text."""
    ship_library(spark)

    @F.arrow_udf(return_type)
    def process_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    return process_slices(*columns)


def struct_of(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def values(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than to_pylist."""
    return array.to_numpy(zero_copy_only=False).tolist()
