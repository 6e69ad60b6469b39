"""File system utilities built on the Hadoop FileSystem API that Spark uses for I/O."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from orderloom.errors import MissingInputError, IncompleteInputError, UnsafeOutputError

FINISHED_MARKER = "_SUCCESS"
_SWAP_MARKER = "_swapping-"

# Glob for job output: data files, markers, checksums, staging files and partition folders.
_JOB_OUTPUT = (
    "{part-*,_SUCCESS,_swapping-*,_stage.json*,.*.crc,_temporary,.spark-staging-*,"
    "_incoming,_replaced,*=*}"
)


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(path) or ()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a success marker."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries that match the glob pattern, without fetching their names."""
    return len(_glob(spark, folder, pattern))


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under the folder that match the glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list zero-byte files, excluding those that Spark treats as hidden."""
    fs, path = _resolve_path(spark, folder)
    root = _qualify_path(spark, folder)
    statuses = fs.listFiles(path, True)
    empty_files = []
    while statuses.hasNext():
        status = statuses.next()
        if not status.getLen():
            empty_files.append(status.getPath().toString())
    return [
        name for name in empty_files if not re.search("/[_.]", name.removeprefix(root))
    ]


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise if the location does not exist."""
    if not exists(spark, location):
        raise MissingInputError(
            f"Input {location} does not exist; run the job that writes it."
        )


def require_success_marker(spark: SparkSession, folder: str) -> None:
    """Raise if the folder lacks the success marker that Spark writes on commit."""
    if not is_write_complete(spark, folder):
        raise IncompleteInputError(
            f"{folder} has no {FINISHED_MARKER} marker: the job writing it did not finish."
        )


def require_no_interrupted_swap(spark: SparkSession, table: str) -> None:
    """Raise if a job was interrupted while swapping one of the table's partitions."""
    for marker in list_matching(spark, table, f"{_SWAP_MARKER}*"):
        part = unquote(marker.rpartition(_SWAP_MARKER)[2])
        raise IncompleteInputError(
            f"A job stopped while replacing {part} of {table}; repeat it."
        )


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise if overwriting the target would also remove the source."""
    if f"{_qualify_path(spark, source)}/".startswith(
        f"{_qualify_path(spark, target)}/"
    ):
        raise UnsafeOutputError(
            f"Output {target} holds the input {source}; choose another folder."
        )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when the file or folder is rewritten."""
    fs, path = _resolve_path(spark, location)
    summary = fs.getContentSummary(path)
    if is_write_complete(spark, location):
        _, path = _resolve_path(spark, f"{location}/{FINISHED_MARKER}")
    modified_at = fs.getFileStatus(path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, written at {modified_at}"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a target path that must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"Cannot move {source} to {target}.")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty location whose contents replace the folder's when the block exits.

    Existing output stays readable until the new write completes. It is then moved to a sibling
    ``_replaced`` folder so that a bad run can be rolled back; nothing is ever deleted.
    """
    if not exists(spark, folder):
        yield folder
        return
    num_entries = count_matching(spark, folder, "*")
    if is_file(spark, folder) or num_entries > count_matching(
        spark, folder, _JOB_OUTPUT
    ):
        raise UnsafeOutputError(
            f"Output {folder} holds files that no job wrote; not replacing it."
        )
    if not num_entries:
        yield folder
        return

    staging_path, backup_path = _staging_and_backup_paths(spark, folder)
    yield staging_path
    move(spark, folder, backup_path)
    move(spark, staging_path, folder)


@contextmanager
def replacing_part(spark: SparkSession, table: str, part: str) -> Iterator[str]:
    """Like ``replacing``, but for one partition of a fully written table.

    The staging and backup paths are outside the table. During the swap, the success marker is
    renamed to a swap marker that identifies the partition. If the job is interrupted, readers
    reject the table until that partition is rewritten.
    """
    success_marker = f"{table}/{FINISHED_MARKER}"
    swap_marker = f"{table}/{_SWAP_MARKER}{quote(part)}"
    if not exists(spark, swap_marker):
        require_no_interrupted_swap(spark, table)
        require_success_marker(spark, table)
    staging_path, backup_path = _staging_and_backup_paths(spark, table)
    yield staging_path
    if not exists(spark, swap_marker):
        move(spark, success_marker, swap_marker)
    if exists(spark, f"{table}/{part}"):
        move(spark, f"{table}/{part}", f"{backup_path}/{part}")
    move(spark, staging_path, f"{table}/{part}")
    move(spark, swap_marker, success_marker)


def _staging_and_backup_paths(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return a staging path for the folder's next version and a backup path for its current one."""
    parent, _, name = _qualify_path(spark, folder).rpartition("/")
    version = unique_name(f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}")
    return f"{parent}/_incoming/{version}", f"{parent}/_replaced/{version}"


def read_metadata(spark: SparkSession, location: str) -> dict:
    """Read a small JSON metadata file written by ``write_metadata``."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_metadata(spark: SparkSession, location: str, metadata: dict) -> None:
    """Write a small JSON metadata file to a path that must not already exist."""
    write_bytes(spark, location, json.dumps(metadata).encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small file to a path that must not already exist."""
    temp_location = f"{location}.{unique_name('draft')}"
    fs, path = _resolve_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_location, location)
