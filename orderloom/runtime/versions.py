"""Atomic publishing of table and model versions.

A writer saves its files to a new path, then commits a numbered metadata file that points to them.
Readers use the highest-numbered metadata file, so they never see a partial write.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import SparkSession

from orderloom.runtime import files


class Version(NamedTuple):
    number: int
    note: dict


def latest(spark: SparkSession, folder: str) -> Version:
    """Return the latest version, or version 0 with empty metadata if none has been published.

    Version numbers are contiguous, so a binary search finds the latest without listing years of
    streaming batches.
    """

    def is_unused(number: int) -> bool:
        return not files.exists(spark, _version_path(folder, number))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    number = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)
        - 1
    )
    return Version(
        number,
        files.read_metadata(spark, _version_path(folder, number)) if number else {},
    )


def add(
    spark: SparkSession, folder: str, base_version: Version, metadata: dict
) -> None:
    """Publish the version after ``base_version``; raise if another writer already published it."""
    files.write_metadata(
        spark, _version_path(folder, base_version.number + 1), metadata
    )


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/versions/{number:010d}.json"
