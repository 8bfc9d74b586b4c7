"""Publish versioned outputs atomically, so readers never see a partial write.

Every write goes to a new numbered folder, ``<output>/<name>/000001-...``, and is committed by an empty
marker file of the same name in ``<name>/_commits/000001/``. The highest committed version is current:
a rerun replaces it atomically and an interrupted run leaves it untouched. Version numbers are contiguous,
so the latest is found by binary search without listing all versions. Nothing is deleted here; old versions
are left to the storage retention policy.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leaksieve.session import new_scratch_dir, run_concurrently
from leaksieve.sources import filesystem

_VERSION_FOLDER = re.compile(r"(\d+)-([\w.-]+)-[0-9a-f]{8}")


class Version(NamedTuple):
    """Metadata for a completed write."""

    number: int
    tag: str
    path: str


class Output:
    """A job's output folder. Defaults to a new scratch folder.

    Concurrent writers to the same name are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def version(self, name: str, number: int) -> Version | None:
        """Return version ``number`` of ``name``, or None if it has not been committed."""
        committed = self._marked(name, f"_commits/{number:06d}")
        if len(committed) > 1:
            raise RuntimeError(f"{self.path(name)} had two writers at once")
        return committed[0] if committed else None

    def versions(self, name: str) -> Iterator[Version]:
        """Iterate over the committed versions of ``name``, newest first."""
        return (
            self.version(name, number)
            for number in range(self.last_number(name), 0, -1)
        )

    def last_number(self, name: str) -> int:
        """Return the current version number of ``name``, or 0 if there is none."""
        upper_bound = 1
        while self.version(name, upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self.version(name, n),
            )
            - 1
        )

    def has_tag(self, name: str, tag: str) -> bool:
        """Return True if a version of ``name`` was committed with ``tag``."""
        return any(
            tagged == self.version(name, tagged.number)
            for tagged in self._marked(name, f"_tags/{tag}")
        )

    def current(self, name: str) -> str:
        """Return the folder of the current version of ``name``."""
        latest_version = next(self.versions(name), None)
        if latest_version is None:
            raise FileNotFoundError(f"nothing is published under {self.path(name)}")
        return latest_version.path

    @contextmanager
    def new_version(self, name: str, tag: str | None = None) -> Iterator[str]:
        """Yield the folder for the next version of ``name`` and commit it if the block succeeds."""
        padded_number = f"{self.last_number(name) + 1:06d}"
        version_name = f"{padded_number}-{tag or 'run'}-{uuid.uuid4().hex[:8]}"
        if not _VERSION_FOLDER.fullmatch(version_name):
            raise ValueError(f"{tag!r} may hold only letters, digits, '_', '.' and '-'")
        yield f"{self.path(name)}/{version_name}"
        if tag:
            filesystem.touch(
                self.spark, f"{self.path(name)}/_tags/{tag}/{version_name}"
            )
        filesystem.touch(
            self.spark, f"{self.path(name)}/_commits/{padded_number}/{version_name}"
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        tag: str | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder."""
        writer = df.write.format(file_format).option("ignoreNullFields", "false")
        with self.new_version(name, tag) as folder:
            (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)
        return folder

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and read it back from storage."""
        folder = self.write(name, df, file_format, partition_by)
        stored_df = self.spark.read.schema(df.schema).format(file_format).load(folder)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def publish_together(self, **dataframes: DataFrame) -> dict[str, DataFrame]:
        """Publish several Parquet tables concurrently, each named after its keyword argument."""
        jobs = [partial(self.publish, name, df) for name, df in dataframes.items()]
        return dict(zip(dataframes, run_concurrently(self.spark, *jobs)))

    def write_text(self, name: str, text: str) -> str:
        """Write a small text file as the next version of ``name`` and return its path."""
        with self.new_version(name) as folder:
            filesystem.write_new_file(
                self.spark, f"{folder}/{name}.txt", [text.encode()]
            )
        return f"{folder}/{name}.txt"

    def _marked(self, name: str, marker_dir: str) -> list[Version]:
        """List the versions of ``name`` that have a marker file in the ``marker_dir`` subfolder."""
        folder = self.path(name)
        matches = filter(
            None,
            map(
                _VERSION_FOLDER.fullmatch,
                filesystem.children(self.spark, f"{folder}/{marker_dir}"),
            ),
        )
        return [
            Version(int(match[1]), match[2], f"{folder}/{match[0]}")
            for match in matches
        ]
