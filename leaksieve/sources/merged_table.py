"""A merge-on-read table that applies incremental loads exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.skew import broadcast_or_salted_join
from leaksieve.sources import filesystem
from leaksieve.sources.outputs import Output

# Part of the storage layout: a table must be read with the values it was written with.
FAN_IN = 16
BUCKETS = 16


@dataclass(frozen=True)
class MergedTable:
    """An upsert target backed by plain files.

    ``combine`` is the merge function: it reduces rows with the same key to one, and must give the
    same result regardless of earlier partial merges. A load writes only its own rows, so its cost
    scales with the load size rather than the table size; ``combine`` is applied on read.

    To limit read amplification, every 16th load is compacted with the previous 15, every 256th with
    the previous 255, and so on. Each row is therefore rewritten only a few times.

    With ``bucket_by``, each load is partitioned by a hash of that column so ``lookup`` can prune buckets.
    """

    output: Output
    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    file_format: str = "parquet"
    bucket_by: str | None = None
    buckets: int = BUCKETS

    def merge(self, rows: DataFrame, load_id: int | str | None = None) -> bool:
        """Upsert ``rows``. Return False without writing if ``load_id`` was already merged.

        Omit ``load_id`` when merging the same rows is idempotent.
        """
        tag = None if load_id is None else f"load.{load_id}"
        if tag and self.output.has_tag(self.name, tag):
            return False
        number = self.loads() + 1
        if _count_loads_in_version(number) > 1:
            rows = self.combine(
                self._between(
                    number - _count_loads_in_version(number), number - 1
                ).unionByName(rows)
            )
        if self.bucket_by:
            rows = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        self.output.write(
            self.name, rows, self.file_format, ["bucket"] if self.bucket_by else [], tag
        )
        return True

    def loads(self) -> int:
        """Return the number of committed loads."""
        return self.output.last_number(self.name)

    def read(self) -> DataFrame:
        """Read the table as of the last committed load."""
        return self.combine(self.uncombined())

    def uncombined(self) -> DataFrame:
        """Read the stored rows without applying ``combine``, for lookups that tolerate superseded rows."""
        return self._between(0, self.loads())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the merged rows whose ``bucket_by`` value is in ``keys``, scanning only matching buckets.

        ``keys`` is evaluated several times, so it should be cheap to compute or checkpointed.
        """
        distinct_keys_df = keys.select(self.bucket_by).distinct()
        matching_buckets = {
            f"bucket={bucket}"
            for (bucket,) in distinct_keys_df.select(self._bucket())
            .distinct()
            .collect()
        }
        stored_df = self._between(0, self.loads(), matching_buckets)
        return self.combine(
            broadcast_or_salted_join(
                stored_df, distinct_keys_df, [self.bucket_by], stored_df.columns
            )
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast("string")), F.lit(self.buckets)
        )

    def _between(
        self, after_load: int, last_load: int, buckets: Collection[str] | None = None
    ) -> DataFrame:
        """Read loads ``after_load + 1`` through ``last_load``, optionally restricted to ``buckets``."""
        spark = self.output.spark
        versions = [
            self.output.version(self.name, number)
            for number in _get_covering_versions(after_load, last_load)
        ]
        if not all(versions):
            raise RuntimeError(f"{self.output.path(self.name)} has lost a load")
        folders = [version.path for version in versions]
        if self.bucket_by:
            bucket_names = (
                {f"bucket={bucket}" for bucket in range(self.buckets)}
                if buckets is None
                else buckets
            )
            children = (
                (folder, name)
                for folder in folders
                for name in filesystem.children(spark, folder)
            )
            folders = [
                f"{folder}/{name}" for folder, name in children if name in bucket_names
            ]
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).format(self.file_format).load(folders)


def appending(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the merge function for append-only tables."""
    return rows


def list_superseded_folders(output: Output, name: str) -> list[str]:
    """List the version folders whose data files are no longer needed by any read or merge."""
    last_load = output.last_number(name)
    active_numbers = _get_covering_versions(0, last_load)
    return [
        v.path
        for v in output.versions(name)
        if v.number < last_load and v.number not in active_numbers
    ]


def _get_covering_versions(after_load: int, last_load: int) -> set[int]:
    """Return the version numbers that together cover loads ``after_load + 1`` through ``last_load``."""
    version_numbers = set()
    while last_load > after_load:
        version_numbers.add(last_load)
        last_load -= _count_loads_in_version(last_load)
    return version_numbers


def _count_loads_in_version(number: int) -> int:
    """Return the load count of version ``number``: the highest power of ``FAN_IN`` that divides it."""
    return (
        FAN_IN * _count_loads_in_version(number // FAN_IN)
        if number % FAN_IN == 0
        else 1
    )
