"""Hot key detection and joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

_SALTS_PER_PARTITION = 4
_COUNTS_PER_PARTITION = 32
_BLOOM_FILTER_SLOTS = 2**22


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup``, which has few rows per key, on salted keys. ``how`` is 'inner' or 'left'.

    The salt is a hash of ``spread_by`` and distributes each key's rows across the cluster. Lookup rows
    are replicated only for the salts their key actually uses, so non-skewed keys add no overhead.
    ``df`` is read twice, so it should be checkpointed or cheap to recompute.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    salted_lookup = salted_df.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_df.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Run an 'inner' or 'left' join with a narrow ``lookup`` table, choosing the strategy by its row count.

    A small lookup is broadcast to avoid shuffling ``df``; otherwise this falls back to ``salted_join``.
    ``lookup`` is read twice, so it should be checkpointed or cheap to recompute.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, spread_by, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose integer ``column`` occurs in ``keys_df``, plus false positives, without shuffling ``df``.

    Use this before an exact join to drop most unmatched rows ahead of the shuffle. At most 2^22 hash
    buckets are broadcast, regardless of the size of ``keys_df``.
    """
    bucket = F.pmod(
        F.xxhash64(F.col(column).cast("bigint")), F.lit(_BLOOM_FILTER_SLOTS)
    )
    key_buckets = keys_df.select(bucket.alias("_taken")).distinct()
    return df.join(F.broadcast(key_buckets), bucket == F.col("_taken"), "left_semi")


def build_hot_key_condition(df: DataFrame, column: str, max_rows: int) -> Column:
    """Build a condition on ``column`` that matches every hot key in ``df``, with possible false positives.

    A key that does not match has at most ``max_rows`` rows, and at most 1/16 of an average partition.
    This call eagerly scans ``df`` to count rows by hash bucket, using a few buckets per partition.
    """
    num_buckets = _COUNTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(column), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = min(2 * sum(bucket_sizes.values()) / num_buckets, max_rows)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
