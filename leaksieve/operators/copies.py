"""Deduplication and lookup of samples that may be delivered more than once."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.skew import broadcast_or_salted_join
from leaksieve.session import ship_with_tasks, materialize_as_parquet

ship_with_tasks(__name__)


def once_per_sample(samples: DataFrame) -> DataFrame:
    """Deduplicate by ``sample_id``. Call after filtering and column pruning to shuffle less data.

    Spark partially deduplicates before the shuffle in batch queries, but not in streaming queries,
    where a heavily duplicated sample would overload one task. Streams are therefore deduplicated
    within each Arrow batch first. Only the IDs are sent to Python for that step.
    """
    if samples.isStreaming:
        samples = samples.where(
            F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()("sample_id")
        )
    return samples.dropDuplicates(["sample_id"])


def filter_by_sample_ids(frame: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep rows whose ``sample_id`` is in ``selected``, which should be materialized and have unique IDs."""
    return broadcast_or_salted_join(
        frame, selected.select("sample_id"), ["sample_id"], ["sample_id"]
    )


def with_text(selected: DataFrame, samples: DataFrame) -> DataFrame:
    """Add ``text`` to the ``selected`` samples. All other texts are dropped at the join."""
    selected = materialize_as_parquet(selected)
    return selected.join(
        once_per_sample(
            filter_by_sample_ids(samples.select("sample_id", "text"), selected)
        ),
        "sample_id",
    )


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    return pa.array(~ids.to_pandas().duplicated())
