"""Helpers for column projection, identifier quoting and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(
    frame: DataFrame, keep: Sequence[str], **columns: Column
) -> DataFrame:
    """Select ``keep`` and the new ``columns``, preventing downstream filters from re-evaluating them.

    Catalyst's predicate pushdown inlines a projection's expressions into the filter, which would
    repeat document parsing or text masking for every reference. Generator output is not inlined,
    so the columns are passed through a single-row generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(*map(quoted, keep), F.inline(F.array(row)))


def quoted(name: str) -> str:
    """Quote ``name`` as a column identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order`` for each key, using partial aggregation before the shuffle.

    Spark uses a sort-based aggregate here, which is fastest with the highest-cardinality key first.
    """
    value_cols = [name for name in frame.columns if name not in (*keys, *order)]
    latest_row = F.expr(
        f"max(struct({', '.join(map(quoted, [*order, *value_cols]))})) AS _last"
    )
    return (
        frame.groupBy(*keys).agg(latest_row).selectExpr(*map(quoted, keys), "_last.*")
    )
