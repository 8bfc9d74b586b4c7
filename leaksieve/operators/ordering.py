"""Order-dependent operators that avoid processing an entire table or group in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.session import checkpoint_frame, ship_with_tasks, get_shuffle_partitions

ship_with_tasks(__name__)

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def materialize_sorted_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort and checkpoint ``df``, adding the partition ID ``_slice`` and the per-partition index ``_row``.

    Range partition bounds are sampled, so row positions are only stable across reads once materialized.
    Rows that tie on ``order`` share a partition, so end it with a unique column.
    """
    sorted_df = checkpoint_frame(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_id)",
        f"int(shiftright(_id, {_ROW_BITS})) AS _slice",
        f"_id & {2**_ROW_BITS - 1} AS _row",
    )


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add ``pos``, a global 1-based row number by ``order``. The result is sorted in that order."""
    sorted_df = materialize_sorted_partitions(df, order)
    partition_sizes = dict(sorted(sorted_df.groupBy("_slice").count().collect()))
    offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_slice, _row)",
        f"{_partition_lookup_expr(offsets)} + _row + 1 AS pos",
    )


def number_rows_per_group(df: DataFrame, group_col: str, order: Order) -> DataFrame:
    """Add ``pos``, a 1-based row number per group. The result is sorted by ``group_col`` and ``order``.

    Rows are numbered locally within sorted partitions. A large group spans many partitions, but only a
    partition's first group can continue from an earlier one, so one offset per partition is enough.
    """
    sorted_df = materialize_sorted_partitions(df, [group_col, *order])
    partition_bounds = sorted_df.groupBy("_slice").agg(
        F.min_by(group_col, "_row"),
        F.max(F.struct(group_col, -F.col("_row"))),
        F.count("*"),
    )
    offsets, group_counts = {}, Counter()
    for partition_id, first_group, (last_group, negated_start), row_count in sorted(
        partition_bounds.collect()
    ):
        offsets[partition_id] = group_counts[first_group]
        group_counts[last_group] += row_count + negated_start
    # A window would add another shuffle. Marking the UDF non-deterministic blocks filter pushdown past it.
    local_pos = F.arrow_udf(_number_within_runs, "bigint").asNondeterministic()(
        group_col
    )
    pos_expr = (
        f"_place + if(_place = _row + 1, {_partition_lookup_expr(offsets)}, 0L) AS pos"
    )
    return sorted_df.withColumn("_place", local_pos).selectExpr(
        "* EXCEPT (_slice, _row, _place)", pos_expr
    )


def _number_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield 1-based row numbers within each run of consecutive equal values in a partition."""
    last_value, last_pos = None, 0
    for values in filter(len, batches):
        codes = values.dictionary_encode("encode").indices.to_numpy()
        indices = np.arange(len(values))
        run_starts = np.maximum.accumulate(indices * (np.diff(codes, prepend=0) != 0))
        positions = (
            indices
            - run_starts
            + 1
            + (run_starts == 0) * (values[0].as_py() == last_value) * last_pos
        )
        last_value = values[-1].as_py()
        last_pos = positions[-1]
        yield pa.array(positions)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group with their ``pos``. Spark prunes rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("pos", row_number).where(F.col("pos") <= top_n)


def aggregate_between_markers(
    points: DataFrame,
    group_col: str,
    block_width: int,
    keep_empty: bool = True,
    *,
    heavier_than: int | None = None,
    is_large: Column | None = None,
) -> DataFrame:
    """Sum the weights in each interval between consecutive markers, per group.

    ``points`` has ``group_col``, an integer position ``at``, ``is_marker`` and ``weight``. Markers at
    the same position count as one. Each marker starts an interval that includes its own position. The
    result has ``opened_by`` and ``closed_by`` (the marker positions, null if unbounded), the total
    ``weight``, and ``first_at`` and ``last_at`` of the points with positive weight. Zero-weight intervals
    are returned only with ``keep_empty``. If set, ``heavier_than`` is an exclusive lower bound on weight.

    Positions are bucketed into blocks. Intervals within a block are aggregated locally, and only each
    block's first and last partial intervals are merged across blocks. A window partition therefore holds
    at most the points of ``block_width`` positions, or two rows per block. ``is_large``, a condition on
    ``group_col``, restricts bucketing to the groups that need it; every other group is a single block.
    """
    block_id = F.floor(F.col("at") / block_width)
    block_window = Window.partitionBy(group_col, "_block").orderBy(
        "at", F.desc("is_marker"), "weight"
    )
    is_block_boundary = (
        F.lag("at").over(block_window).isNull()
        | F.lead("at").over(block_window).isNull()
    )
    # Set the partition count explicitly: points compress so well that AQE coalescing would cause large sorts.
    bucketed = (
        points.withColumn(
            "_block", block_id if is_large is None else F.when(is_large, block_id)
        )
        .repartition(get_shuffle_partitions(points.sparkSession), group_col, "_block")
        .withColumn("_marker", F.expr("if(is_marker, at, NULL)"))
        .withColumns(
            {
                "opened_by": F.max("_marker").over(
                    block_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "closed_by": F.lead("_marker").over(block_window),
                "_is_outer": F.isnotnull("_block") & is_block_boundary,
            }
        )
        .withColumn("closed_by", F.expr("nullif(closed_by, at)"))
    )
    passes_empty_filter = F.lit(keep_empty) | (F.col("weight") > 0)
    exceeds_threshold = (
        F.lit(True) if heavier_than is None else F.col("weight") > heavier_than
    )
    agg_exprs = [
        F.expr("max(closed_by) AS closed_by"),
        F.expr("sum(weight) AS weight"),
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    ]
    partial_intervals = (
        bucketed.where(passes_empty_filter | F.expr("_is_outer OR NOT is_marker"))
        .withColumns(
            dict.fromkeys(["first_at", "last_at"], F.expr("if(weight > 0, at, NULL)"))
        )
        .groupBy(group_col, "_block", "opened_by")
        .agg(*agg_exprs, F.expr("bool_or(_is_outer) AS _is_outer"))
        .where(F.col("_is_outer") | exceeds_threshold)
        .withColumn("_lane", F.expr("if(_is_outer, NULL, _block)"))
    )
    merge_window = Window.partitionBy(group_col, "_lane").orderBy("_block", "opened_by")
    return (
        partial_intervals.withColumns(
            {
                "opened_by": F.max("opened_by").over(merge_window),
                "closed_by": F.coalesce(
                    "closed_by", F.lead("opened_by").over(merge_window)
                ),
            }
        )
        .groupBy(group_col, "_lane", "opened_by")
        .agg(*agg_exprs)
        .where(passes_empty_filter & exceeds_threshold)
        .drop("_lane")
    )


def _partition_lookup_expr(values: dict[int, int]) -> str:
    """Build a SQL expression that looks up a row's partition ID (``_slice``) in ``values``."""
    literals = (
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return f"array({', '.join(literals)})[_slice]"
