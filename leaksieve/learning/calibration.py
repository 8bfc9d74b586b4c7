"""Calibrate a model's reported confidence against its accuracy using isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.session import checkpoint_frame, ship_with_tasks

ship_with_tasks(__name__)

_POINT_SCHEMA = "model string, confidence double, cases bigint, n_right bigint"


def calibrate(weighted_cases: DataFrame) -> DataFrame:
    """Fit the best non-decreasing accuracy estimate per model and confidence in ``evaluation.cases``.

    Adjacent violators can be pooled in any order with the same result. Each task therefore pools
    its own confidence range first, and only the resulting blocks are shuffled to one task per model.
    Even if all confidences are distinct, thousands of points reduce to a few blocks, because accuracy
    must strictly increase from block to block.
    """
    points_df = (
        weighted_cases.where("NOT failed_closed")
        .groupBy("model", "confidence")
        .agg(
            F.expr("sum(weight) AS cases"),
            F.expr("sum(if(predicted = expected, weight, 0)) AS n_right"),
        )
    )
    pooled_df = checkpoint_frame(
        points_df.orderBy("model", "confidence").mapInPandas(
            _pool_ranges, f"{_POINT_SCHEMA}, block double"
        )
    )
    fitted_df = (
        pooled_df.groupBy("model", "block")
        .agg(F.sum("cases").alias("cases"), F.sum("n_right").alias("n_right"))
        .groupBy("model")
        .applyInPandas(_fit_blocks, "model string, block double, calibrated double")
    )
    return pooled_df.join(fitted_df, ["model", "block"]).drop("block")


def pool_adjacent_violators(
    case_counts: np.ndarray, correct_counts: np.ndarray
) -> np.ndarray:
    """Return, for each point in order, the start index of its block in the isotonic fit."""
    blocks: list[tuple[int, int, int]] = []
    for start, (total, correct) in enumerate(
        zip(case_counts.tolist(), correct_counts.tolist())
    ):
        while blocks and blocks[-1][2] * total >= correct * blocks[-1][1]:
            start, prev_total, prev_correct = blocks.pop()
            total = total + prev_total
            correct = correct + prev_correct
        blocks.append((start, total, correct))
    starts = [block[0] for block in blocks]
    return np.repeat(starts, np.diff([*starts, len(case_counts)]))


def _pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, points in batch.groupby("model"):
            starts = pool_adjacent_violators(
                points["cases"].to_numpy(), points["n_right"].to_numpy()
            )
            yield points.assign(block=points["confidence"].to_numpy()[starts])


def _fit_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values("block")
    starts = pool_adjacent_violators(
        blocks["cases"].to_numpy(), blocks["n_right"].to_numpy()
    )
    totals = blocks.groupby(starts)[["cases", "n_right"]].transform("sum")
    return blocks[["model", "block"]].assign(
        calibrated=totals["n_right"] / totals["cases"]
    )
