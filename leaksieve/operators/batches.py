"""Per-batch reports on labelling results, in input order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.functions.text import truncate_text
from leaksieve.operators.ordering import number_rows_per_group
from leaksieve.taxonomy import Taxonomy

INPUT_ORDER = ("line_no", "sample_id")

_PREVIEW_WIDTH = 45
_FAILED_PREVIEW_WIDTH = 38


def with_preview(masked: DataFrame) -> DataFrame:
    """Replace the masked text with a truncated ``preview`` to avoid shuffling long texts."""
    return masked.withColumn(
        "preview", truncate_text(F.col("redacted"), _PREVIEW_WIDTH)
    ).drop("redacted")


def sort_by_input_order(results: DataFrame) -> DataFrame:
    """Sort and materialize ``results``, adding the row number within each batch as ``pos``."""
    return number_rows_per_group(results, "batch_id", INPUT_ORDER)


def batch_report(results: DataFrame, *, is_ordered: bool = False) -> DataFrame:
    """Return one row per result, numbered within its batch. Requires ``preview`` from ``with_preview``.

    Set ``is_ordered`` to skip the sort when ``results`` comes from ``sort_by_input_order``.
    """
    failed = F.col("failed")
    preview = F.col("preview")
    report = results.selectExpr(
        "batch_id",
        *INPUT_ORDER,
        *(["pos"] if is_ordered else []),
        "outcome = 'failed' AS failed",
        "sensitivity",
        "category",
        "risk_score",
        "needs_review",
        "if(outcome = 'failed', NULL, total) AS pii_items",
        "preview",
    ).withColumn(
        "preview",
        F.when(failed, truncate_text(preview, _FAILED_PREVIEW_WIDTH)).otherwise(
            preview
        ),
    )
    numbered = report if is_ordered else sort_by_input_order(report)
    return numbered.selectExpr("batch_id", "pos", "* EXCEPT (batch_id, pos, line_no)")


def batch_summary(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Summarise each batch: samples, sensitivity distribution, PII items, review flags, failures and tokens."""
    level_counts = (
        F.concat(
            F.lit(f"{level}="), F.count_if(F.col("sensitivity") == level).cast("string")
        )
        for level in taxonomy.level_names
    )
    return results.groupBy("batch_id").agg(
        F.expr("count(*) AS samples"),
        F.concat_ws(", ", *level_counts).alias("spread"),
        F.expr("sum(if(outcome = 'failed', 0, total)) AS pii_items"),
        F.expr("count_if(needs_review) AS needs_review"),
        F.expr("count_if(outcome = 'failed') AS failed"),
        F.expr("sum(tokens) AS tokens"),
    )
