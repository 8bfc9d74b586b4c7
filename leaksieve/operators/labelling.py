"""Resolve model answers to one label per sample: accept, repair once, or fail closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.answers import ANSWER_FIELDS
from leaksieve.operators.columns import evaluate_once
from leaksieve.taxonomy import Taxonomy

REVIEW_THRESHOLD = 0.55
FIRST_ATTEMPT, REPAIR_ATTEMPT = 1, 2

_CALL_METADATA_FIELDS = ("called_at", "call_id", "model", "total_tokens", "verdict")


def fail_closed(taxonomy: Taxonomy) -> dict[str, str | int | float]:
    """Return the fallback label for a sample with no valid answer: highest sensitivity, zero confidence."""
    return {
        "sensitivity": taxonomy.highest,
        "category": "OTHER",
        "risk_score": 100,
        "confidence": 0.0,
        "rationale": "Could not obtain a valid classification; flagged for review.",
    }


def validate_threshold(threshold: float) -> None:
    """Reject a threshold outside [0, 1], which would silently turn human review on or off for all samples."""
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"the review threshold must be between 0 and 1, got {threshold}"
        )


def pair_with_answers(samples: DataFrame, judged_calls: DataFrame) -> DataFrame:
    """Return one row per sample with its columns and its earliest ``first_answer`` and ``repair_answer``.

    Either input may contain duplicates or be a stream. A union and a single aggregation replace a
    join: partial aggregation deduplicates rows and selects answers before the only shuffle, which
    avoids hot keys. In streaming queries, the same aggregate serves as the state.
    """
    sample_cols = [name for name in samples.columns if name != "sample_id"]
    fields = [
        *_CALL_METADATA_FIELDS,
        *(name for name in ANSWER_FIELDS if name in judged_calls.columns),
    ]
    answers = judged_calls.selectExpr(
        "sample_id", "attempt", f"struct({', '.join(fields)}) AS answer"
    )
    return (
        samples.withColumn("is_sample", F.lit(True))
        .unionByName(answers, allowMissingColumns=True)
        .groupBy("sample_id")
        .agg(
            *(
                F.expr(f"first({name}, true) AS {name}")
                for name in ["is_sample", *sample_cols]
            ),
            F.expr(f"min(if(attempt = {FIRST_ATTEMPT}, answer, NULL)) AS first_answer"),
            F.expr(
                f"min(if(attempt = {REPAIR_ATTEMPT}, answer, NULL)) AS repair_answer"
            ),
        )
        .where("is_sample")
        .drop("is_sample")
    )


def classify(
    samples: DataFrame,
    judged_calls: DataFrame,
    taxonomy: Taxonomy,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Label every sample using the answers from ``answers.judge_calls``.

    Adds the answer fields present in ``judged_calls``, ``needs_review``, ``model``, ``error``, the
    ``attempts`` needed, the ``tokens`` used, and the ``outcome``:

    * 'first' or 'repaired': that answer is valid; it needs review if its confidence is below
      ``threshold``.
    * 'closed': both answers are invalid, so the sample gets the ``fail_closed`` label.
    * 'failed': a required answer is missing, so the sample has no label.
    """
    return resolve_labels(pair_with_answers(samples, judged_calls), taxonomy, threshold)


def resolve_labels(
    paired: DataFrame, taxonomy: Taxonomy, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Derive the columns described in ``classify`` from the output of ``pair_with_answers``."""
    validate_threshold(threshold)
    first_is_valid = "first_answer.verdict = 'valid'"
    first_is_invalid = "first_answer.verdict != 'valid'"
    with_last_answer = paired.selectExpr(
        "*",
        f"CASE WHEN {first_is_valid} THEN first_answer"
        f" WHEN {first_is_invalid} THEN repair_answer END AS last_answer",
    )
    is_valid = F.expr("last_answer.verdict = 'valid'")
    is_invalid = F.expr("last_answer.verdict != 'valid'")

    def with_fallback(field: Column, fallback: str | int | float) -> Column:
        return F.when(is_valid, field).when(is_invalid, fallback)

    answer_fields = paired.schema["first_answer"].dataType.names
    label_cols = {
        name: with_fallback(F.expr(f"last_answer.{name}"), fallback)
        for name, fallback in fail_closed(taxonomy).items()
        if name in answer_fields
    }
    outcome_expr = f"""
        CASE WHEN last_answer IS NULL THEN 'failed'
             WHEN {first_is_valid} THEN 'first'
             WHEN last_answer.verdict = 'valid' THEN 'repaired'
             ELSE 'closed' END
    """
    tokens_expr = f"""
        coalesce(first_answer.total_tokens, 0L)
        + coalesce(if({first_is_invalid}, repair_answer.total_tokens, NULL), 0L)
    """
    derived_cols = {
        "outcome": F.expr(outcome_expr),
        **label_cols,
        "needs_review": with_fallback(
            F.expr("last_answer.confidence") < threshold, True
        ),
        "model": F.expr("last_answer.model"),
        "error": F.expr("nullif(last_answer.verdict, 'valid')"),
        "attempts": F.expr(
            f"if({first_is_invalid}, {REPAIR_ATTEMPT}, {FIRST_ATTEMPT})"
        ),
        "tokens": F.expr(tokens_expr),
    }
    other_cols = [
        name
        for name in paired.columns
        if name not in (*derived_cols, "first_answer", "repair_answer")
    ]
    return evaluate_once(with_last_answer, other_cols, **derived_cols)


def filter_labelled(results: DataFrame) -> DataFrame:
    """Return the ``classify`` results that have a label, including the fail-closed fallback."""
    return results.where("outcome != 'failed'")


def accepted(results: DataFrame) -> DataFrame:
    """Return the ``classify`` results whose label comes from a valid model answer."""
    return results.where("outcome IN ('first', 'repaired')")
