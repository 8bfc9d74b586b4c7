"""Human review of labels: routing, the review queue, and reviewer decisions.

Arguments named ``results`` come from ``labelling.classify``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.functions.times import HOUR, micros_between, utc_day
from leaksieve.operators.copies import with_text
from leaksieve.operators.labelling import filter_labelled
from leaksieve.operators.ordering import number_rows
from leaksieve.operators.redaction import redact
from leaksieve.session import checkpoint_frame
from leaksieve.taxonomy import Taxonomy


def route(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Assign each sample a route. Release requires a confident label below the highest sensitivity."""
    destination = (
        F.when(F.col("outcome") == "failed", "retry")
        .when(F.col("needs_review"), "review")
        .when(F.col("sensitivity") == taxonomy.highest, "quarantine")
        .otherwise("release")
    )
    return results.select(
        "sample_id", destination.alias("route"), "sensitivity", "redacted"
    )


def review_queue(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the flagged results with the masked text of their ``samples``, ranked by risk and then by age."""
    items = redact(with_text(results.where("needs_review"), samples)).selectExpr(
        "sample_id",
        "if(outcome = 'closed', 'fail_closed', 'low_confidence') AS reason",
        "sensitivity",
        "risk_score",
        "confidence",
        "rationale",
        "redacted",
        "sent_at",
    )
    # A global sort reads its input twice, so checkpoint first to avoid recomputing the masking.
    queue = number_rows(
        checkpoint_frame(items), [F.desc("risk_score"), "sent_at", "sample_id"]
    )
    return queue.selectExpr("sample_id", "pos", "* EXCEPT (sample_id, pos, sent_at)")


def filter_in_taxonomy(labels: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the rows whose ``sensitivity`` and ``category`` are both in the taxonomy."""
    return labels.where(
        taxonomy.is_level(F.col("sensitivity"))
        & taxonomy.is_category(F.col("category"))
    )


def get_latest_valid_decisions(decisions: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the latest decision that conforms to the taxonomy per ``sample_id``, as a ``decision`` struct."""
    latest_decision = F.expr(
        "max((decided_at, decision_id, sensitivity, category)) AS decision"
    )
    return (
        filter_in_taxonomy(decisions, taxonomy)
        .groupBy("sample_id")
        .agg(latest_decision)
    )


def validate_decisions(decisions: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Deduplicate decisions and add ``problem``: the taxonomy validation error, or null if valid."""
    is_valid_level = taxonomy.is_level(F.col("sensitivity"))
    is_valid_category = taxonomy.is_category(F.col("category"))
    error = F.when(~is_valid_level, "bad_sensitivity").when(
        ~is_valid_category, "bad_category"
    )
    return decisions.distinct().withColumn("problem", error)


def to_model_verdicts(results: DataFrame) -> DataFrame:
    """Convert model labels to the input schema of ``standing_verdicts``."""
    return results.selectExpr(
        "sample_id",
        "sensitivity",
        "category",
        "needs_review",
        "if(outcome = 'failed', 'nobody', 'model') AS decided_by",
        "bigint(NULL) AS decision_id",
        "if(outcome = 'failed', 0, 1) AS authority",
        "current_timestamp() AS decided_at",
        "true AS has_result",
    )


def to_human_verdicts(valid_decisions: DataFrame) -> DataFrame:
    """Convert reviewer decisions to the input schema of ``standing_verdicts``."""
    return valid_decisions.selectExpr(
        "sample_id",
        "sensitivity",
        "category",
        "false AS needs_review",
        "'reviewer' AS decided_by",
        "decision_id",
        "2 AS authority",
        "decided_at",
        "false AS has_result",
    )


def standing_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the effective verdict per sample, preferring reviewers over the model and then the latest."""
    order_cols = ["authority", "decided_at", "decision_id"]
    other_cols = [
        name
        for name in verdicts.columns
        if name not in ("sample_id", "has_result", *order_cols)
    ]
    merged = verdicts.groupBy("sample_id").agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("standing"),
        F.bool_or("has_result").alias("has_result"),
    )
    return merged.select("sample_id", "standing.*", "has_result")


def review_backlog(
    results: DataFrame, decisions: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Compute daily counts of opened, closed and pending items, and the mean wait time of closed items."""
    first_decisions = (
        filter_in_taxonomy(decisions, taxonomy)
        .groupBy("sample_id")
        .agg(F.min("decided_at").alias("decided"))
    )
    opened_at = F.col("sent_at")
    closed_at = F.expr("if(decided IS NULL, NULL, greatest(decided, sent_at))")
    # An unpartitioned window is safe here because its input has one row per calendar day.
    cumulative_window = Window.orderBy("queue_day")
    return (
        results.where("needs_review")
        .join(first_decisions, "sample_id", "left")
        .select(
            utc_day(opened_at).alias("opened_on"),
            utc_day(closed_at).alias("closed_on"),
            (micros_between(opened_at, closed_at) / (HOUR * 1e6)).alias("hours"),
        )
        .selectExpr(
            "stack(2, opened_on, double(NULL), closed_on, hours) AS (queue_day, waited)"
        )
        .where("queue_day IS NOT NULL")
        .groupBy("queue_day")
        .agg(
            F.expr("count_if(waited IS NULL) AS opened"),
            F.expr("count(waited) AS closed"),
            F.expr("avg(waited) AS mean_wait_hours"),
        )
        .withColumn("backlog", F.expr("sum(opened - closed)").over(cumulative_window))
        .select("queue_day", "opened", "closed", "backlog", "mean_wait_hours")
    )


def measure_human_agreement(
    results: DataFrame, decisions: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Measure reviewer agreement with each model, separately for flagged and unflagged labels."""
    rank_diff = taxonomy.rank(F.col("sensitivity")) - taxonomy.rank(
        F.col("decision.sensitivity")
    )
    return (
        filter_labelled(results)
        .join(get_latest_valid_decisions(decisions, taxonomy), "sample_id", "left")
        .withColumn("gap", rank_diff)
        .groupBy("model", "needs_review")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("count(decision) AS reviewed"),
            F.expr("count_if(gap = 0) AS agreed"),
            F.expr("count_if(gap < 0) AS too_low"),
            F.expr("count_if(gap > 0) AS too_high"),
            F.expr("count_if(category = decision.category) AS category_agreed"),
        )
        .withColumn("agreement", F.try_divide("agreed", "reviewed"))
    )


def select_golden_candidates(
    results: DataFrame, samples: DataFrame, decisions: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return flagged ``samples`` that have a valid reviewer decision as golden set records with masked text."""
    reviewed = results.where("needs_review").join(
        get_latest_valid_decisions(decisions, taxonomy), "sample_id"
    )
    return redact(
        with_text(reviewed.select("sample_id", "decision"), samples)
    ).selectExpr(
        "'review' AS origin",
        "sample_id AS source_id",
        "concat('review-', string(sample_id)) AS golden_id",
        "redacted",
        "decision.sensitivity",
        "decision.category",
    )
