"""Offline evaluation of recorded model responses against a hand-labelled golden set.

``get_latest_predictions`` and ``cases`` prepare the inputs; the other functions aggregate their output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaksieve.operators.answers import judge
from leaksieve.operators.columns import latest
from leaksieve.operators.labelling import (
    REVIEW_THRESHOLD,
    validate_threshold,
    fail_closed,
)
from leaksieve.operators.skew import salted_join
from leaksieve.taxonomy import Taxonomy

_IS_CORRECT = "predicted = expected"

# Binomial probability mass is negligible beyond this many standard deviations.
_NUM_STD_DEVS = 8


def get_latest_predictions(responses: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return the latest prediction per model and golden id. Invalid responses fail closed."""
    is_valid = F.expr("verdict = 'valid'")
    fallbacks = fail_closed(taxonomy)

    def value_or_fallback(name: str) -> Column:
        return F.when(is_valid, F.col(name)).otherwise(fallbacks[name])

    predictions = judge(responses.where("golden_id IS NOT NULL"), taxonomy).select(
        "model",
        "golden_id",
        "line_no",
        (~is_valid).alias("failed_closed"),
        value_or_fallback("sensitivity").alias("predicted"),
        value_or_fallback("category").alias("predicted_category"),
        value_or_fallback("confidence").alias("confidence"),
    )
    return latest(predictions, ["golden_id", "model"], ["line_no"]).drop("line_no")


def cases(golden: DataFrame, predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Join each prediction to its ``expected`` level and the golden set's ``extra_cols``.

    Golden lines with the same id, level and extra columns are aggregated into one row, with their
    count as ``weight``, so a heavily duplicated id does not skew the join.
    """
    golden_counts = (
        golden.where("sensitivity IS NOT NULL")
        .groupBy("golden_id", F.expr("sensitivity AS expected"), *extra_cols)
        .agg(F.expr("count(*) AS weight"))
    )
    return golden_counts.join(predictions, "golden_id")


def class_metrics(weighted_cases: DataFrame) -> DataFrame:
    """Compute precision, recall and support per model and level, plus each model's overall accuracy."""
    model_window = Window.partitionBy("model")
    unpivot_expr = f"""
        stack(2, expected, weight, 0L, if({_IS_CORRECT}, weight, 0L), predicted, 0L, weight, 0L)
        AS (label, support, chosen, hits)
    """

    def safe_ratio(numerator: str, denominator: str) -> str:
        return f"bround(coalesce(try_divide({numerator}, {denominator}), 0D), 3)"

    return (
        weighted_cases.selectExpr("model", unpivot_expr)
        .groupBy("model", "label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "chosen", "hits")))
        .withColumns(
            {
                "n": F.sum("support").over(model_window),
                "all_hits": F.sum("hits").over(model_window),
            }
        )
        .selectExpr(
            "model",
            "label",
            f"{safe_ratio('hits', 'chosen')} AS precision",
            f"{safe_ratio('hits', 'support')} AS recall",
            "support",
            "n",
            f"{safe_ratio('all_hits', 'n')} AS accuracy",
        )
    )


def confusion_matrix(weighted_cases: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count cases per model, expected and predicted level, marking errors as under- or over-protection."""
    direction = (
        F.when(~taxonomy.is_level(F.col("expected")), "unknown")
        .when(F.expr(_IS_CORRECT), "match")
        .when(_under_protects(taxonomy), "under")
        .otherwise("over")
    )
    expected_window = Window.partitionBy("model", "expected")
    return (
        weighted_cases.groupBy(
            "model", "expected", "predicted", direction.alias("direction")
        )
        .agg(
            _count_cases_where("true", "cases"),
            _count_cases_where("failed_closed", "fail_closed"),
        )
        .withColumn("row_share", F.col("cases") / F.sum("cases").over(expected_window))
    )


def threshold_sweep(
    weighted_cases: DataFrame, taxonomy: Taxonomy, step: int = 5
) -> DataFrame:
    """Compute review volume and accuracy of accepted cases at confidence thresholds from 0 to 100%."""
    group_cols = ["model", "failed_closed", "confidence", "is_right", "is_under"]
    return (
        weighted_cases.withColumns(
            {"is_right": F.expr(_IS_CORRECT), "is_under": _under_protects(taxonomy)}
        )
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("*", f"explode(sequence(0, 100, {step})) AS threshold_pct")
        .withColumn(
            "passes", F.expr("NOT failed_closed AND confidence >= threshold_pct / 100")
        )
        .groupBy("model", "threshold_pct")
        .agg(
            _count_cases_where("NOT passes", "flagged"),
            _count_cases_where("passes", "accepted"),
            _count_cases_where("passes AND is_right", "accepted_right"),
            _count_cases_where("passes AND is_under", "under_protected"),
        )
        .selectExpr(
            "* EXCEPT (under_protected)",
            "try_divide(accepted_right, accepted) AS accepted_accuracy",
            "under_protected",
        )
    )


def compare_models(weighted_cases: DataFrame) -> DataFrame:
    """Compare each pair of models on their shared cases.

    Cases are pre-aggregated by their combination of model predictions, so model pairs are generated
    once per combination rather than once per case.
    """
    pattern_counts = (
        weighted_cases.groupBy("golden_id", "expected", "weight")
        .agg(F.expr("sort_array(collect_list((model, predicted))) AS votes"))
        .groupBy("expected", "votes")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        pattern_counts.selectExpr("*", "posexplode(votes) AS (place, a)")
        .selectExpr("*", "explode(slice(votes, place + 2, size(votes))) AS b")
        .groupBy(F.expr("a.model AS model_a"), F.expr("b.model AS model_b"))
        .agg(
            _count_cases_where("true", "cases"),
            _count_cases_where(
                "a.predicted = expected AND b.predicted = expected", "both_right"
            ),
            _count_cases_where(
                "a.predicted = expected AND b.predicted != expected", "only_a"
            ),
            _count_cases_where(
                "a.predicted != expected AND b.predicted = expected", "only_b"
            ),
            _count_cases_where(
                "a.predicted != expected AND b.predicted != expected", "both_wrong"
            ),
            _count_cases_where("a.predicted = b.predicted", "same_prediction"),
        )
        .withColumn("accuracy_gain", F.expr("(only_b - only_a) / cases"))
    )


def metrics_by_category(
    weighted_cases: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute accuracy and review rate per model, golden ``category`` and ``masked`` flag.

    The input must include both columns; pass them to ``cases`` as ``extra_cols``.
    """
    validate_threshold(threshold)

    def weighted_rate(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, weight, 0)) / sum(weight) AS {alias}")

    return weighted_cases.groupBy("model", "category", "masked").agg(
        _count_cases_where("true", "cases"),
        weighted_rate(_IS_CORRECT, "sensitivity_accuracy"),
        weighted_rate("predicted_category = category", "category_accuracy"),
        weighted_rate(_is_flagged(threshold), "review_rate"),
    )


def vote_on_flagged_cases(
    golden: DataFrame,
    predictions: DataFrame,
    taxonomy: Taxonomy,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """For each case a model flags for review, take a plurality vote among the confident models."""
    validate_threshold(threshold)
    case_window = Window.partitionBy("golden_id")
    votes = F.col("ballots")

    def count_votes(level: Column) -> Column:
        return F.struct(
            F.size(F.filter(votes, lambda vote: vote == level)).alias("votes"),
            taxonomy.rank(level).alias("level_rank"),
            level.alias("level"),
        )

    confident_votes = F.expr(
        f"collect_list(if({_is_flagged(threshold)}, NULL, predicted))"
    )
    vote_results = (
        predictions.withColumn("ballots", confident_votes.over(case_window))
        .where(_is_flagged(threshold))
        .select(
            "golden_id",
            "model",
            F.col("predicted").alias("own_level"),
            F.size(votes).alias("voters"),
            F.array_max(F.transform(F.array_distinct(votes), count_votes))[
                "level"
            ].alias("panel_level"),
        )
    )
    golden_lines = golden.where("sensitivity IS NOT NULL").selectExpr(
        "golden_id", "line_no", "sensitivity AS expected"
    )
    effect_expr = """
        CASE WHEN voters = 0 THEN 'unresolved'
             WHEN panel_level = expected AND own_level != expected THEN 'fixed'
             WHEN panel_level != expected AND own_level = expected THEN 'broken'
             ELSE 'no_gain' END AS effect
    """
    return salted_join(
        golden_lines, vote_results, ["golden_id"], ["line_no"]
    ).selectExpr(
        "model",
        "line_no",
        "expected",
        "own_level",
        "voters",
        "panel_level",
        effect_expr,
    )


def accuracy_intervals(
    weighted_cases: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's accuracy (null label) and per-level recall.

    The number of correct cases in a resample is binomial, so no sampling is needed: the bounds are
    quantiles of that distribution, computed from the ratio between consecutive probabilities. This
    takes on the order of sqrt(``n``) rows per interval and is deterministic.
    """
    scores = (
        weighted_cases.selectExpr("*", "explode(array(expected, NULL)) AS label")
        .groupBy("model", "label")
        .agg(_count_cases_where("true", "n"), _count_cases_where(_IS_CORRECT, "hits"))
    )
    half_width = f"if(hits IN (0, n), 0, ceil({_NUM_STD_DEVS} * (sqrt(hits * (1 - hits / n)) + 1)))"
    outcomes = f"explode(sequence(greatest(hits - {half_width}, 0), least(hits + {half_width}, n))) AS k"
    log_ratio = (
        "coalesce(ln(try_divide(n - k + 1, k) * try_divide(hits, n - hits)), 0D)"
    )
    label_window = Window.partitionBy("model", "label")
    cumulative_window = label_window.orderBy("k")
    tail_prob = (1 - confidence_level) / 2
    return (
        scores.selectExpr("*", outcomes)
        .withColumn("log_mass", F.sum(F.expr(log_ratio)).over(cumulative_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(label_window))
        )
        .withColumn(
            "below",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(label_window),
        )
        .groupBy("model", "label", "n", F.expr("hits / n AS score"))
        .agg(
            F.expr(f"min(if(below >= {tail_prob}D, k / n, NULL)) AS low"),
            F.expr(f"min(if(below >= {1 - tail_prob}D, k / n, NULL)) AS high"),
        )
    )


def find_unanswered_lines(golden: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``line_no, model, golden_id`` for each golden line and model with no recorded response."""
    all_models = responses.agg(F.collect_set("model")).scalar()
    models_by_id = responses.groupBy("golden_id").agg(
        F.collect_set("model").alias("models")
    )
    golden_lines = golden.select("line_no", "golden_id")
    missing_models = F.array_except(
        F.col("all_models"), F.expr("coalesce(models, array())")
    )
    return (
        salted_join(golden_lines, models_by_id, ["golden_id"], ["line_no"], "left")
        .withColumn("all_models", all_models)
        .select("line_no", F.explode(missing_models).alias("model"), "golden_id")
    )


def find_coverage_gaps(
    golden: DataFrame, responses: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return the lines in either input that an evaluation would silently skip or overwrite."""
    golden_lines = golden.selectExpr(
        "line_no", "string(NULL) AS model", "golden_id", "sensitivity"
    )
    response_lines = responses.select("line_no", "model", "golden_id")

    def find_duplicates(
        lines: DataFrame, line_to_keep: Column, *key_cols: str
    ) -> DataFrame:
        with_id = lines.where("golden_id IS NOT NULL")
        retained_lines = (
            with_id.groupBy(*key_cols)
            .agg(line_to_keep.alias("line_no"))
            .select("line_no")
        )
        return with_id.join(retained_lines, "line_no", "left_anti")

    known_ids = golden.selectExpr("golden_id", "true AS is_known").distinct()
    joined_responses = salted_join(
        response_lines, known_ids, ["golden_id"], ["line_no"], "left"
    )
    problems = {
        "no_response": find_unanswered_lines(golden, responses),
        "bad_label": golden_lines.where(~taxonomy.is_level(F.col("sensitivity"))),
        "repeated_id": find_duplicates(golden_lines, F.min("line_no"), "golden_id"),
        "unused": joined_responses.where("is_known IS NULL"),
        "overwritten": find_duplicates(
            response_lines, F.max("line_no"), "model", "golden_id"
        ),
    }
    problem_dfs = (
        lines.selectExpr(f"'{problem}' AS problem", "line_no", "model", "golden_id")
        for problem, lines in problems.items()
    )
    return reduce(DataFrame.union, problem_dfs)


def _count_cases_where(condition: str, alias: str) -> Column:
    return F.expr(f"sum(if({condition}, weight, 0)) AS {alias}")


def _is_flagged(threshold: float) -> str:
    return f"failed_closed OR confidence < {float(threshold)}D"


def _under_protects(taxonomy: Taxonomy) -> Column:
    return taxonomy.rank(F.col("predicted")) < taxonomy.rank(F.col("expected"))
