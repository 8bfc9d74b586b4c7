"""Jobs that evaluate recorded model responses against the golden set. None of them calls a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaksieve.errors import require_empty
from leaksieve.operators import evaluation, golden_audits
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.operators.redaction import DEFAULT_SALT, redact
from leaksieve.session import run_concurrently
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables, spread
from leaksieve.taxonomy import Taxonomy


def load_golden_cases(tables: Tables, taxonomy: Taxonomy) -> DataFrame:
    """Load the golden set and predictions, and combine them with ``evaluation.cases``."""
    return evaluation.cases(
        tables.read("golden_set"), _load_predictions(tables, taxonomy)
    )


def evaluate(
    golden: DataFrame,
    recorded: DataFrame,
    taxonomy: Taxonomy,
    output: Output,
    strict: bool = False,
) -> DataFrame:
    """Evaluate tables, or files read with ``sources.json_lines``, and publish a JSON report per model.

    Golden records without a response are also published; with ``strict`` they fail the job.
    """

    def publish_unanswered() -> DataFrame:
        return output.publish(
            "unanswered", evaluation.find_unanswered_lines(golden, recorded)
        )

    def publish_metrics() -> DataFrame:
        cases = evaluation.cases(
            golden, evaluation.get_latest_predictions(spread(recorded), taxonomy)
        )
        per_class = F.expr(
            "sort_array(collect_list((label, precision, recall, support))) AS per_class"
        )
        reports = (
            evaluation.class_metrics(cases)
            .groupBy("model", "n", "accuracy")
            .agg(per_class)
        )
        reports_by_model = reports.withColumn("report", F.col("model"))
        published = output.publish(
            "metrics", reports_by_model, "json", partition_by=["report"]
        )
        return published.selectExpr("model", "inline(per_class)", "n", "accuracy")

    if strict:
        require_empty(publish_unanswered(), "golden lines without a response")
        return publish_metrics()
    metrics, _ = run_concurrently(output.spark, publish_metrics, publish_unanswered)
    return metrics


def evaluate_golden_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Evaluate every model on the golden set.

    Each model is evaluated on the labelled golden records it responded to, using its latest response.
    An invalid response is treated as predicting the highest level. Reports precision, recall and
    support per level, along with the model's accuracy, rounded to three decimals.
    """
    tables = Tables(spark, data_dir)
    golden = tables.read("golden_set")
    recorded = tables.read("recorded_responses")
    return evaluate(golden, recorded, tables.taxonomy(), Output(spark, out_dir), strict)


def eval_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coverage gaps and data quality issues that would make an evaluation misleading.

    Golden records can have 'no_response' from a model, a 'bad_label' or a 'repeated_id'. Recorded
    responses can be 'unused' or 'overwritten'.
    """
    tables = Tables(spark, data_dir)
    golden = tables.read("golden_set")
    recorded = tables.read("recorded_responses")
    return evaluation.find_coverage_gaps(golden, recorded, tables.taxonomy())


def golden_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden records with identical masked text but different expected levels.

    Returns one row per masked text, with its first record and most frequent level (ties go to the
    higher level). The ``dissenting`` records are either mislabelled or errors that no model can avoid.
    """
    tables = Tables(spark, data_dir)
    return golden_audits.find_label_conflicts(
        tables.read_spread("golden_set"), tables.taxonomy()
    )


def golden_live_values(
    spark: SparkSession, data_dir: str, *, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Find production data in the golden set, which stores raw text and is often shared.

    Returns one row per golden record and fingerprint of a value that also occurs in live samples,
    with the number of matching samples and their latest timestamp.
    """
    tables = Tables(spark, data_dir)
    return golden_audits.find_golden_values_in_samples(
        tables.read_spread("golden_set"), tables.samples(), salt
    )


def eval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by expected and predicted level.

    ``direction`` distinguishes dangerous errors ('under') from those that are only costly ('over').
    """
    tables = Tables(spark, data_dir)
    taxonomy = tables.taxonomy()
    return evaluation.confusion_matrix(load_golden_cases(tables, taxonomy), taxonomy)


def eval_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between review volume and missed errors at each review threshold.

    For thresholds from 0 to 100 percent in steps of 5, counts the flagged cases, the correct unflagged
    cases and the under-labelled unflagged cases.
    """
    tables = Tables(spark, data_dir)
    taxonomy = tables.taxonomy()
    return evaluation.threshold_sweep(load_golden_cases(tables, taxonomy), taxonomy)


def eval_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their shared cases.

    Cases are broken down by which model predicted them correctly. ``accuracy_gain`` is the change in
    accuracy from the first model to the second.
    """
    tables = Tables(spark, data_dir)
    return evaluation.compare_models(load_golden_cases(tables, tables.taxonomy()))


def eval_by_category(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute each model's metrics by golden category.

    Texts with masked values are grouped separately, since the model sees less of them. Reports level
    accuracy, category accuracy and review rate for each group.
    """
    tables = Tables(spark, data_dir)
    golden = redact(tables.read_spread("golden_set")).withColumn(
        "masked", F.expr("total > 0")
    )
    cases = evaluation.cases(
        golden, _load_predictions(tables, tables.taxonomy()), "category", "masked"
    )
    return evaluation.metrics_by_category(cases, threshold)


def eval_second_opinion(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Simulate a vote by the other models on each flagged case.

    Only confident models vote, and ties go to the higher level. ``effect`` indicates whether the vote
    would have 'fixed' or 'broken' the label, produced 'no_gain', or left it 'unresolved'.
    """
    tables = Tables(spark, data_dir)
    taxonomy = tables.taxonomy()
    predictions = _load_predictions(tables, taxonomy)
    return evaluation.vote_on_flagged_cases(
        tables.read("golden_set"), predictions, taxonomy, threshold
    )


def eval_accuracy_interval(
    spark: SparkSession, data_dir: str, *, coverage: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's accuracy.

    Returns the accuracy and its interval for each expected level, plus an overall row per model with a
    null label.
    """
    tables = Tables(spark, data_dir)
    return evaluation.accuracy_intervals(
        load_golden_cases(tables, tables.taxonomy()), coverage
    )


def _load_predictions(tables: Tables, taxonomy: Taxonomy) -> DataFrame:
    return evaluation.get_latest_predictions(
        tables.read_spread("recorded_responses"), taxonomy
    )
