"""Predict which labels a reviewer is likely to overturn, based on past review decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.functions.detectors import HIGH_SEVERITY_LABELS
from leaksieve.operators.labelling import filter_labelled
from leaksieve.operators.redaction import count_redactions
from leaksieve.operators.review import get_latest_valid_decisions
from leaksieve.session import checkpoint_frame
from leaksieve.taxonomy import Taxonomy

# The features capture model uncertainty and inconsistencies between the label and other signals.
_FEATURES = {
    "confidence": "bround(confidence, 2)",
    "flagged": "double(needs_review)",
    "failed_closed": "double(outcome = 'closed')",
    "model": "model",
    "level_by_evidence": "concat(sensitivity, ' ', evidence)",
    "level_by_category": "concat(sensitivity, ' ', category)",
}
_NUM_FEATURES = 2**10


def build_examples(
    results_df: DataFrame, decisions_df: DataFrame, taxonomy: Taxonomy, cutoff: datetime
) -> DataFrame:
    """Return the features, ``overturned`` flag and ``split`` for each labelled result.

    The train/test split is by decision time, so the test set measures performance on future decisions.
    """
    evidence = F.when(count_redactions(HIGH_SEVERITY_LABELS) > 0, "severe").when(
        F.col("total") > 0, "mild"
    )
    decided_at = F.col("decision.decided_at")
    split = F.when(decided_at < cutoff, "train").when(decided_at >= cutoff, "test")
    return (
        filter_labelled(results_df)
        .join(get_latest_valid_decisions(decisions_df, taxonomy), "sample_id", "left")
        .withColumns(
            {
                "evidence": evidence.otherwise("none"),
                "split": split.otherwise("unreviewed"),
            }
        )
        .selectExpr(
            "sample_id",
            "split",
            "decision.sensitivity != sensitivity AS overturned",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )


def train(examples_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the training split, or return None if either class is missing.

    Identical examples are aggregated into one weighted row. All features have low cardinality, so the
    table stays small as decisions accumulate. Summing it in a fixed order makes training deterministic.
    """
    label = F.expr("double(overturned) AS label")
    weighted_df = (
        examples_df.where("split = 'train'").groupBy(label, *_FEATURES).count()
    )
    train_df = checkpoint_frame(
        weighted_df.repartition(1).sortWithinPartitions("label", *_FEATURES)
    )
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.003, standardization=False, maxIter=25, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score(examples_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Estimate each example's probability of being overturned, defaulting to 0.5 without a model."""
    probability = F.lit(0.5)
    if model:
        examples_df = model.transform(examples_df)
        probability = vector_to_array(F.col("probability"))[1]
    return examples_df.select(
        "sample_id", "split", "overturned", probability.alias("score")
    )


def evaluate_holdout(scored_df: DataFrame) -> DataFrame:
    """Return one row of test metrics: the row count, overturned count and ROC AUC (null if undefined)."""
    test_df = scored_df.where("split = 'test'").selectExpr(
        "score", "double(overturned) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    return test_df.agg(
        F.expr("count(*) AS test_rows"),
        F.expr("count_if(label = 1) AS overturned"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )
