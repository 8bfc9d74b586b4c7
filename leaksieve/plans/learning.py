"""Jobs that train and save models using the golden set and human review decisions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leaksieve.learning import review_priority
from leaksieve.learning.calibration import calibrate
from leaksieve.learning.local_labeller import LocalLabeller
from leaksieve.operators.copies import once_per_sample
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.operators.review import get_latest_valid_decisions
from leaksieve.plans.evaluation import load_golden_cases
from leaksieve.plans.labelling import LabellingInputs
from leaksieve.session import checkpoint_frame
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import Tables

TEST_FROM = datetime(2025, 4, 7, tzinfo=timezone.utc)


def learn_local_labeller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label all samples without calling an external model.

    Trains a classifier on the masked golden set, saves it, and reloads it for inference. Review
    decisions are joined to its predictions for comparison, but are never used for training.
    """
    inputs = LabellingInputs(spark, data_dir)
    output = Output(spark, out_dir)
    LocalLabeller.train(inputs.tables.read_spread("golden_set"), inputs.taxonomy).save(
        output
    )
    texts = inputs.masked_samples().select("sample_id", "redacted")
    predictions = (
        LocalLabeller.load(output).predict(texts, inputs.taxonomy).drop("redacted")
    )
    comparison = (
        once_per_sample(predictions)
        .join(
            get_latest_valid_decisions(inputs.decisions(), inputs.taxonomy),
            "sample_id",
            "left",
        )
        .selectExpr(
            "sample_id",
            "sensitivity",
            "category",
            "confidence",
            "decision.sensitivity AS reviewed_sensitivity",
            "decision.category AS reviewed_category",
        )
    )
    return output.publish("local_labels", comparison)


def learn_confidence_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's reported confidence against its observed accuracy.

    The published mapping has one row per model and confidence value among the valid golden cases, and
    is monotonically non-decreasing in confidence.
    """
    tables = Tables(spark, data_dir)
    calibration = calibrate(load_golden_cases(tables, tables.taxonomy()))
    return Output(spark, out_dir).publish("confidence_calibration", calibration)


def learn_review_priority(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: datetime = TEST_FROM,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Rank labels by the probability that a reviewer would change their level.

    The model is trained on decisions made before ``test_from``. It is saved with a report of its
    ranking quality on the holdout set of later decisions.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    output = Output(spark, out_dir)
    results = inputs.masked_results()
    decisions = inputs.decisions()
    examples = checkpoint_frame(
        review_priority.build_examples(results, decisions, inputs.taxonomy, test_from)
    )
    model = review_priority.train(examples)
    if model:
        with output.new_version("review_priority_model") as model_dir:
            model.save(model_dir)
        model = PipelineModel.load(model_dir)
    scored = output.publish("review_priority", review_priority.score(examples, model))
    output.write(
        "review_priority_quality", review_priority.evaluate_holdout(scored), "json"
    )
    return scored
