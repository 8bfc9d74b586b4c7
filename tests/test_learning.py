"""Tests for the machine learning models. All golden set records are synthetic."""

import random

import numpy as np
import pytest

from leaksieve.learning import review_priority
from leaksieve.learning.calibration import calibrate
from leaksieve.learning.local_labeller import LocalLabeller
from leaksieve.plans import learning
from leaksieve.taxonomy import STANDARD_TAXONOMY
from tests import made_up
from tests.brute_force import tolerances
from tests.comparing import read_stored_text


def test_local_labeller_beats_baseline_on_holdout_and_is_deterministic(
    spark, delivered, output
):
    first_run, second_run = (
        sorted(
            learning.learn_local_labeller(
                spark, delivered.path, output.folder
            ).collect()
        )
        for _ in "12"
    )
    assert (
        min(tolerances.check_learn_local_labeller(delivered, first_run).values())
        >= 0.15
    )
    assert first_run == second_run


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([("Public", "PII"), ("PUBLIC", None)], ("RESTRICTED", "OTHER", 0)),
        ([("INTERNAL", "LEGAL")], ("INTERNAL", "LEGAL", 1)),
    ],
)
def test_local_labeller_with_zero_or_one_valid_training_row(
    spark, output, labels, expected
):
    training_rows = [
        (n, "g", "greetings ana@example.com", *label) for n, label in enumerate(labels)
    ]
    LocalLabeller.train(
        made_up.create_dataframe(spark, "golden_set", training_rows), STANDARD_TAXONOMY
    ).save(output)
    texts_df = spark.createDataFrame([("anything",), ("123",)], "redacted string")
    predictions = (
        LocalLabeller.load(output).predict(texts_df, STANDARD_TAXONOMY).collect()
    )
    assert [row[1:] for row in predictions] == [expected] * 2
    assert "greetings" not in read_stored_text(output.folder)


def test_review_priority_meets_holdout_auc_and_is_deterministic(
    spark, delivered, output
):
    first_run, second_run = (
        sorted(
            learning.learn_review_priority(
                spark, delivered.path, output.folder
            ).collect()
        )
        for _ in "12"
    )
    auc = tolerances.check_learn_review_priority(delivered, first_run)
    assert auc >= 0.65 and first_run == second_run
    metrics = spark.read.json(output.current("review_priority_quality")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


def test_review_priority_returns_constant_score_without_training_rows(spark, odd):
    scored_df = learning.learn_review_priority(
        spark, odd.path, test_from=learning.TEST_FROM.replace(year=2000)
    )
    assert scored_df.select("score").distinct().count() == 1
    assert review_priority.evaluate_holdout(scored_df.limit(0)).first() == (0, 0, None)


def test_calibration_of_unique_confidences_is_least_squares_fit(spark):
    """An isotonic fit is optimal if its cumulative residuals are non-negative, and zero where it steps up."""
    rng = random.Random(6)
    confidences = [rng.random() for _ in range(4000)]
    rows = [
        (rng.choice("xy"), c, "A", "AB"[rng.random() > c], 1, False)
        for c in confidences
    ]
    schema = "model string, confidence double, expected string, predicted string, weight long"
    calibrated_pdf = calibrate(
        spark.createDataFrame(rows, f"{schema}, failed_closed boolean")
    ).toPandas()
    assert len(calibrated_pdf) == len(rows)
    for _, model_pdf in calibrated_pdf.sort_values("confidence").groupby("model"):
        steps = np.diff(model_pdf["calibrated"], append=2)
        cumulative_residuals = np.cumsum(
            model_pdf["n_right"] - model_pdf["calibrated"] * model_pdf["cases"]
        )
        assert (
            (steps >= 0).all()
            and (cumulative_residuals > -1e-9).all()
            and np.allclose(cumulative_residuals[steps > 0], 0)
        )
