"""Human review jobs: build the queue, track the backlog and apply reviewer decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaksieve.operators import review
from leaksieve.operators.labelling import REVIEW_THRESHOLD
from leaksieve.plans.labelling import LabellingInputs
from leaksieve.sources.outputs import Output
from leaksieve.stores.golden import GoldenStore
from leaksieve.stores.verdicts import VerdictStore


def review_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Publish the human review queue.

    Flagged samples are ranked by descending risk, then by age. Each row includes the flag reason, the
    model's explanation and the redacted text.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    queue = review.review_queue(
        inputs.bare_results(explained=True), inputs.raw_samples()
    )
    return Output(spark, out_dir).publish("review_queue", queue)


def review_backlog(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Report the daily human review backlog.

    A review opens when a flagged sample is sent and closes on its first valid decision. Each day with
    activity has opened and closed counts, the end-of-day backlog, and the mean wait of closed reviews.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    return review.review_backlog(
        inputs.bare_results(), inputs.decisions(), inputs.taxonomy
    )


def human_agreement(
    spark: SparkSession, data_dir: str, *, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compare each model's labels with reviewer decisions.

    Reports how many labels were reviewed and how many of those were correct, too low or too high,
    separately for flagged and unflagged labels.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    return review.measure_human_agreement(
        inputs.bare_results(), inputs.decisions(), inputs.taxonomy
    )


def merge_review_decisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Override stored labels with reviewer decisions.

    A decision is valid if its sample is known and its terms are in the taxonomy; invalid decisions are
    quarantined. The latest valid decision applies, even to a failed or unflagged sample, and
    ``decided_by`` records the source of each label.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    store = VerdictStore(Output(spark, out_dir))
    store.add_results(inputs.bare_results())
    store.add_decisions(inputs.decisions(), inputs.taxonomy)
    return store.read()


def extend_golden_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Extend the golden set with reviewed samples.

    The stored set contains every golden record, redacted, plus one record per flagged sample with a valid
    decision, under the id 'review-<sample id>'.
    """
    inputs = LabellingInputs(spark, data_dir, threshold)
    store = GoldenStore(Output(spark, out_dir))
    candidates = review.select_golden_candidates(
        inputs.bare_results(), inputs.raw_samples(), inputs.decisions(), inputs.taxonomy
    )
    store.extend(inputs.tables.read("golden_set"), candidates)
    return store.read()
