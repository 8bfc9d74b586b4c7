"""The effective label for each sample after human review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators import review
from leaksieve.operators.skew import salted_join
from leaksieve.session import checkpoint_frame
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import SCHEMAS
from leaksieve.taxonomy import Taxonomy

_VERDICT_SCHEMA = (
    "sample_id bigint, sensitivity string, category string, needs_review boolean,"
    " decided_by string, decision_id bigint, authority int, decided_at timestamp, has_result boolean"
)


class VerdictStore:
    """Model results overridden by human decisions, regardless of arrival order or batching.

    A decision that arrives before its sample's result is still stored, and is quarantined only
    until the result arrives.
    """

    def __init__(self, output: Output) -> None:
        self._verdicts = MergedTable(
            output, "verdicts", _VERDICT_SCHEMA, review.standing_verdicts
        )
        self._quarantine = MergedTable(
            output,
            "unusable_decisions",
            f"{SCHEMAS['review_decisions']}, problem string",
            lambda df: df.distinct(),
        )

    def add_results(self, results_df: DataFrame) -> None:
        """Upsert model results. They replace earlier results, but never a human decision."""
        self._verdicts.merge(review.to_model_verdicts(results_df))

    def add_decisions(self, decisions_df: DataFrame, taxonomy: Taxonomy) -> None:
        """Upsert a batch of decisions, quarantining those with unknown samples or taxonomy terms."""
        validated_df = checkpoint_frame(
            self._with_results(review.validate_decisions(decisions_df, taxonomy))
        )
        self._quarantine.merge(
            validated_df.where("problem IS NOT NULL OR has_result IS NULL").drop(
                "has_result"
            )
        )
        self._verdicts.merge(
            review.to_human_verdicts(validated_df.where("problem IS NULL"))
        )

    def read(self) -> DataFrame:
        verdicts_df = self._verdicts.read().where("has_result")
        return verdicts_df.select(
            "sample_id",
            "sensitivity",
            "category",
            "needs_review",
            "decided_by",
            "decision_id",
        )

    def unusable_decisions(self) -> DataFrame:
        """Return the currently quarantined decisions, with the rejection reason in ``problem``."""
        rejection_reason = F.expr("if(has_result, problem, 'unknown_sample')")
        revalidated_df = self._with_results(self._quarantine.read()).withColumn(
            "problem", rejection_reason
        )
        return revalidated_df.where("problem IS NOT NULL").drop("has_result")

    def _with_results(self, decisions_df: DataFrame) -> DataFrame:
        known_samples_df = (
            self._verdicts.uncombined()
            .where("has_result")
            .select("sample_id", "has_result")
            .distinct()
        )
        return salted_join(
            decisions_df, known_samples_df, ["sample_id"], ["decision_id"], "left"
        )
