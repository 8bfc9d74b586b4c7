"""Labelling results, updated incrementally across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.answers import judge_calls
from leaksieve.operators.copies import filter_by_sample_ids, once_per_sample
from leaksieve.operators.labelling import REVIEW_THRESHOLD, classify, filter_labelled
from leaksieve.operators.redaction import mask_samples, with_redactions
from leaksieve.session import checkpoint_frame
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import spread
from leaksieve.taxonomy import Taxonomy

_RESULT_FIELDS = {
    "outcome": "string",
    "sensitivity": "string",
    "category": "string",
    "risk_score": "int",
    "confidence": "double",
    "rationale": "string",
    "needs_review": "boolean",
    "redactions": "string",
    "model": "string",
    "error": "string",
}


class ResultStore:
    """One row per sample, with its latest result and the first and last runs that processed it."""

    def __init__(self, output: Output) -> None:
        fields_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
        )
        schema = f"sample_id bigint, {fields_ddl}, first_run int, last_run int"
        self._table = MergedTable(output, "results", schema, _keep_last_run)

    def label_pending(
        self,
        run: int,
        samples_df: DataFrame,
        calls: DataFrame,
        taxonomy: Taxonomy,
        threshold: float = REVIEW_THRESHOLD,
    ) -> bool:
        """Label new and previously failed samples. An already committed ``run`` is not reapplied.

        Pending ids are selected first, to avoid masking text or parsing responses for completed samples.
        """
        # Completed samples are never rewritten, so superseded rows cannot wrongly mark a sample as completed.
        completed_df = filter_labelled(self._table.uncombined()).select("sample_id")
        pending_df = checkpoint_frame(
            samples_df.select("sample_id")
            .distinct()
            .join(completed_df, "sample_id", "left_anti")
        )
        masked_df = mask_samples(
            spread(
                once_per_sample(
                    filter_by_sample_ids(
                        samples_df.select("sample_id", "text"), pending_df
                    )
                )
            )
        )
        results_df = classify(
            masked_df,
            judge_calls(spread(filter_by_sample_ids(calls, pending_df)), taxonomy),
            taxonomy,
            threshold,
        )
        run_columns = (
            F.lit(run).cast("int").alias(name) for name in ("first_run", "last_run")
        )
        return self._table.merge(
            with_redactions(results_df).select(
                "sample_id", *_RESULT_FIELDS, *run_columns
            ),
            run,
        )

    def next_run(self) -> int:
        """Return the next run number, assuming runs are numbered from 1."""
        return self._table.loads() + 1

    def read(self) -> DataFrame:
        return self._table.read()


def _keep_last_run(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("sample_id")
        .agg(
            F.expr(f"max_by(struct({', '.join(_RESULT_FIELDS)}), last_run) AS result"),
            F.expr("min(first_run) AS first_run"),
            F.expr("max(last_run) AS last_run"),
        )
        .select("sample_id", "result.*", "first_run", "last_run")
    )
