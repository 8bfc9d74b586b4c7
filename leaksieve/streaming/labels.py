"""Label samples incrementally from separate streams of samples and model responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leaksieve.operators.answers import judge_calls
from leaksieve.operators.columns import latest
from leaksieve.operators.labelling import REVIEW_THRESHOLD, classify
from leaksieve.operators.redaction import mask_samples, with_redactions
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output
from leaksieve.streaming.base import StreamJob, upsert_stateful
from leaksieve.taxonomy import Taxonomy

_LABEL_SCHEMA = (
    "sample_id bigint, outcome string, sensitivity string, category string, risk_score int,"
    " confidence double, needs_review boolean, redactions string, increment bigint"
)


class LiveLabels(StreamJob):
    """Maintain each sample's current label, regardless of the arrival order of sample, response and repair.

    Runs the batch aggregation in update mode. The state holds each sample's finding counts and its
    earliest response per attempt. Rationales are dropped because they may quote the sample text.
    """

    name = "live_labels"

    def __init__(
        self,
        samples: DataFrame,
        calls: DataFrame,
        taxonomy: Taxonomy,
        output: Output,
        threshold: float = REVIEW_THRESHOLD,
    ) -> None:
        super().__init__(output)
        masked = with_redactions(mask_samples(samples)).select(
            "sample_id", "redactions"
        )
        responses = judge_calls(calls, taxonomy).drop("rationale")
        self._results = classify(masked, responses, taxonomy, threshold).select(
            "sample_id",
            "outcome",
            "sensitivity",
            "category",
            "risk_score",
            "confidence",
            "needs_review",
            "redactions",
        )
        keep_latest = partial(latest, keys=["sample_id"], order=["increment"])
        self._table = MergedTable(output, self.name, _LABEL_SCHEMA, keep_latest)

    def writer(self) -> DataStreamWriter:
        return self._results.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._table.read().drop("increment")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        versioned_updates = updates.withColumn(
            "increment", F.lit(batch_id).cast("bigint")
        )
        upsert_stateful(self._table, versioned_updates, batch_id)
