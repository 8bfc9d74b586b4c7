"""A redacted copy of the golden set, extended incrementally from review decisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.operators.columns import latest
from leaksieve.operators.redaction import redact
from leaksieve.sources.merged_table import MergedTable
from leaksieve.sources.outputs import Output
from leaksieve.sources.tables import spread

_KEY = ["origin", "source_id"]
_LINE_SCHEMA = (
    "origin string, source_id bigint, golden_id string, redacted string, sensitivity string,"
    " category string, revision bigint"
)


class GoldenStore:
    """Golden records stored as JSON Lines, deduplicated to the latest ``revision`` per origin and source id."""

    def __init__(self, output: Output) -> None:
        keep_latest_revision = partial(latest, keys=_KEY, order=["revision"])
        self._table = MergedTable(
            output, "golden_set", _LINE_SCHEMA, keep_latest_revision, "json"
        )

    def extend(self, golden_df: DataFrame, candidates_df: DataFrame) -> None:
        """Upsert new or changed records from ``golden_df`` and the output of ``review.select_golden_candidates``.

        Candidates whose id already exists in ``golden_df`` are skipped.
        """
        redacted_df = redact(spread(golden_df)).selectExpr(
            "'golden' AS origin",
            "line_no AS source_id",
            "golden_id",
            "redacted",
            "sensitivity",
            "category",
        )
        additions_df = candidates_df.join(
            golden_df.select("golden_id").distinct(), "golden_id", "left_anti"
        )
        changed_df = redacted_df.unionByName(additions_df).subtract(self.read())
        self._table.merge(
            changed_df.withColumn(
                "revision", F.lit(self._table.loads() + 1).cast("bigint")
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")
